"""Publish runs and pages incrementally, writing only the data that has changed."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from outagelens.operators.conform import RECORD_COLUMNS, conform_report
from outagelens.operators.export import page_payloads
from outagelens.operators.fingerprints import (
    find_mismatched_groups,
    ordered_content,
    publishing_decisions,
    with_digest,
)
from outagelens.operators.runs import (
    get_complete_runs,
    get_current_runs_and_rows,
    unpivot_run_files,
)
from outagelens.plans.reuse import materialize, temporary_steps
from outagelens.reports import DAY_FEED_KEY, DAY_FEED_RUN_KEY, FEED_DAY_KEY, RUN_KEY
from outagelens.sources.store import Store, Update

# Manifest predicate for the runs whose records are in the run store (see ``open_run_store``).
IS_STORED = "action = 'published' AND NOT expired"


def build_run_records(
    files: DataFrame, sheet_rows: DataFrame, date_forms: Sequence[str] = ()
) -> DataFrame:
    """Return the conformed rows of the selected run files, with raw cells and their digest."""
    records = with_digest(conform_report(files, sheet_rows, date_forms=date_forms))
    return records.selectExpr(*RUN_KEY, *RECORD_COLUMNS, "cells", "unbound", "digest")


def publish_changes(
    update: Update,
    partitions: DataFrame,
    build_datasets: Callable[[DataFrame], Mapping[str, DataFrame]],
    headers: Callable[[Mapping[str, DataFrame]], DataFrame] = itemgetter("headers"),
) -> None:
    """Write the partitions whose content changed, and update only the metadata of the others.

    ``build_datasets`` takes partition keys and returns their datasets, with the cells in
    ``records``. ``headers`` extracts the file headers from those datasets. When a ``fingerprint``
    matches the published one, headers and records are compared with the stored ones row by row.
    Nothing is committed if the manifest metadata is also unchanged.
    """
    keys = list(update.store.keys)
    partitions = materialize(partitions)
    if update.previous is None:
        update.replace(partitions, build_datasets(partitions.select(keys)))
        return

    published = update.previous.around(partitions)
    fingerprint_matches = published.manifest.join(
        partitions, [*keys, "fingerprint"], "left_semi"
    )
    unchanged = materialize(fingerprint_matches.select(*keys, "version"))
    if not unchanged.isEmpty():
        new = build_datasets(unchanged.select(keys))
        old = {name: published.read(name, unchanged) for name in new}
        contents = (
            ordered_content(headers(side), side["records"], keys) for side in (new, old)
        )
        unchanged = materialize(
            unchanged.join(find_mismatched_groups(*contents, keys), keys, "left_anti")
        )

    partitions = partitions.join(unchanged, keys, "left")
    changed = partitions.filter("version IS NULL").select(keys)
    if not changed.isEmpty():
        update.replace(partitions, build_datasets(changed))
    elif not partitions.subtract(
        published.manifest.select(partitions.columns)
    ).isEmpty():
        update.replace(partitions)


def open_run_store(spark: SparkSession, output: str) -> Store:
    """Open the store of ``records`` and ``headers`` for published runs that haven't ``expired``.

    The manifest logs the publishing decision for every run. ``is_current`` marks the run that is
    served for each feed and day.
    """
    partition_columns = dict.fromkeys(["records", "headers"], ["report_date"])
    return Store(spark, output, keys=DAY_FEED_RUN_KEY, folders=partition_columns)


def is_superseded() -> Column:
    """Return whether a run with a higher ID has been published for the same feed and day."""
    latest_published_id = expr("max(if(action = 'published', run_id, NULL))")
    return col("run_id") < latest_published_id.over(Window.partitionBy(*FEED_DAY_KEY))


@temporary_steps()
def publish_runs(files: DataFrame, sheet_rows: DataFrame, output: str) -> Store:
    """Publish each complete run whose data differs from the previous run.

    ``files`` must list all files of the feeds and days that it covers. A run expired by compaction
    isn't rewritten unless it has become the run to serve.
    """
    store = open_run_store(files.sparkSession, output)
    update = store.begin()
    run_files = materialize(unpivot_run_files(get_complete_runs(files)))
    records = materialize(build_run_records(run_files, sheet_rows))
    is_current = col("run_id") == F.max("run_id").over(
        Window.partitionBy(*FEED_DAY_KEY)
    )
    decisions = publishing_decisions(run_files, records).withColumn(
        "is_current", is_current
    )
    is_expired = lit(False)
    if update.previous:
        existing_runs = update.previous.around(run_files).manifest.select(
            *RUN_KEY, "expired"
        )
        decisions = decisions.join(existing_runs, list(RUN_KEY), "left")
        is_expired = expr("expired IS TRUE") & is_superseded()
    decisions = materialize(decisions.withColumn("expired", is_expired))

    def build_datasets(run_keys: DataFrame) -> dict[str, DataFrame]:
        to_store = run_keys.join(
            decisions.filter(IS_STORED), list(RUN_KEY), "left_semi"
        )
        return {
            "records": records.join(to_store, list(RUN_KEY), "left_semi").drop(
                "digest"
            ),
            "headers": run_files.join(to_store, list(RUN_KEY), "left_semi").select(
                *RUN_KEY, "report", "headers"
            ),
        }

    # The fingerprint must describe the stored data, so skipped runs, which have none, get a sentinel.
    stored_fingerprint = expr("if(action = 'published', fingerprint, 'nothing')")
    publish_changes(
        update, decisions.withColumn("fingerprint", stored_fingerprint), build_datasets
    )
    return store


def open_page_store(spark: SparkSession, output: str) -> Store:
    """Open the ``pages`` store, which holds one UTF-8 text file per feed and day."""
    return Store(
        spark,
        output,
        DAY_FEED_KEY,
        {"pages": DAY_FEED_KEY},
        "text",
        pieces={"pages": "0"},
    )


def publish_pages(
    files: DataFrame, sheet_rows: DataFrame, output: str, as_of: datetime
) -> DataFrame:
    """Overwrite each feed and day's page with its current run's payload, and return the payloads."""
    pages = materialize(
        page_payloads(*get_current_runs_and_rows(files, sheet_rows), as_of)
    )
    write_pages(
        open_page_store(files.sparkSession, output).begin(),
        pages.select(*RUN_KEY, "payload"),
    )
    return pages


def write_pages(update: Update, pages: DataFrame) -> None:
    """Overwrite the given pages with their ``payload``, and record other columns in the manifest."""
    update.write({"pages": pages.select("payload", *FEED_DAY_KEY)})
    update.replace(pages.drop("payload"))
