"""Upsert recurring exports into one table with the latest state of each permit and trip."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, struct

from outagelens.functions.text import is_non_empty
from outagelens.operators.conform import conform_report
from outagelens.operators.runs import unpivot_run_files
from outagelens.plans.grouping import sorted_aggregate
from outagelens.plans.joins import filter_by_keys
from outagelens.plans.reuse import materialize, materialize_all, temporary_steps
from outagelens.reports import DAY_FEED_KEY, FEED_DAY_KEY, RUN_KEY
from outagelens.sources.store import Store, Update

_RECORD_KEY = [*FEED_DAY_KEY, "report", "record_no"]
_STATE_COLUMNS = ["status", "is_live", "event_ts", "end_ts", "consumers", "load_mw"]


def open_record_store(spark: SparkSession, output: str) -> Store:
    """Open the store of merged ``records``, unmergeable ``unnumbered`` rows and source ``files``."""
    return Store(spark, output, keys=DAY_FEED_KEY, folders={"records": ["report_date"]})


@temporary_steps()
def upsert_records(runs: DataFrame, sheet_rows: DataFrame, output: str) -> Store:
    """Merge complete runs into the stored records, rewriting only the affected feeds and days.

    A record takes its state from the highest run ID that contains it, so the merge is idempotent
    and order-independent. Records that are missing from later exports are retained.

    If an already merged report has been downloaded again, its feed and day are rebuilt, so
    ``sheet_rows`` must still contain the rows of that day's other files.
    """
    store = open_record_store(runs.sparkSession, output)
    update = store.begin()

    files = materialize(_get_latest_files(unpivot_run_files(runs), update))
    pending_files = files.filter("is_new OR redo_day")
    incremental_days = files.filter("NOT redo_day").select(*FEED_DAY_KEY).distinct()
    if update.previous:
        sheet_rows = filter_by_keys(sheet_rows, pending_files, "file_id")
    rows, days = materialize_all(
        conform_report(pending_files, sheet_rows).select(
            *_RECORD_KEY, "run_id", "file_id", "source_row", *_STATE_COLUMNS
        ),
        files.groupBy(*FEED_DAY_KEY).agg(F.max("run_id").alias("current_run_id")),
    )

    record_versions = rows.filter(is_non_empty("record_no")).selectExpr(
        *_RECORD_KEY,
        "run_id AS first_run_id",
        "run_id AS last_run_id",
        "source_row",
        *_STATE_COLUMNS,
    )
    if update.previous:
        record_versions = record_versions.unionByName(
            update.previous.read("records", incremental_days).drop("in_current")
        )
    merged = sorted_aggregate(
        record_versions,
        _RECORD_KEY,
        F.min("first_run_id").alias("first_run_id"),
        F.max(struct("last_run_id", "source_row", *_STATE_COLUMNS)).alias("last"),
    )
    records = merged.join(days, list(FEED_DAY_KEY)).selectExpr(
        *_RECORD_KEY,
        "first_run_id",
        "last.*",
        "last.last_run_id = current_run_id AS in_current",
    )

    unnumbered = update.with_stored(
        rows.filter(~is_non_empty("record_no")), "unnumbered", incremental_days
    )
    merged_files = files.drop("is_new", "redo_day")
    update.replace(
        days,
        {
            "records": records,
            "unnumbered": unnumbered.distinct(),
            "files": merged_files,
        },
    )
    return store


def _get_latest_files(incoming_files: DataFrame, update: Update) -> DataFrame:
    """Return the latest download per run and report for the feeds and days in ``incoming_files``.

    ``is_new`` marks reports not merged yet. ``redo_day`` marks the days on which an already merged
    file has been superseded.
    """
    all_files = incoming_files.withColumn("merged", lit(False))
    if update.previous:
        stored_files = update.previous.read(
            "files", incoming_files.select(*FEED_DAY_KEY).distinct()
        )
        all_files = all_files.unionByName(
            stored_files.withColumn("merged", lit(True)), True
        )
    latest_files = all_files.groupBy(*RUN_KEY, "report").agg(
        F.max(struct("modified_at", "file_id", "headers")).alias("file"),
        expr("max(if(merged, file_id, NULL)) AS merged_id"),
    )
    is_superseded = expr("coalesce(merged_id != file.file_id, false)")
    return latest_files.select(
        *RUN_KEY,
        "report",
        "file.*",
        isnull("merged_id").alias("is_new"),
        F.max(is_superseded).over(Window.partitionBy(*FEED_DAY_KEY)).alias("redo_day"),
    )
