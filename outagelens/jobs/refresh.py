"""End-to-end refresh, from downloaded workbooks to the published data of every dashboard."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, isnotnull

from outagelens.functions.clock import timestamp_ntz_literal
from outagelens.jobs.publishing import publish_changes, build_run_records
from outagelens.operators.charts import chart_points
from outagelens.operators.fingerprints import run_fingerprints
from outagelens.operators.kpis import KPI_COLUMNS, compute_kpis_by
from outagelens.operators.layouts import role_map
from outagelens.operators.options import filter_options
from outagelens.operators.runs import build_runs, current_runs, unpivot_run_files
from outagelens.operators.sheets import with_display_columns
from outagelens.plans.joins import filter_by_keys
from outagelens.plans.reuse import materialize, run_concurrently, temporary_steps
from outagelens.reports import (
    DAY_FEED_KEY,
    DAY_FEED_RUN_KEY,
    FEED_DAY_KEY,
    PERMIT,
    RUN_KEY,
    SHEET_CHUNK_EXPR,
    TRIP,
)
from outagelens.sources.store import Store, Update
from outagelens.sources.workbooks import WorkbookScan, scan_workbooks


def dashboard_store(spark: SparkSession, output: str) -> Store:
    """Open the store of each dashboard's ``records`` and small ``summaries``.

    Data is partitioned by feed and day, so a request reads only its own partition and each one can
    be deleted independently. The manifest records the run that each partition serves.
    """
    file_split_exprs = {"records": SHEET_CHUNK_EXPR, "summaries": "0"}
    partition_columns = dict.fromkeys(file_split_exprs, DAY_FEED_KEY)
    return Store(
        spark,
        f"{output}/dashboard",
        DAY_FEED_KEY,
        partition_columns,
        pieces=file_split_exprs,
    )


def get_summary_table(summaries: DataFrame, name: str) -> DataFrame:
    """Extract one of the tables stored together in ``summaries`` to keep a dashboard to two files.

    The tables are ``roles``, ``detail_columns``, ``filter_options``, ``charts`` and ``figures``.
    """
    return summaries.filter(isnotnull(name)).select(*FEED_DAY_KEY, f"{name}.*")


def failure_store(spark: SparkSession, output: str) -> Store:
    """Open the ``failures`` store: each missing or unreadable report of a run and its ``problem``.

    The manifest lists every processed run, failed or not, with its ``file_ids``.
    """
    return Store(spark, f"{output}/failed_runs", keys=DAY_FEED_RUN_KEY)


def get_published_kpis(store: Store) -> DataFrame:
    """Return the run and the eight KPIs shown on each feed and day's dashboard."""
    edition = store.published()
    kpis = get_summary_table(edition.read("summaries"), "figures")
    return (
        edition.manifest.select(*RUN_KEY)
        .join(kpis, list(FEED_DAY_KEY))
        .select(*RUN_KEY, *KPI_COLUMNS)
    )


def refresh_dashboard(
    workbooks: DataFrame, output: str, as_of: datetime, date_forms: Sequence[str] = ()
) -> Store:
    """Run ``publish_dashboards`` on the stores under ``output``, and return the dashboard store."""
    spark = workbooks.sparkSession
    dashboards = dashboard_store(spark, output)
    publish_dashboards(
        workbooks, dashboards, failure_store(spark, output), as_of, date_forms
    )
    return dashboards


@temporary_steps()
def publish_dashboards(
    workbooks: DataFrame,
    dashboards: Store,
    failures: Store,
    as_of: datetime,
    date_forms: Sequence[str] = (),
) -> None:
    """For each feed and day, publish the highest run whose two latest downloads are both readable.

    Each run is processed once per pair of latest downloads, however late it arrives. A run with a
    missing or corrupt report is logged and leaves the previous output in place, even if it is the
    run being served. A new run with unchanged content only updates the run and ``as_of`` in the
    manifest.
    """
    update = dashboards.begin()
    log_update = failures.begin()
    runs = materialize(get_pending_runs(workbooks, failures))
    if log_update.previous and runs.isEmpty():
        return
    downloads = runs.selectExpr(
        "*", f"stack(2, '{PERMIT}', {PERMIT}, '{TRIP}', {TRIP}) AS (report, file)"
    ).select(*RUN_KEY, "report", "file.file_id", "file.modified_at")
    scan = scan_workbooks(filter_by_keys(workbooks, downloads, "file_id"))
    processed_runs = runs.select(*RUN_KEY, "file_ids")

    def publish_valid_runs() -> None:
        valid_runs = current_runs(downloads.join(scan.readable, "file_id"))
        if update.previous:
            served_runs = update.previous.around(runs).manifest.selectExpr(
                *FEED_DAY_KEY, "run_id AS served"
            )
            valid_runs = valid_runs.join(served_runs, list(FEED_DAY_KEY), "left")
            valid_runs = valid_runs.filter("served IS NULL OR run_id >= served").drop(
                "served"
            )
        files = materialize(unpivot_run_files(valid_runs))
        records = materialize(build_run_records(files, scan.sheet_rows, date_forms))
        publish_snapshots(update, files, records, as_of=timestamp_ntz_literal(as_of))

    write_failures = partial(log_update.write, {"failures": _failures(downloads, scan)})
    run_concurrently(workbooks.sparkSession, [publish_valid_runs, write_failures])
    # Commit the run log last, because a rerun skips the runs recorded in it.
    log_update.replace(processed_runs)


def get_pending_runs(files: DataFrame, failures: Store) -> DataFrame:
    """Return the runs that haven't been processed with their current ``file_ids``."""
    runs = build_runs(files).withColumn(
        "file_ids", array(f"{PERMIT}.file_id", f"{TRIP}.file_id")
    )
    if run_log := failures.latest():
        return runs.join(
            run_log.around(files).manifest, [*RUN_KEY, "file_ids"], "left_anti"
        )
    return runs


def publish_snapshots(
    update: Update, files: DataFrame, records: DataFrame, **metadata: Column
) -> None:
    """Publish runs as dashboards, given their selected files and ``build_run_records`` output."""
    publish_changes(
        update,
        run_fingerprints(files, records).withColumns(metadata),
        partial(_build_dashboard_datasets, files, records),
        headers=lambda datasets: get_summary_table(
            datasets["summaries"], "detail_columns"
        ),
    )


def _build_dashboard_datasets(
    files: DataFrame, records: DataFrame, days: DataFrame
) -> dict[str, DataFrame]:
    """Build the ``records`` and ``summaries`` datasets for the given feeds and days."""
    files = files.join(days, list(FEED_DAY_KEY), "left_semi")
    records = records.join(days, list(FEED_DAY_KEY), "left_semi").drop(
        "run_id", "digest"
    )
    permits = records.filter(col("report") == PERMIT)
    report_key = [*FEED_DAY_KEY, "report"]
    tables = {
        "roles": role_map(files).select(
            *report_key, "role", "method", "position", "header"
        ),
        "detail_columns": with_display_columns(files).select(
            *report_key, "headers", "shown", "shown_headers"
        ),
        "filter_options": filter_options(permits, FEED_DAY_KEY),
        "charts": chart_points(permits, FEED_DAY_KEY),
        "figures": compute_kpis_by(records, FEED_DAY_KEY, groups=days),
    }
    nested_tables = (
        df.selectExpr(
            *FEED_DAY_KEY,
            f"struct({', '.join(df.drop(*FEED_DAY_KEY).columns)}) AS {name}",
        )
        for name, df in tables.items()
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return {"records": records, "summaries": reduce(union_by_name, nested_tables)}


def _failures(downloads: DataFrame, scan: WorkbookScan) -> DataFrame:
    """Return the missing or unreadable reports in ``downloads``, each with its ``problem``."""
    return (
        downloads.join(scan.unreadable, "file_id", "left")
        .withColumn("problem", expr("if(file_id IS NULL, 'missing', error)"))
        .filter("problem IS NOT NULL")
        .select(*RUN_KEY, "report", "file_id", "path", "problem")
    )
