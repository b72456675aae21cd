"""Queries over landed files, their layouts and the run history."""

import logging

from pyspark.sql import DataFrame, SparkSession

from outagelens.jobs import records
from outagelens.operators import conform, feeds, layouts, run_history, runs
from outagelens.plans.reuse import new_scratch_path
from outagelens.queries.inputs import Inputs
from outagelens.sources import workbooks
from outagelens.sources.tables import read_table

log = logging.getLogger(__name__)


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every fully downloaded, readable workbook into rows of strings, with headers as row 0.

    Unreadable files and their errors are written to a scratch table, and its path is logged.
    """
    scan = workbooks.scan_workbooks(read_table(spark, data_dir, "workbooks"))
    if not scan.unreadable.isEmpty():
        unreadable_path = new_scratch_path(spark, "unreadable")
        scan.unreadable.write.json(unreadable_path)
        log.warning(
            "Some workbooks can't be read; they are listed in %s", unreadable_path
        )
    return scan.rows


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed but corrupt downloads and their errors, so they can be fetched again."""
    return workbooks.scan_workbooks(read_table(spark, data_dir, "workbooks")).unreadable


def latest_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest completed, unprocessed download for each run and report."""
    inputs = Inputs(spark, data_dir)
    return runs.latest_report_files(
        inputs.table("report_files"), inputs.table("seen_files")
    )


def complete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the runs that delivered both reports and the current run for each feed and day."""
    return runs.complete_snapshots(read_table(spark, data_dir, "report_files"))


def bind_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map roles to columns in each file by matching header keywords."""
    return layouts.bind_by_keyword(read_table(spark, data_dir, "report_files"))


def bind_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map fixed-position roles to columns in each file."""
    return layouts.bind_by_position(read_table(spark, data_dir, "report_files"))


def conform_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the rows of all landed files to a common schema, regardless of source layout."""
    conformed = conform.conform_report(*Inputs(spark, data_dir).decoded_runs())
    return conformed.select(*conform.RECORD_COLUMNS)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure adherence to the five-minute refresh schedule for each feed and day."""
    return feeds.feed_health(read_table(spark, data_dir, "report_files"))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect layout changes in each feed and the roles that moved to a different header."""
    return feeds.layout_drift(read_table(spark, data_dir, "report_files"))


def snapshot_kpi_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs as of each complete run."""
    return run_history.snapshot_kpi_timeline(*_load_runs_and_rows(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed and unchanged rows in each complete run."""
    return run_history.snapshot_changes(*_load_runs_and_rows(spark, data_dir))


def permit_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each permit's status history across runs."""
    return run_history.permit_status_history(*_load_runs_and_rows(spark, data_dir))


def cleared_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when live trips were cleared or stopped appearing in the exports."""
    return run_history.cleared_trips(*_load_runs_and_rows(spark, data_dir))


def _load_runs_and_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    files, rows = Inputs(spark, data_dir).decoded_runs()
    return runs.get_complete_runs(files), rows


def upsert_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all complete runs into the latest-state records table and return it.

    Current runs are merged first so the table is up to date early. Older runs then backfill when
    each record was first seen and which records are no longer present.
    """
    output = output or new_scratch_path(spark, "records")
    complete_runs, rows = _load_runs_and_rows(spark, data_dir)
    flagged_runs = runs.with_is_current(complete_runs)
    records.upsert_records(flagged_runs.filter("is_current"), rows, output)
    store = records.upsert_records(flagged_runs.filter("NOT is_current"), rows, output)
    return store.read("records").drop("source_row")
