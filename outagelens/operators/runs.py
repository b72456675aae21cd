"""Group downloaded files into runs and identify the current run.

Each run is a cumulative snapshot of the day, so a newer complete run replaces the previous one and
is never appended to it. Window partitions hold one row per run of a feed and day, a few hundred at
most.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, struct, when

from outagelens.plans.joins import filter_by_keys
from outagelens.reports import FEED_DAY_KEY, PERMIT, REPORTS, RUN_KEY, TRIP
from outagelens.sources.landing import is_download_complete


def is_report_file() -> Column:
    """Return whether a file is a completed download of a permit or trip report. Never null."""
    return (col("report").isin(*REPORTS) & is_download_complete()).eqNullSafe(True)


def run_order_window() -> WindowSpec:
    """Return a window partitioned by feed and day, ordered by ``run_id`` rather than arrival."""
    return Window.partitionBy(*FEED_DAY_KEY).orderBy("run_id")


def latest_report_files(
    files: DataFrame, seen_files: DataFrame | None = None
) -> DataFrame:
    """Return the latest completed download per run and report, ignoring paths in ``seen_files``."""
    candidates = files.filter(is_report_file())
    if seen_files is not None:
        candidates = candidates.join(
            seen_files.select("path").distinct(), "path", "left_anti"
        )
    latest_file = F.max(struct("modified_at", "file_id", "path")).alias("newest")
    deduped = candidates.groupBy(*RUN_KEY, "report").agg(latest_file)
    return deduped.select(
        *RUN_KEY, "report", "newest.file_id", "newest.path", "newest.modified_at"
    )


def build_runs(files: DataFrame) -> DataFrame:
    """Return one row per run, with its latest completed ``permit`` and ``trip`` files as structs.

    A struct is null if the report is missing, and ``complete`` is true if both are present. The
    structs contain ``modified_at``, ``file_id`` and ``report``, plus ``headers`` if available.
    """
    fields = ["modified_at", "file_id", "report", *({"headers"} & set(files.columns))]
    file_structs = files.withColumn(
        "file", when(is_download_complete(), struct(*fields))
    )
    aggs = (
        expr(f"max(if(report = '{report}', file, NULL)) AS {report}")
        for report in REPORTS
    )
    is_complete = expr(f"{PERMIT} IS NOT NULL AND {TRIP} IS NOT NULL")
    return file_structs.groupBy(*RUN_KEY).agg(*aggs).withColumn("complete", is_complete)


def get_complete_runs(files: DataFrame) -> DataFrame:
    """Return the runs that delivered both reports."""
    return build_runs(files).filter("complete")


def current_runs(files: DataFrame) -> DataFrame:
    """Return the complete run with the highest ``run_id`` per feed and day, ignoring arrival order."""
    latest = F.max(struct("run_id", *REPORTS)).alias("newest")
    return (
        get_complete_runs(files)
        .groupBy(*FEED_DAY_KEY)
        .agg(latest)
        .select(*FEED_DAY_KEY, "newest.*")
    )


def unpivot_run_files(runs: DataFrame) -> DataFrame:
    """Unpivot each complete run into one row per file, keeping the run's other columns."""
    return runs.select("*", inline(array(*REPORTS))).drop(*REPORTS)


def pivot_report_files(files: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pivot each group's two files into struct columns; the inverse of ``unpivot_run_files``."""
    file_struct = struct(*files.drop(*group_cols).columns)
    aggs = (
        F.max(when(col("report") == report, file_struct)).alias(report)
        for report in REPORTS
    )
    return files.groupBy(*group_cols).agg(*aggs)


def get_current_runs_and_rows(
    files: DataFrame, sheet_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the current runs and their ``sheet_rows``, filtered early as most rows are superseded."""
    current_files = unpivot_run_files(current_runs(files.drop("headers")))
    return current_runs(files), filter_by_keys(sheet_rows, current_files, "file_id")


def with_is_current(runs: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true for the runs that ``current_runs`` would return."""
    current_run_id = expr("max(if(complete, run_id, NULL))").over(
        Window.partitionBy(*FEED_DAY_KEY)
    )
    return runs.withColumn("is_current", current_run_id.eqNullSafe(col("run_id")))


def complete_snapshots(files: DataFrame) -> DataFrame:
    """Return every run with its selected file IDs and its ``complete`` and ``is_current`` flags."""
    file_id_exprs = (f"{report}.file_id AS {report}_file_id" for report in REPORTS)
    flagged_runs = with_is_current(build_runs(files.drop("headers")))
    return flagged_runs.selectExpr(*RUN_KEY, *file_id_exprs, "complete", "is_current")
