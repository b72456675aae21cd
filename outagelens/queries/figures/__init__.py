"""KPI queries: overall, per selection, per shift and per day."""

from pyspark.sql import DataFrame, SparkSession

from outagelens.jobs import archive, history
from outagelens.operators import charts, kpis
from outagelens.operators.conform import conform_report
from outagelens.operators.runs import unpivot_run_files
from outagelens.operators.selection import Selection
from outagelens.plans.reuse import new_scratch_path
from outagelens.queries.inputs import Inputs


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    circle: str | None = None,
    division: str | None = None,
    isolation_type: str | None = None,
) -> DataFrame:
    """Compute the dashboard's eight KPIs from the raw archive, with optional filters."""
    inputs = Inputs(spark, data_dir)
    selection = Selection(circle, division, isolation_type)
    return kpis.kpi_summary(inputs.permits(), inputs.trips(), selection)


def total_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived permits and trips that have a valid event time."""
    inputs = Inputs(spark, data_dir)
    return kpis.total_counts(inputs.permits(), inputs.trips())


def live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live permits and live trips."""
    inputs = Inputs(spark, data_dir)
    return kpis.live_counts(inputs.permits(), inputs.trips())


def consumers_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of consumers affected by live permits and live trips."""
    inputs = Inputs(spark, data_dir)
    return kpis.consumers_affected(inputs.permits(), inputs.trips())


def load_loss_mw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load lost to live permits and live trips, in MW."""
    inputs = Inputs(spark, data_dir)
    return kpis.load_loss_mw(inputs.permits(), inputs.trips())


def avg_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration, ignoring trips without a duration."""
    return kpis.avg_trip_duration(Inputs(spark, data_dir).trips())


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day in which the most permits are issued."""
    return charts.peak_hour(Inputs(spark, data_dir).permits())


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight KPIs over the archive for every saved view."""
    inputs = Inputs(spark, data_dir)
    return kpis.selection_kpis(inputs.outages(), inputs.table("saved_views"))


def selection_across_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight KPIs over all current runs for every saved view.

    A filter is ignored for files that are missing its column.
    """
    inputs = Inputs(spark, data_dir)
    runs, sheet_rows = inputs.current_runs()
    outages = conform_report(unpivot_run_files(runs), sheet_rows)
    return kpis.selection_kpis(outages, inputs.table("saved_views"))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the eight KPIs for every dashboard selection, so filtering is just a lookup."""
    return kpis.kpi_cube(Inputs(spark, data_dir).outages())


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for every dashboard selection, formatted for display."""
    return kpis.format_kpis(kpi_cube(spark, data_dir))


def shift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight KPIs per circle and work shift, for shift handover."""
    return kpis.shift_summary(Inputs(spark, data_dir).outages())


def daily_kpi_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the table of daily KPIs per circle to cover the whole archive, and return it.

    Earlier report dates are backfilled first; the latest is then loaded alone, as in a nightly run.
    """
    output = output or new_scratch_path(spark, "history")
    raw_dfs = Inputs(spark, data_dir).raw_archive()
    dates = sorted(row.report_date for row in archive.report_dates(*raw_dfs).collect())
    history.load_history(*raw_dfs, dates[:-1], output)
    return history.load_history(*raw_dfs, dates[-1:], output).read("figures")
