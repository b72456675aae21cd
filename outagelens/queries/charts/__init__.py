"""Queries for chart data and filter options."""

from pyspark.sql import DataFrame, SparkSession

from outagelens.functions.text import or_unknown
from outagelens.operators import charts
from outagelens.operators.conform import conform_report
from outagelens.operators.prepare import union_reports
from outagelens.plans.reuse import materialize
from outagelens.queries.inputs import Inputs
from outagelens.reports import FEED_DAY_KEY, PERMIT

_DIMENSIONS = (
    "circle",
    "division",
    "substation",
    "feeder",
    "isolation_type",
    "status",
    "shift",
)


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count permits by hour of day, ordered by hour."""
    return charts.hourly_trend(Inputs(spark, data_dir).permits()).orderBy("hour")


def peak_hour_by_substation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour with the most permits for each substation."""
    permits = (
        Inputs(spark, data_dir)
        .permits()
        .withColumn("substation", or_unknown("substation"))
    )
    return charts.peak_hour(permits, by=["substation"])


def outage_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count permits by outage type and hour of day."""
    return charts.outage_type_trend(Inputs(spark, data_dir).permits())


def outage_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of permits for each outage type."""
    return charts.outage_type_distribution(Inputs(spark, data_dir).permits())


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count permits and trips by the values of each dimension column."""
    inputs = Inputs(spark, data_dir)
    return union_reports(
        charts.count_by_dimensions(inputs.permits(), [*_DIMENSIONS, "outage_type"]),
        charts.count_by_dimensions(inputs.trips(), _DIMENSIONS),
    )


def top_substations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten substations with the most permits."""
    return charts.top_substations(Inputs(spark, data_dir).permits())


def top_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five divisions with the most permits."""
    return charts.top_divisions(Inputs(spark, data_dir).permits())


def top_substations_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten substations for every filter combination available on the dashboard."""
    return charts.top_substations_cube(Inputs(spark, data_dir).permits())


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points of all five charts for every saved view."""
    inputs = Inputs(spark, data_dir)
    return charts.dashboard_charts(inputs.permits(), inputs.table("saved_views"))


def current_run_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points of all five charts for the current run of each feed and day.

    A chart is empty if the run's permit file is missing the column it needs.
    """
    runs, sheet_rows = Inputs(spark, data_dir).current_runs()
    permit_files = runs.select(*FEED_DAY_KEY, f"{PERMIT}.*")
    counts = charts.chart_counts(conform_report(permit_files, sheet_rows), FEED_DAY_KEY)
    return charts.chart_points(materialize(counts), FEED_DAY_KEY)
