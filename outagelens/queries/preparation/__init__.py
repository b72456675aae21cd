"""Queries that transform raw archive rows into clean, typed tables."""

from pyspark.sql import DataFrame, SparkSession

from outagelens.jobs import archive
from outagelens.operators import cleaning, prepare, selection
from outagelens.operators.quality import count_distinct_values
from outagelens.plans.reuse import new_scratch_path
from outagelens.queries.inputs import Inputs
from outagelens.reports import PERMIT, SOURCE_ORDER_COLUMNS, TRIP
from outagelens.sources.tables import read_table


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct trip start or end string with its parsed timestamp and count."""
    time_cols = ["interruption_start_time", "interruption_end_time"]
    value_counts = count_distinct_values(
        read_table(spark, data_dir, "trip_rows"), time_cols
    )
    return cleaning.parse_timestamps(value_counts, "text", into="ts").select(
        "text", "ts", "n"
    )


def combine_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw permit's date and time strings with the combined issue timestamp."""
    date_time_cols = ("ptw_issued_date", "ptw_issued_time")
    raw_df = read_table(spark, data_dir, "permit_rows").select(
        *SOURCE_ORDER_COLUMNS, *date_time_cols
    )
    return cleaning.combine_date_time(raw_df, *date_time_cols, into="event_ts")


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct consumer or load string with its parsed value and count."""
    permits, trips = Inputs(spark, data_dir).raw_archive()
    measures_df = permits.select("load_mw", prepare.consumers_text(PERMIT)).union(
        trips.select("load_mw", prepare.consumers_text(TRIP))
    )
    value_counts = count_distinct_values(measures_df, measures_df.columns)
    return cleaning.coerce_measures(
        value_counts, {"number": "text"}, default=None
    ).selectExpr(
        "text", "coalesce(number, 0) AS value", "number IS NOT NULL AS has_number", "n"
    )


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and event time of each permit and trip with a parseable event time."""
    return (
        Inputs(spark, data_dir)
        .outages()
        .select("report", *SOURCE_ORDER_COLUMNS, "event_ts")
    )


def with_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work shift of each permit and trip with a valid event time."""
    return cleaning.with_shift(drop_undated(spark, data_dir))


def with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day of each permit and trip with a valid event time."""
    return cleaning.with_hour(drop_undated(spark, data_dir))


def with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and signed duration of each trip with a valid event time."""
    trips = Inputs(spark, data_dir).trips()
    return trips.select(*SOURCE_ORDER_COLUMNS, "event_ts", "end_ts", "duration_min")


def prepare_permits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw permit rows into the prepared permit table, and return that table."""
    raw_df = read_table(spark, data_dir, "permit_rows")
    return archive.load_permits(
        raw_df, output or new_scratch_path(spark, "permits")
    ).read("permits")


def prepare_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw trip rows into the prepared trip table, and return that table."""
    raw_df = read_table(spark, data_dir, "trip_rows")
    return archive.load_trips(raw_df, output or new_scratch_path(spark, "trips")).read(
        "trips"
    )


def json_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the cleaned permits and trips as JSON Lines, and return the lines.

    The files are gzipped, unless ``compression`` is set to ``none`` or another codec.
    """
    output = output or new_scratch_path(spark, "json")
    return archive.export_json(
        *Inputs(spark, data_dir).raw_archive(), output, compression
    )


def report_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the archive to the permits and live trips dated on their report date."""
    return selection.filter_report_window(Inputs(spark, data_dir).outages()).select(
        "report", *SOURCE_ORDER_COLUMNS, "report_date", "event_ts", "status"
    )
