"""Data quality checks for exports and for rows the dashboard drops, misparses or can't select."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from outagelens.functions.hashing import digest
from outagelens.functions.numbers import exact_sum, parse_grouped_number
from outagelens.functions.text import is_non_empty, is_live, or_unknown
from outagelens.operators import cleaning
from outagelens.operators.prepare import ARCHIVE_ROLES, with_event_time
from outagelens.operators.selection import filter_live
from outagelens.plans.grouping import sorted_aggregate
from outagelens.plans.reuse import prevent_inlining
from outagelens.reports import PERMIT, SOURCE_ORDER_COLUMNS, TRIP
from outagelens.sources.schemas import CELL_COLUMNS

_TIME_ROLES = {PERMIT: ("issued_date", "issued_time"), TRIP: ("start_text",)}


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct non-null value (``text``) across ``columns`` with its count ``n``."""
    values = df.select(explode(array(*columns)).alias("text")).dropna()
    return values.groupBy("text").agg(count("*").alias("n"))


def find_undated_rows(
    raw_df: DataFrame, report: str, date_forms: Sequence[str] = ()
) -> DataFrame:
    """Return the raw rows that preparation drops, with the ``reason`` and a map of their ``cells``.

    ``is_live`` flags the live outages that are missing from the metrics as a result.
    """
    time_cells = array(*(ARCHIVE_ROLES[report][role] for role in _TIME_ROLES[report]))
    any_blank_sql = "exists(time_cells, cell -> coalesce(trim(cell), '') = '')"
    map_entries_sql = ", ".join(f"'{name}', {name}" for name in CELL_COLUMNS[report])
    return (
        prevent_inlining(with_event_time(raw_df, report, date_forms), "event_ts")
        .filter("event_ts IS NULL")
        .withColumn("time_cells", time_cells)
        .select(
            *SOURCE_ORDER_COLUMNS,
            "report_date",
            "time_cells",
            expr(f"if({any_blank_sql}, 'missing', 'invalid') AS reason"),
            is_live("status", report).alias("is_live"),
            expr(f"map({map_entries_sql}) AS cells"),
        )
    )


def export_quality(raw_df: DataFrame, report: str) -> DataFrame:
    """Count the blank, unparseable, duplicate, undated and misdated rows in each archived file.

    Duplicates are detected by a row hash, so only the hash is shuffled.
    """
    roles = ARCHIVE_ROLES[report]
    measures = {"consumers": roles["consumers"], "load_mw": roles["load_mw"]}
    end_text = col(roles["end_text"]) if report == TRIP else lit(None).cast("string")
    has_location = is_non_empty(roles["circle"]) & is_non_empty(roles["division"])
    issue_counts = (
        with_event_time(raw_df, report)
        .transform(cleaning.parse_timestamps, end_text, "end_ts")
        .transform(cleaning.coerce_measures, measures, default=None)
        .groupBy("source_file")
        .agg(
            count("*").alias("n_rows"),
            count_if(~has_location).alias("blank_place"),
            expr("count_if(consumers IS NULL) AS no_consumers"),
            expr("count_if(load_mw IS NULL) AS no_load"),
            expr("count_if(event_ts IS NULL) AS undated"),
            expr("count_if(to_date(event_ts) != report_date) AS other_day"),
            expr("count_if(end_ts < event_ts) AS ends_before_start"),
        )
    )
    distinct_counts = (
        raw_df.withColumn(
            "cells", expr(f"to_json(array({', '.join(CELL_COLUMNS[report])}))")
        )
        .withColumn("digest", digest("report_date", "cells"))
        .groupBy("source_file")
        .agg(count_distinct("digest.high", "digest.low").alias("different"))
    )
    return issue_counts.join(distinct_counts, "source_file").selectExpr(
        "source_file",
        "n_rows",
        "blank_place",
        "no_consumers",
        "no_load",
        "n_rows - different AS repeated",
        "undated",
        "other_day",
        "ends_before_start",
    )


def consumer_undercount(outages: DataFrame) -> DataFrame:
    """Sum live consumers per circle, as ``shown`` and as ``corrected`` for thousands separators.

    The dashboard parses ``1,234`` as 1. ``outages`` must include ``consumers_text``.
    """
    return (
        filter_live(outages)
        .withColumn("meant", parse_grouped_number("consumers_text"))
        .groupBy(or_unknown("circle"))
        .agg(
            count("meant").alias("grouped_rows"),
            exact_sum("consumers").alias("shown"),
            exact_sum(coalesce("meant", "consumers")).alias("corrected"),
        )
    )


def unreachable_trips(outages: DataFrame) -> DataFrame:
    """Return the circles and divisions whose trips no filter can select, with the ``reason``.

    Filter options only include values that occur in permits.
    """
    live_trip_sql = f"report = '{TRIP}' AND is_live"
    location_stats = outages.groupBy("circle", "division").agg(
        expr(f"bool_or(report = '{PERMIT}') AS offered"),
        expr(f"count_if(report = '{TRIP}') AS trips"),
        expr(f"count_if({live_trip_sql}) AS live_trips"),
        exact_sum(expr(f"if({live_trip_sql}, consumers, NULL)")).alias(
            "consumers_affected"
        ),
    )
    circle_has_permits = bool_or("offered").over(Window.partitionBy("circle"))
    reason = (
        when(isnull("circle"), "no_circle")
        .when(~circle_has_permits, "circle_not_offered")
        .when(~is_non_empty("division"), "no_division")
        .when(~col("offered"), "division_not_offered")
    )
    return location_stats.select(
        "circle",
        "division",
        reason.alias("reason"),
        "trips",
        "live_trips",
        "consumers_affected",
    ).filter("trips > 0 AND reason IS NOT NULL")


def dedupe_records(outages: DataFrame) -> DataFrame:
    """Return the latest row for each record, with its number of ``copies`` and first report date.

    Rows without a record number are treated as distinct records. Their source position is added to
    the grouping key, which spreads them across tasks and avoids skew.
    """
    fallback_keys = {
        f"_{name}": when(~is_non_empty("record_no"), col(name))
        for name in SOURCE_ORDER_COLUMNS
    }
    row_struct = struct(
        "report_date", *SOURCE_ORDER_COLUMNS, "status", "is_live", "event_ts"
    )
    records = sorted_aggregate(
        outages.withColumns(fallback_keys),
        ["report", "record_no", *fallback_keys],
        F.max(row_struct).alias("last"),
        count("*").alias("copies"),
        F.min("report_date").alias("first_report_date"),
    )
    return records.select(
        "report",
        *(f"last.{name}" for name in SOURCE_ORDER_COLUMNS),
        "record_no",
        "last.status",
        "last.is_live",
        "last.event_ts",
        "copies",
        "first_report_date",
    )
