"""Reliability indices for external reporting.

Unlike the dashboard KPIs, these deduplicate trips and parse consumer counts with thousands
separators, such as ``1,234``. A trip is assigned to its feeder's circle, even if its own row spells
the circle differently or omits it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    expr,
    first,
    greatest,
    last,
    lead,
    lit,
    max_by,
    next_day,
    row_number,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from outagelens.functions.clock import seconds_between, week_start
from outagelens.functions.numbers import parse_grouped_number
from outagelens.functions.text import UNKNOWN, is_non_empty, or_unknown
from outagelens.operators.cleaning import filter_positive_duration
from outagelens.operators.prepare import consumers_text, prepare_trips
from outagelens.plans.grouping import sorted_aggregate
from outagelens.plans.reuse import materialize
from outagelens.reports import SOURCE_ORDER_COLUMNS, TRIP

# IEEE 1366 classifies interruptions up to this duration as momentary, and longer ones as sustained.
MOMENTARY_THRESHOLD_SECONDS = 5 * 60

_MIN_DATE = "DATE'-0001-01-01'"


def prepare_interruptions(raw_trips: DataFrame) -> DataFrame:
    """Deduplicate ended trips by feeder and start time, keeping the latest record."""
    trips = prepare_trips(raw_trips, keep=["cause", consumers_text(TRIP)])
    consumers = greatest(
        coalesce(parse_grouped_number("consumers_text"), "consumers"), lit(0.0)
    )
    record = struct(
        "report_date",
        *SOURCE_ORDER_COLUMNS,
        _normalize_circle("circle"),
        or_unknown("cause"),
        consumers.alias("consumers"),
        seconds_between("event_ts", "end_ts").cast("double").alias("seconds"),
    )
    ended_trips = filter_positive_duration(trips.filter(is_non_empty("feeder")))
    deduplicated = sorted_aggregate(
        ended_trips, ["feeder", "event_ts"], F.max(record).alias("last")
    )
    return deduplicated.select("feeder", "event_ts", "last.*").drop(
        "report_date", *SOURCE_ORDER_COLUMNS
    )


def build_feeder_periods(register: DataFrame, interruptions: DataFrame) -> DataFrame:
    """Build week-aligned validity periods of each feeder's ``circle`` and consumers ``served``.

    Each week uses the register entry in effect on its Monday; the highest ``entry_id`` breaks ties
    on ``valid_from``. A feeder's first entry also applies to earlier weeks. Missing consumer counts
    are forward-filled, then back-filled. An unregistered feeder gets the most frequent circle among
    its trips, and its maximum interrupted consumer count as ``served``.
    """
    entries = register.groupBy(col("feeder_name").alias("feeder"), "valid_from").agg(
        max_by(_normalize_circle("circle_name"), "entry_id").alias("circle"),
        max_by("consumers_served", "entry_id").cast("double").alias("counted"),
    )
    feeder_window = Window.partitionBy("feeder").orderBy("valid_from")
    following_window = feeder_window.rowsBetween(0, Window.unboundedFollowing)
    effective_monday = next_day(date_sub("valid_from", 1), "Monday")
    fill_values = last("counted", True).over(feeder_window), first(
        "counted", True
    ).over(following_window)
    registered = entries.select(
        "feeder",
        "circle",
        coalesce(*fill_values).alias("served"),
        when(row_number().over(feeder_window) > 1, effective_monday)
        .otherwise(expr(_MIN_DATE))
        .alias("since"),
        lead(effective_monday).over(feeder_window).alias("until"),
    )
    unregistered = (
        interruptions.groupBy("feeder", "circle")
        .agg(count("circle").alias("mentions"), F.max("consumers").alias("most"))
        .join(register.selectExpr("feeder_name AS feeder"), "feeder", "left_anti")
        .groupBy("feeder")
        .agg(
            expr("max((mentions, circle)).circle AS circle"),
            F.max("most").alias("served"),
        )
        .withColumn("since", expr(_MIN_DATE))
    )
    periods = registered.unionByName(unregistered, allowMissingColumns=True)
    return periods.fillna({"circle": UNKNOWN, "served": 0})


def reliability_indices(interruptions: DataFrame, register: DataFrame) -> DataFrame:
    """Compute SAIFI, SAIDI, CAIDI and MAIFI for each circle and week with trips.

    ``saifi`` and ``maifi`` are the sustained and momentary interruptions per consumer served.
    ``saidi_min`` is the sustained interruption minutes per consumer served, and ``caidi_min`` is
    the mean duration of a sustained interruption. ``consumers_served`` covers all of the circle's
    feeders that week according to ``build_feeder_periods``, whether or not they tripped.
    """
    interruptions = materialize(interruptions)
    periods = materialize(build_feeder_periods(register, interruptions))
    is_sustained = f"seconds > {MOMENTARY_THRESHOLD_SECONDS}"
    impacts = _join_feeder_periods(interruptions, periods).selectExpr(
        "circle",
        "week_start",
        f"if({is_sustained}, consumers, 0) AS sustained",
        f"if({is_sustained}, 0, consumers) AS momentary",
        f"if({is_sustained}, consumers * seconds, 0) / 60 AS minutes",
    )
    served_decimal = "cast(served AS decimal(28, 6))"
    served_deltas = periods.selectExpr(
        "circle",
        f"stack(2, since, {served_decimal}, until, -{served_decimal}) AS (week_start, change)",
    ).dropna()
    cumulative_window = Window.partitionBy("circle").orderBy("week_start")
    weekly_totals = (
        impacts.unionByName(served_deltas, allowMissingColumns=True)
        .groupBy("circle", "week_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("sustained", "momentary", "minutes", "change")
            )
        )
        .withColumn(
            "consumers_served", F.sum("change").over(cumulative_window).cast("double")
        )
    )
    return weekly_totals.filter("sustained IS NOT NULL").selectExpr(
        "circle",
        "week_start",
        "consumers_served",
        "try_divide(sustained, consumers_served) AS saifi",
        "try_divide(minutes, consumers_served) AS saidi_min",
        "try_divide(minutes, sustained) AS caidi_min",
        "try_divide(momentary, consumers_served) AS maifi",
    )


def trip_cause_pareto(interruptions: DataFrame, register: DataFrame) -> DataFrame:
    """Rank each circle's trip causes by consumer-minutes and add their cumulative share."""
    interruptions = materialize(interruptions)
    with_circle = _join_feeder_periods(
        interruptions, build_feeder_periods(register, interruptions)
    )
    cause_totals = with_circle.groupBy("circle", "cause").agg(
        count("*").alias("trips"),
        expr("sum(consumers * seconds) / 60 AS consumer_minutes"),
    )
    circle_window = Window.partitionBy("circle")
    rank_window = circle_window.orderBy(desc("consumer_minutes"), "cause")
    minutes_sum = F.sum("consumer_minutes")
    return cause_totals.withColumns(
        {
            "rank": row_number().over(rank_window),
            "cumulative_share": try_divide(
                minutes_sum.over(rank_window), minutes_sum.over(circle_window)
            ),
        }
    )


def _normalize_circle(column: str) -> Column:
    """Trim and uppercase a circle name, returning null if it is blank or unknown."""
    name = upper(trim(column))
    return when(~name.isin("", UNKNOWN.upper()), name).alias("circle")


def _join_feeder_periods(interruptions: DataFrame, periods: DataFrame) -> DataFrame:
    with_week = interruptions.drop("circle").withColumn(
        "week_start", week_start("event_ts")
    )
    is_in_period = "since <= week_start AND (until IS NULL OR week_start < until)"
    return with_week.join(periods, "feeder").filter(is_in_period)
