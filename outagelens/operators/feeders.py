"""Timeline analysis of outages per feeder and substation.

These operators avoid pairwise joins of outages. They sweep over distinct timestamps, partitioned by
week, so a skewed substation with a third of all rows costs no more per row than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    struct,
    try_divide,
    unix_date,
    when,
)

from outagelens.functions.clock import hours_between, minutes_between, week_start
from outagelens.functions.text import is_non_empty, or_unknown, normalize_status
from outagelens.operators.cleaning import filter_positive_duration
from outagelens.plans.grouping import sorted_aggregate
from outagelens.plans.joins import join_aggregates
from outagelens.plans.ranking import top_k
from outagelens.plans.reuse import materialize, materialize_all, prevent_inlining
from outagelens.plans.running import with_running_aggregates
from outagelens.plans.timelines import as_of_join, merge_intervals
from outagelens.reports import PERMIT, SOURCE_ORDER_COLUMNS, TRIP

BURST_GAP_MINUTES = 30
BURST_MIN_TRIPS = 3

# Statuses of permits for which work never started.
_INACTIVE_STATUSES = ("NOT ISSUED", "CANCELLED")
_OPEN_END_TIMESTAMP = "TIMESTAMP_NTZ'9999-12-31 23:59:59'"


def feeder_downtime(outages: DataFrame) -> DataFrame:
    """Merge each feeder's overlapping or adjacent permits and trips into downtime intervals.

    Permits must have an ``end_ts`` column, as added by ``prepare_permits_with_end``.
    """
    intervals = filter_positive_duration(
        outages.filter(is_non_empty("feeder"))
    ).selectExpr(
        "feeder",
        "event_ts AS start_ts",
        "end_ts",
        f"int(report = '{PERMIT}') AS permits",
        f"int(report = '{TRIP}') AS trips",
    )
    aggregates = [F.sum(name).alias(name) for name in ("permits", "trips")]
    merged = merge_intervals(intervals, ["feeder"], "start_ts", "end_ts", aggregates)
    minutes = minutes_between("start_ts", "end_ts").alias("minutes")
    return merged.select("feeder", "start_ts", "end_ts", minutes, "permits", "trips")


def trips_during_permits(permits: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the trips that started while permits were active at their substation.

    ``permits`` counts the active permits, ``same_feeder`` counts those on the trip's own feeder,
    and ``earliest_issue`` is the issue time of the oldest active permit at the substation.
    Permits must have an ``end_ts`` column, as added by ``prepare_permits_with_end``.
    """
    feeder_key = ["substation", "feeder"]
    permit_intervals, trip_starts = materialize_all(
        filter_positive_duration(permits.filter(is_non_empty("substation"))).select(
            *feeder_key, "event_ts", "end_ts"
        ),
        trips.filter(is_non_empty("substation")).select(
            *SOURCE_ORDER_COLUMNS, *feeder_key, "event_ts"
        ),
    )
    substation_counts = _count_active_permits(
        permit_intervals, trip_starts, ["substation"]
    )
    feeder_counts = _count_active_permits(
        permit_intervals.filter(is_non_empty("feeder")), trip_starts, feeder_key
    ).selectExpr(*feeder_key, "event_ts", "permits AS same_feeder")
    return (
        trip_starts.join(substation_counts, ["substation", "event_ts"])
        .join(feeder_counts, [*feeder_key, "event_ts"], "left")
        .fillna({"same_feeder": 0})
        .select(
            *SOURCE_ORDER_COLUMNS,
            "substation",
            "permits",
            "same_feeder",
            "earliest_issue",
        )
    )


def returns_during_other_work(permits: DataFrame) -> DataFrame:
    """Find permits that were returned while others were still active on the same feeder.

    At that point the feeder appears safe to re-energize although a crew is still working on it.
    ``still_in_force`` counts the other active permits. Permits are deduplicated to their latest
    record. Live permits are treated as open-ended, and cancelled or unissued ones are excluded.
    Permits must have an ``end_ts`` column, as added by ``prepare_permits_with_end``.
    """
    fallback_key = when(~is_non_empty("record_no"), struct(*SOURCE_ORDER_COLUMNS))
    state_columns = ["feeder", "status", "is_live", "event_ts", "end_ts"]
    latest_record = F.max(
        struct("report_date", *SOURCE_ORDER_COLUMNS, *state_columns)
    ).alias("last")
    keyed_permits = permits.withColumn("unnumbered", fallback_key)
    issued = (
        sorted_aggregate(keyed_permits, ["record_no", "unnumbered"], latest_record)
        .select("record_no", "last.*")
        .filter(is_non_empty("feeder"))
        .filter(~normalize_status("status").isin(*_INACTIVE_STATUSES).eqNullSafe(True))
        .withColumn("end_ts", expr(f"if(is_live, {_OPEN_END_TIMESTAMP}, end_ts)"))
    )
    permit_intervals = materialize(
        filter_positive_duration(issued).drop("report_date", "status")
    )
    returned = permit_intervals.filter("NOT is_live")
    return_times = returned.selectExpr("feeder", "end_ts AS event_ts")
    active_counts = _count_active_permits(
        permit_intervals, return_times, ["feeder"]
    ).selectExpr("feeder", "event_ts AS end_ts", "permits AS still_in_force")
    return returned.join(active_counts, ["feeder", "end_ts"]).selectExpr(
        *SOURCE_ORDER_COLUMNS,
        "record_no",
        "feeder",
        "end_ts AS returned_at",
        "still_in_force",
    )


def _count_active_permits(
    permit_intervals: DataFrame, query_times: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the active permit count and earliest issue time at each query time with any active.

    The sweep runs in reverse time order: a return increments the count and an issue decrements it.
    If any permit is active, the earliest issue time among all permits returned later is that of
    the oldest active one.
    """
    deltas = permit_intervals.selectExpr(
        *by,
        "stack(2, end_ts, 1, event_ts, event_ts, -1, NULL) AS (event_ts, step, issued)",
    )
    timeline = (
        deltas.unionByName(
            query_times.select(*by, "event_ts"), allowMissingColumns=True
        )
        .groupBy(*by, "event_ts")
        .agg(F.sum("step").alias("step"), F.min("issued").alias("issued"))
    )
    running_counts = with_running_aggregates(
        timeline,
        by,
        block=-unix_date(week_start("event_ts")),
        order=[desc("event_ts")],
        sums={"permits": col("step")},
        minima={"earliest_issue": col("issued")},
        inclusive=False,
    )
    return running_counts.filter("permits > 0").drop("step", "issued")


def trips_after_work(permits: DataFrame, trips: DataFrame) -> DataFrame:
    """As-of join each trip to the last permit returned on its feeder, with no lookback limit.

    Permits must have an ``end_ts`` column, as added by ``prepare_permits_with_end``.
    """
    joined = as_of_join(
        left=trips.select(*SOURCE_ORDER_COLUMNS, "feeder", "event_ts"),
        right=prevent_inlining(permits.filter(is_non_empty("feeder")), "end_ts"),
        on=["feeder"],
        left_time="event_ts",
        right_time="end_ts",
        values=SOURCE_ORDER_COLUMNS,
        match="work",
    )
    return joined.select(
        *SOURCE_ORDER_COLUMNS,
        col("work.source_file").alias("permit_file"),
        col("work.source_row").alias("permit_row"),
        col("work.end_ts").alias("returned_at"),
        hours_between("work.end_ts", "event_ts").alias("hours_since"),
    )


def worst_feeders(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return each division's top ``k`` feeders by trip count, with their mean time between trips.

    Each feeder's trips are deduplicated by start time.
    """
    division_key = ["circle", "division"]
    feeder_stats = (
        trips.filter(is_non_empty("feeder"))
        .select(*map(or_unknown, division_key), "feeder", "event_ts")
        .distinct()
        .groupBy(*division_key, "feeder")
        .agg(
            count("*").alias("trips"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    mean_gap = try_divide(hours_between("first_ts", "last_ts"), col("trips") - 1)
    return top_k(feeder_stats, division_key, [-col("trips"), "feeder"], k).select(
        *division_key, "rank", "feeder", "trips", mean_gap.alias("mean_gap_hours")
    )


def substation_wide_trips(
    trips: DataFrame, window_minutes: int = 5, min_share: float = 0.25
) -> DataFrame:
    """Find windows of ``window_minutes`` clock minutes in which many feeders of a substation trip.

    These indicate an upstream fault, in the substation or its supply, rather than on the feeders.
    A window needs at least two distinct feeders and at least ``min_share`` of all feeders that ever
    tripped at the substation. Windows start in a minute that has a trip, and only the first of
    overlapping windows is reported.
    """
    trip_starts = materialize(
        trips.filter(is_non_empty("substation") & is_non_empty("feeder"))
        .select("substation", "feeder", "event_ts")
        .distinct()
        .withColumn(
            "minute", expr("timestampdiff(MINUTE, TIMESTAMP_NTZ'0000-01-01', event_ts)")
        )
    )
    feeder_counts = trip_starts.groupBy("substation").agg(
        count_distinct("feeder").alias("known_feeders")
    )
    windows = (
        trip_starts.withColumn(
            "opens", expr(f"explode(sequence(minute - {window_minutes - 1}, minute))")
        )
        .groupBy("substation", "opens")
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count_distinct("feeder").alias("feeders"),
            count("*").alias("trips"),
            F.min("minute").alias("minute"),
        )
        .filter("minute = opens AND feeders > 1")
    )
    with_counts = join_aggregates(windows, feeder_counts, ["substation"])
    candidates = materialize(
        with_counts.filter(col("feeders") >= min_share * col("known_feeders"))
    )
    overlapping_starts = candidates.selectExpr(
        "substation",
        "minute",
        f"explode(sequence(opens, opens + {window_minutes - 1})) AS opens",
    ).filter("opens > minute")
    return candidates.join(
        overlapping_starts, ["substation", "opens"], "left_anti"
    ).drop("opens", "minute")


def trips_to_episodes(trips: DataFrame) -> DataFrame:
    """Convert each trip that has a feeder into a single-trip episode for ``merge_episodes``."""
    return trips.filter(is_non_empty("feeder")).selectExpr(
        "feeder",
        "event_ts AS first_ts",
        "event_ts AS last_ts",
        "1L AS trips",
        "consumers AS max_consumers",
    )


def merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge each feeder's episodes that are at most ``BURST_GAP_MINUTES`` apart."""
    aggregates = [
        F.sum("trips").alias("trips"),
        F.max("max_consumers").alias("max_consumers"),
    ]
    return merge_intervals(
        episodes, ["feeder"], "first_ts", "last_ts", aggregates, BURST_GAP_MINUTES
    )


def filter_bursts(episodes: DataFrame) -> DataFrame:
    """Keep the merged episodes with at least ``BURST_MIN_TRIPS`` trips."""
    return episodes.filter(col("trips") >= BURST_MIN_TRIPS).select(
        "feeder", "first_ts", "last_ts", "trips", "max_consumers"
    )
