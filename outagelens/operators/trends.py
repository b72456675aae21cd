"""Daily time series and distributions. Window partitions hold at most one row per calendar day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    median,
    try_divide,
    unix_date,
)

from outagelens.functions.text import or_unknown
from outagelens.operators.cleaning import filter_with_duration
from outagelens.plans.calendars import fill_missing_days
from outagelens.plans.joins import join_aggregates
from outagelens.plans.reuse import materialize
from outagelens.plans.running import with_running_aggregates
from outagelens.reports import PERMIT, TRIP

PERCENTILES = (50, 90, 99)


def rolling_outage_trend(outages: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day counts per division, and the week-over-week trip change."""
    division_key = ["circle", "division"]
    daily_counts = outages.groupBy(*map(or_unknown, division_key), "report_date").agg(
        expr(f"count_if(report = '{PERMIT}') AS permits"),
        expr(f"count_if(report = '{TRIP}') AS trips"),
    )
    date_window = Window.partitionBy(*division_key).orderBy(unix_date("report_date"))

    def rolling_sum(column: str, start_offset: int, end_offset: int) -> Column:
        return F.sum(column).over(date_window.rangeBetween(start_offset, end_offset))

    return fill_missing_days(daily_counts, division_key, "report_date").withColumns(
        {
            "permits_7d": rolling_sum("permits", -6, 0),
            "trips_7d": rolling_sum("trips", -6, 0),
            "trips_change": try_divide(
                rolling_sum("trips", -6, 0), rolling_sum("trips", -13, -7)
            )
            - 1,
        }
    )


def trip_spike_days(trips: DataFrame, mad_threshold: float = 5.0) -> DataFrame:
    """Flag days when a circle's trip count exceeds its median by more than ``mad_threshold`` MADs.

    The median absolute deviation (``mad``) is robust to outliers such as storm days. It is floored
    at 1 so that a low-volume circle isn't flagged for a single trip.
    """
    daily_counts = trips.groupBy(or_unknown("circle"), "report_date").agg(
        count("*").alias("trips")
    )
    circle_window = Window.partitionBy("circle")
    deviation = col("trips") - col("median_trips")
    return (
        fill_missing_days(daily_counts, ["circle"], "report_date")
        .withColumn("median_trips", median("trips").over(circle_window))
        .withColumn("mad", median(F.abs(deviation)).over(circle_window))
        .withColumn("is_spike", deviation > mad_threshold * greatest("mad", lit(1.0)))
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of trip duration per circle and shift.

    Spark's exact percentile holds a whole group in memory. To avoid that, groups are aggregated to
    counts per duration, and a distributed cumulative count locates each rank.
    """
    group_cols = ["circle", "shift"]
    by_duration = filter_with_duration(trips).groupBy(
        or_unknown("circle"), "shift", "duration_min"
    )
    counts = materialize(by_duration.count())
    group_sizes = counts.groupBy(*group_cols).agg(F.sum("count").alias("n"))
    cumulative = with_running_aggregates(
        counts,
        group_cols,
        block=floor(col("duration_min") / 60),
        order=["duration_min"],
        sums={"at_or_below": col("count")},
    )
    percentiles = (
        expr(f"min(if(100 * at_or_below >= {p} * n, duration_min, NULL)) AS p{p}_min")
        for p in PERCENTILES
    )
    mean = expr("sum(duration_min * count) / n AS mean_min")
    return (
        join_aggregates(cumulative, group_sizes, group_cols)
        .groupBy(*group_cols, "n")
        .agg(mean, *percentiles)
    )
