"""As-of joins and interval merging, with each key's timeline partitioned by week.

Rows are first aggregated to one per key and timestamp. A week has 604,800 seconds, so a window
partition sorts at most about that many rows, regardless of key skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_add, when

from outagelens.functions.clock import week_start
from outagelens.plans.grouping import sorted_aggregate
from outagelens.plans.reuse import materialize
from outagelens.plans.running import with_running_aggregates


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    values: Sequence[str],
    match: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    The new struct column ``match`` holds ``right_time`` and ``values``, or null if no row matches.
    Ties are broken by the greatest ``values``. Both sides are first aggregated to one row per key
    and timestamp, which avoids join fan-out and duplicate rows. ``left`` is read twice.
    """
    candidates_df = right.select(
        *on, col(right_time).alias(left_time), struct(right_time, *values).alias(match)
    )
    join_keys = [*on, left_time]
    union_df = candidates_df.unionByName(
        left.select(join_keys), allowMissingColumns=True
    ).dropna(subset=join_keys)
    timeline_df = materialize(
        sorted_aggregate(union_df, join_keys, F.max(match).alias(match))
    )
    latest_df = with_running_aggregates(
        timeline_df, on, week_start(left_time), [left_time], maxima={match: col(match)}
    )
    return left.join(latest_df, join_keys, "left")


def merge_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    aggregates: Sequence[Column],
    gap_minutes: int = 0,
) -> DataFrame:
    """Merge each key's intervals that overlap, are adjacent or are at most ``gap_minutes`` apart.

    Returns ``by``, ``start``, ``end`` and ``aggregates`` for each merged interval. The aggregates
    are applied twice, so each must be able to re-aggregate its own output and be aliased to its
    input column, e.g. ``F.sum("n").alias("n")``. For the same reason, the output is a valid input.
    """
    max_end = F.max(end).alias(end)
    per_start_df = intervals.groupBy(*by, start).agg(max_end, *aggregates)
    labelled_df = with_merged_start(per_start_df, by, start, end, gap_minutes)
    return labelled_df.groupBy(*by, col("merged_start").alias(start)).agg(
        max_end, *aggregates
    )


def with_merged_start(
    intervals: DataFrame, by: Sequence[str], start: str, end: str, gap_minutes: int = 0
) -> DataFrame:
    """Add ``merged_start``, the start of the merged interval that each row belongs to.

    ``intervals`` must have one row per key and start. A row begins a new merged interval unless an
    earlier one ends at most ``gap_minutes`` before it starts.
    """
    week = week_start(start)
    prior_end_df = with_running_aggregates(
        materialize(intervals),
        by,
        week,
        [start],
        maxima={"_reached": col(end)},
        inclusive=False,
    )
    is_continuation = col(start) <= timestamp_add(
        "MINUTE", lit(gap_minutes), "_reached"
    )
    flagged_df = materialize(
        prior_end_df.withColumn("_continues", is_continuation).drop("_reached")
    )
    new_start = when(col("_continues"), None).otherwise(col(start))
    return with_running_aggregates(
        flagged_df, by, week, [start], maxima={"merged_start": new_start}
    ).drop("_continues")
