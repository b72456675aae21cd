"""Approximate aggregations using bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    pmod,
    xxhash64,
)

from outagelens.functions.clock import week_start
from outagelens.functions.text import is_non_empty, or_unknown
from outagelens.operators.cleaning import filter_with_duration
from outagelens.operators.trends import PERCENTILES

# Percentiles have a relative rank error of at most 1/2000.
_PERCENTILE_ACCURACY = 2000
# 2^14 registers give distinct counts a standard error of 0.8 percent.
_HLL_BITS = 14
# Tracking this many items per candidate bounds the count error to 1/20 of the requested share.
_TRACKED_PER_CANDIDATE = 25
# Spark's sketch tracks at most one million items.
MIN_BUSY_SHARE = 0.00005
_NAME_BUCKETS = 64


def approx_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate trip duration percentiles per substation, plus an overall row with a null name."""
    quantiles = [p / 100 for p in PERCENTILES]
    estimates = (
        filter_with_duration(trips)
        .select(or_unknown("substation"), "duration_min")
        .rollup("substation")
        .agg(
            count("*").alias("n"),
            percentile_approx("duration_min", quantiles, _PERCENTILE_ACCURACY).alias(
                "found"
            ),
        )
    )
    percentile_cols = (
        get("found", index).alias(f"p{p}_min") for index, p in enumerate(PERCENTILES)
    )
    return estimates.select("substation", "n", *percentile_cols)


def daily_feeder_sketches(outages: DataFrame) -> DataFrame:
    """Count ``outages`` and build a HyperLogLog ``sketch`` of feeders per circle and report date."""
    return (
        outages.filter(is_non_empty("feeder"))
        .groupBy(or_unknown("circle"), "report_date")
        .agg(
            count("*").alias("outages"),
            hll_sketch_agg("feeder", _HLL_BITS).alias("sketch"),
        )
    )


def approx_distinct_feeders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``feeders`` by circle and week from daily sketches. Null keys mark totals."""
    weekly = sketches.withColumn("week_start", week_start("report_date"))
    return weekly.cube("circle", "week_start").agg(
        F.sum("outages").alias("outages"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("feeders"),
    )


def approx_busy_substations(permits: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the substations with at least ``share`` of all permits, using bounded memory.

    The frequent-items sketch never underestimates a reported item, so there are no false negatives.
    Names are hashed into buckets with one sketch each, so no single task has to merge all sketches.
    """
    if not MIN_BUSY_SHARE <= share <= 1:
        raise ValueError(
            f"The share must lie between {MIN_BUSY_SHARE} and 1; else count exactly."
        )
    num_candidates = 2 * math.ceil(1 / share)
    max_items_tracked = num_candidates * _TRACKED_PER_CANDIDATE
    summary = (
        permits.select(or_unknown("substation"))
        .groupBy(pmod(xxhash64("substation"), _NAME_BUCKETS))
        .agg(
            expr(
                f"approx_top_k(substation, {num_candidates}, {max_items_tracked}) AS busiest"
            ),
            count("*").alias("total"),
        )
        .agg(
            flatten(collect_list("busiest")).alias("busiest"),
            F.sum("total").alias("total"),
        )
    )
    estimates = summary.select(
        inline("busiest").alias("substation", "n_estimate"), "total"
    )
    return estimates.filter(col("n_estimate") / col("total") >= share)
