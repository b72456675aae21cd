"""Cluster substations by the hourly distribution of their permits."""

import math
from collections.abc import Sequence
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    expr,
    inline,
    struct,
    xxhash64,
)

from outagelens.functions.text import is_non_empty
from outagelens.operators.charts import hourly_trend
from outagelens.plans.reuse import materialize

Centroids = Sequence[Sequence[float]]

NUM_CLUSTERS = 4

_HOURS_PER_DAY = 24
_NUM_RANDOM_STARTS = 7
# Stop when an iteration reduces the sum of squared distances by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.005


def build_hourly_profiles(permits: DataFrame, min_permits: int = 20) -> DataFrame:
    """Build a ``profile`` of 24 hourly permit shares per substation with at least ``min_permits``."""
    shares_sql = f"transform(sequence(0, {_HOURS_PER_DAY - 1}), hour -> coalesce(by_hour[hour], 0) / permits)"
    return (
        hourly_trend(permits.filter(is_non_empty("substation")), ["substation"])
        .groupBy("substation")
        .agg(
            F.sum("n").alias("permits"),
            expr("map_from_entries(collect_list((hour, n))) AS by_hour"),
        )
        .filter(col("permits") >= min_permits)
        .selectExpr("substation", "permits", f"{shares_sql} AS profile")
    )


def cluster_profiles(profiles: DataFrame) -> DataFrame:
    """Add each profile's ``cluster`` and its ``distance`` from the cluster's mean profile.

    Runs k-means from several initializations at once and keeps the best fit. One initialization
    groups profiles by their busiest quarter of the day, so the result is never worse than that
    baseline; MLlib's k-means doesn't accept initial centroids. Each iteration is a single
    aggregation that collects only the centroids.
    """
    profiles = materialize(profiles)
    shuffled = profiles.select("profile").distinct().orderBy(xxhash64("profile"))
    seeds = [row.profile for row in shuffled.take(NUM_CLUSTERS * _NUM_RANDOM_STARTS)]
    if not seeds:
        return profiles.selectExpr("*", "0 AS cluster", "0D AS distance")

    quarters = sorted(
        summarize_clusters(_cluster_by_busiest_quarter(profiles)).collect()
    )
    centroid_sets = [
        [quarter.mean_profile for quarter in quarters],
        *batched(seeds, NUM_CLUSTERS),
    ]
    centroids, means = _run_kmeans(
        profiles, centroid_sets, wanted=min(len(seeds), NUM_CLUSTERS)
    )

    assigned = _assign_nearest_centroid(profiles, [centroids]).select(
        *profiles.columns, "cluster"
    )
    cluster_mean_sql = f"{_to_sql_array(means)}[cluster]"
    return assigned.withColumn(
        "distance", expr(f"sqrt({_squared_distance_sql(cluster_mean_sql)})")
    )


def _run_kmeans(
    profiles: DataFrame, centroid_sets: Sequence[Centroids], wanted: int
) -> tuple[Centroids, Centroids]:
    """Return the lowest-cost centroids and the means of the resulting clusters."""
    best_cost, best_fit = math.inf, None
    while True:
        summary = (
            _assign_nearest_centroid(profiles, centroid_sets)
            .groupBy("start", "cluster")
            .agg(
                _mean_profile(),
                F.sum("squared").alias("cost"),
                F.max(struct("squared", "profile")).alias("worst"),
            )
        )
        previous_cost, next_centroid_sets = best_cost, []
        fits = [
            list(rows)
            for _, rows in groupby(sorted(summary.collect()), itemgetter("start"))
        ]
        for centroids, clusters in zip(centroid_sets, fits):
            means = [cluster.mean_profile for cluster in clusters]
            cost = sum(cluster.cost for cluster in clusters)
            if len(means) < wanted:
                # Reseed an empty cluster with the profile farthest from its centroid.
                means.append(max(cluster.worst for cluster in clusters).profile)
            elif cost < best_cost:
                best_cost, best_fit = cost, (centroids, means)
            next_centroid_sets.append(means)
        centroid_sets = next_centroid_sets
        if len(fits[0]) == wanted and best_cost >= previous_cost * (
            1 - _CONVERGENCE_TOLERANCE
        ):
            return best_fit


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the ``size`` and ``mean_profile`` of each cluster."""
    return clustered.groupBy("cluster").agg(count("*").alias("size"), _mean_profile())


def _mean_profile() -> Column:
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in range(_HOURS_PER_DAY))
    return expr(f"array({means_sql}) AS mean_profile")


def _cluster_by_busiest_quarter(profiles: DataFrame) -> DataFrame:
    quarter_hours = _HOURS_PER_DAY // NUM_CLUSTERS
    counts = expr(f"""
        transform(sequence(1, {_HOURS_PER_DAY}, {quarter_hours}), first ->
            aggregate(slice(profile, first, {quarter_hours}), 0D, (n, share) -> n + rint(share * permits)))
    """)
    return profiles.withColumn("cluster", array_position(counts, array_max(counts)) - 1)


def _assign_nearest_centroid(
    profiles: DataFrame, centroid_sets: Sequence[Centroids]
) -> DataFrame:
    """Return one row per profile and ``start``, with the nearest ``cluster`` and ``squared`` distance."""
    nearest = expr(f"""
        transform({_to_sql_array(centroid_sets)}, (centres, start) -> array_min(
            transform(centres, (centre, cluster) -> named_struct(
                'squared', {_squared_distance_sql("centre")}, 'cluster', cluster, 'start', start))))
    """)
    return profiles.select("*", inline(nearest))


def _squared_distance_sql(centroid_sql: str) -> str:
    squared_diffs_sql = (
        f"zip_with(profile, {centroid_sql}, (x, y) -> (x - y) * (x - y))"
    )
    return f"aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)"


def _to_sql_array(numbers: float | Sequence) -> str:
    """Format nested sequences of floats as a SQL array literal."""
    if isinstance(numbers, float):
        return f"{numbers!r}D"
    return f"array({', '.join(map(_to_sql_array, numbers))})"
