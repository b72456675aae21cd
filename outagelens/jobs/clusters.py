"""Cluster substations by hour-of-day profile and store the assignments and cluster summaries."""

from pyspark.sql import DataFrame, SparkSession

from outagelens.models.profiles import (
    NUM_CLUSTERS,
    cluster_profiles,
    summarize_clusters,
    build_hourly_profiles,
)
from outagelens.plans.reuse import temporary_steps
from outagelens.sources.store import Store


def open_cluster_store(spark: SparkSession, output: str) -> Store:
    """Open the store of ``members`` (assignments) and ``clusters`` (sizes and mean profiles)."""
    return Store(spark, output, keys=["cluster"])


@temporary_steps()
def cluster_substations(permits: DataFrame, output: str) -> Store:
    """Cluster the substations in the prepared permits, overwriting any previous clustering."""
    spark = permits.sparkSession
    members = cluster_profiles(build_hourly_profiles(permits))
    cluster_ids = spark.range(NUM_CLUSTERS, numPartitions=1).selectExpr(
        "int(id) AS cluster"
    )
    store = open_cluster_store(spark, output)
    store.begin().replace(
        cluster_ids, {"members": members, "clusters": summarize_clusters(members)}
    )
    return store
