"""Build a Spark session tuned for this library's jobs.

Results do not depend on these settings: every operator also works in an externally created session,
in any time zone and with ANSI mode on or off.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh overflows the default codegen cache, which would make every batch recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` threads, or on the ``spark-submit`` master."""
    config = dict(_DEFAULT_SPARK_CONF)
    if local_cores is not None:
        config["spark.master"] = f"local[{local_cores}]"
        config["spark.sql.shuffle.partitions"] = str(local_cores)
    config.update(settings or {})
    return SparkSession.builder.appName("outagelens").config(map=config).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for work whose cost is not reflected in its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)
