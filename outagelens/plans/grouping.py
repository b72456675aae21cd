"""Grouping optimized for Spark's sort-based aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def sorted_aggregate(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``df.groupBy(*keys).agg(*aggregates)``, optimized for min/max of strings or structs.

    Spark uses sort-based aggregation for these, which is fast only when the 8-byte sort prefix of
    the first key distinguishes rows. Circles and record numbers share prefixes, so a hash of the
    keys is prepended to the grouping key.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    return df.groupBy(key_hash, *keys).agg(*aggregates).drop("_key_hash")
