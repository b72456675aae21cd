"""Top-k rows per group, without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

_NUM_SALT_BUCKETS = 64


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return each group's ``k`` smallest rows by ``order``, ranked from 1.

    ``order`` must contain plain ascending expressions and produce no ties; negate a count to sort
    it descending. Each group is salted into a fixed number of buckets, and each task keeps only
    ``k`` rows per bucket before the shuffle. The final sort sees only each bucket's top ``k`` rows.
    """
    if not by:
        entry = struct(struct(*order).alias("key"), struct(*df.columns).alias("row"))
        top_df = (
            df.orderBy(*order)
            .limit(k)
            .agg(sort_array(collect_list(entry)).alias("best"))
        )
        exploded_df = top_df.select(posexplode("best"))
        return exploded_df.select("col.row.*", (col("pos") + 1).alias(rank_col))

    def keep_top_k(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    salted_df = df.withColumn("_heat", pmod(xxhash64(*order), _NUM_SALT_BUCKETS))
    return keep_top_k(keep_top_k(salted_df, *by, "_heat").drop("_heat", rank_col), *by)
