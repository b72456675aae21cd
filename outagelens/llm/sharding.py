"""Shuffle a corpus into shards in two passes, using only built-in Spark functions.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform permutation
of the corpus (Rao, 1961; Sandelius, 1962), which is split into shards with equal row counts.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lead,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from outagelens.llm.rows import row_key, text_or_empty
from outagelens.plans.reuse import materialize
from outagelens.plans.running import with_running_aggregates

BUCKET_BYTES = 32 << 20

# Memory overhead per record, excluding its text. This also bounds the row count of a bucket.
_RECORD_BYTES = 128
_BUCKETS_PER_BLOCK = 4096


def assign_shards(
    docs_df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each document (``doc_id``, ``text``) a zero-based ``shard`` and contiguous ``slot``.

    Shard row counts differ by at most one. The texts are shuffled once, and the result is
    independent of the input partitioning. Duplicate texts are distributed like any others.

    Every row gets a unique position and keeps all its columns, including null, empty, very long or
    duplicate values. Only existing ``shard`` and ``slot`` columns are replaced. Empty input
    produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_hash = xxhash64(lit(seed), row_key()).alias("draw")
    hashes_df = materialize(
        docs_df.select(row_hash, octet_length(text_or_empty()).alias("size"))
    )
    total_rows, text_bytes = hashes_df.agg(count("*"), F.sum("size")).first()
    num_buckets = max(
        num_shards,
        math.ceil(((text_bytes or 0) + total_rows * _RECORD_BYTES) / bucket_bytes),
    )
    bucket = pmod("draw", lit(num_buckets)).cast("int").alias("bucket")

    counts_df = materialize(hashes_df.groupBy(bucket).count())
    block = expr(f"bucket div {_BUCKETS_PER_BLOCK}")
    cumulative_df = with_running_aggregates(
        counts_df, [], block, ["bucket"], sums={"through": col("count")}
    )
    offsets_df = cumulative_df.selectExpr("bucket", "through - count AS start")
    partitioned_df = counts_df.repartitionById(num_buckets, "bucket")
    permutations_df = materialize(
        fisher_yates_permutations(partitioned_df, seed).join(offsets_df, "bucket")
    )

    # Rows with the same ID and text have the same hash, so break ties on the remaining columns.
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    row_number = F.row_number().over(
        Window.partitionBy("bucket").orderBy("draw", tiebreaker)
    )
    return (
        docs_df.drop("shard", "slot")
        .select(row_hash, struct("*").alias("row"))
        .withColumn("bucket", bucket)
        .repartitionById(num_buckets, "bucket")
        .withColumn("arrival", row_number)
        .join(
            permutations_df.repartitionById(num_buckets, "bucket").hint("shuffle_hash"),
            "bucket",
        )
        .selectExpr("row", "start + element_at(places, arrival) AS position")
        .select("row.*", *_shard_and_slot_columns(total_rows, num_shards))
        .sortWithinPartitions("shard", "slot")
    )


def write_shards(
    docs_df: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory as Parquet and read it back.

    Each non-empty shard is a ``shard=<n>`` partition whose files each hold a sorted range of slots.
    """
    sharded_df = assign_shards(docs_df, num_shards, seed, bucket_bytes)
    sharded_df.write.partitionBy("shard").parquet(output_dir)
    return docs_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def fisher_yates_permutations(counts_df: DataFrame, seed: int = 0) -> DataFrame:
    """Compute the shuffled positions (``places``) for each ``bucket`` of ``count`` records.

    Step i picks a position j from 0 to i, moves the record at j to i, and puts record i at j.
    Spark arrays are immutable, so the moves are traced instead. A record stays in place until a
    later step picks its position, then moves to that step's index. A window function finds those
    next steps, and pointer doubling resolves each chain to its final position.
    """
    swap_index = f"pmod(xxhash64({seed}, bucket, step), step + 1)"
    placements_df = counts_df.selectExpr(
        "bucket", "explode(sequence(0, count - 1)) AS step"
    ).selectExpr(
        "bucket",
        "step",
        f"stack(2, false, {swap_index}, true, step) AS (displaced, place)",
    )
    position_window = Window.partitionBy("bucket", "place").orderBy("step", "displaced")
    moves_df = placements_df.withColumn(
        "onward", coalesce(lead("step").over(position_window), "place")
    )

    def collect_next_positions(condition: Column) -> Column:
        move = struct("step", col("onward").cast("int").alias("onward"))
        return sort_array(collect_list(when(condition, move))).onward

    # A record whose next position is less than its own step was never displaced.
    positions_expr = """
        aggregate(
            sequence(0, int(log2(size(later)))),
            later,
            (ends, doubling) -> transform(ends, place -> ends[place]),
            ends -> transform(sooner, (place, step) -> if(place < step, place, ends[place]))
        ) AS places"""
    return (
        moves_df.groupBy("bucket")
        .agg(
            collect_next_positions(~col("displaced")).alias("sooner"),
            collect_next_positions(col("displaced")).alias("later"),
        )
        .selectExpr("bucket", positions_expr)
    )


def _shard_and_slot_columns(total_rows: int, num_shards: int) -> list[Column]:
    """Map ``position`` to ``shard`` and ``slot``. The first shards each take one remainder row."""
    base_size, remainder = divmod(total_rows, num_shards)
    in_larger_shard = f"position < {remainder * (base_size + 1)}"
    offset = f"(position - {remainder * (base_size + 1)})"
    divisor = max(base_size, 1)
    shard = f"if({in_larger_shard}, position div {base_size + 1}, {remainder} + {offset} div {divisor})"
    slot = f"if({in_larger_shard}, position % {base_size + 1}, {offset} % {divisor})"
    return [expr(shard).cast("int").alias("shard"), expr(slot).alias("slot")]
