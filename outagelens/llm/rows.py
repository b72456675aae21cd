"""Shared helpers for keying, sampling and numbering rows, and applying keep/drop decisions.

Decisions are computed on narrow tables that identify a document by its ``row_key``: its ID and a
hash of its text. The hash only disambiguates rows with duplicate or null IDs. Unlike a generated
row number, the key is stable across task retries.
"""

import itertools
from collections.abc import Iterator, Sequence

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from outagelens.plans.joins import join_aggregates
from outagelens.plans.reuse import materialize

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_HASHED_ROW = 48
_MAX_REPEATS_PER_ARRAY = 65_536
_LOCAL_ID_BITS = 24


def text_or_empty(column: str | Column = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(column, lit(""))


def utf8_bytes(column: str | Column = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return text_or_empty(column).cast("binary")


def row_key() -> Column:
    """Return a document's join key. It is a struct, so it matches even when the ID is null."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("variant")
    )


def deterministic_uniform(*seeds: Column) -> Column:
    """Return a pseudorandom value in the open interval (0, 1) that depends only on ``seeds``."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / float(1 << 52)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size fits in ``max_bytes``."""
    row_bytes = octet_length(to_json(struct("*"))) + _BYTES_PER_HASHED_ROW
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= max_bytes else df


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return a deterministic uniform sample of at most ``max_rows`` rows by hashing ``key``.

    Rows are prefiltered on the hash, so the final limit sees few rows regardless of the task count.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(deterministic_uniform(key) < fraction)
        .orderBy(deterministic_uniform(key))
        .limit(max_rows)
    )


def generate_unique_ids() -> Iterator[int]:
    """Generate IDs unique across this stage's tasks. Materialize them before joining on them."""
    return itertools.count(TaskContext.get().partitionId() << _LOCAL_ID_BITS)


def repeat_rows(df: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row ``times`` times with a zero-based index, without building one large array."""
    chunk_starts = sequence(lit(0).cast("long"), times - 1, lit(_MAX_REPEATS_PER_ARRAY))
    chunk_indices = sequence(
        index_col, least(col(index_col) + _MAX_REPEATS_PER_ARRAY, times) - 1
    )
    chunks_df = df.withColumn(index_col, explode(when(times > 0, chunk_starts)))
    return chunks_df.withColumn(index_col, explode(chunk_indices))


def with_global_position(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add each row's zero-based ``position`` in a global sort.

    Each task numbers its own range partition. Only the partition sizes, one row per task, are
    moved to a single partition to compute the offsets, which are then broadcast.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"range": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )
    preceding_rows = F.sum("size").over(Window.orderBy("range")) - col("size")
    offsets_df = (
        sorted_df.groupBy("range")
        .agg(count("*").alias("size"), F.min("position").alias("first"))
        .select("range", (preceding_rows - col("first")).alias("shift"))
    )
    joined_df = sorted_df.join(broadcast(offsets_df), "range")
    return joined_df.select(
        *df.columns, (col("position") + col("shift")).alias("position")
    )


def select_group_survivors(
    members_df: DataFrame, group_col: str, survivor_key: Column
) -> DataFrame:
    """Mark one row in each group as kept.

    ``members_df`` has one row per ``row_key``, with ``rows`` counting the source rows that share
    the key. ``survivor_key`` is an aggregate expression that selects the key to keep. The result
    has one row per source row, with ``doc_id``, ``keep_id``, ``group_size`` and ``kept``. Skewed
    groups are partially aggregated before the shuffle and split by adaptive execution in the join.
    """
    groups_df = members_df.groupBy(group_col).agg(
        survivor_key.alias("winner"), F.sum("rows").alias("group_size")
    )
    return repeat_rows(
        join_aggregates(members_df, groups_df, [group_col]), col("rows"), "repeat"
    ).select(
        "row_key.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        expr("row_key = winner AND repeat = 0").alias("kept"),
        *members_df.drop("rows").columns,
    )


def apply_keep_decisions(
    df: DataFrame, key: Column, decisions_df: DataFrame
) -> DataFrame:
    """Filter ``df`` by ``decisions_df`` (``row_key``, ``kept``), preserving all columns.

    Rows whose key has mixed decisions are deduplicated to one row. Only keys with a dropped row are
    joined, so the texts aren't shuffled unless there are too many of those keys to broadcast.
    """
    affected_keys_df = materialize(
        decisions_df.groupBy("row_key")
        .agg(bool_or("kept").alias("some_stay"), bool_and("kept").alias("all_stay"))
        .filter("NOT all_stay")
    )
    keyed_df = df.select(key.alias("row_key"), struct("*").alias("row"))
    kept_df = keyed_df.join(
        broadcast_if_small(affected_keys_df.select("row_key")), "row_key", "left_anti"
    )
    mixed_keys_df = affected_keys_df.filter("some_stay").select("row_key")
    if not mixed_keys_df.isEmpty():
        duplicates_df = keyed_df.join(
            broadcast_if_small(mixed_keys_df), "row_key", "left_semi"
        )
        survivor = min_by("row", xxhash64(to_json("row"))).alias("row")
        kept_df = kept_df.unionByName(duplicates_df.groupBy("row_key").agg(survivor))
    return kept_df.select("row.*")
