import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc

from outagelens.llm import rows
from outagelens.llm.arrays import hashed_words, iter_text_chunks
from tests.llm.corpus import get_executed_plan


def test_global_positions_follow_sort_order_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        actual = rows.with_global_position(spark.range(500), [desc("id")]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, actual)) == [(i, 499 - i) for i in range(500)]


def test_repeat_rows_handles_zero_and_large_counts(spark):
    repeated_df = rows.repeat_rows(spark.range(0, 140_001, 70_000), col("id"), "copy")
    actual = (
        repeated_df.groupBy("id").agg(count_distinct("copy"), F.max("copy")).collect()
    )
    assert sorted(map(tuple, actual)) == [
        (70_000, 70_000, 69_999),
        (140_000, 140_000, 139_999),
    ]


def test_broadcasts_only_tables_within_size_limit(spark):
    large_df = spark.range(10**9)
    keys_df = spark.range(100)
    assert "BroadcastHashJoin" in get_executed_plan(
        large_df.join(rows.broadcast_if_small(keys_df), "id")
    )
    assert rows.broadcast_if_small(keys_df, max_bytes=100) is keys_df


def test_hashes_full_words_and_respects_text_boundaries():
    texts = pa.array(
        ["Longer-than-eight: abcdefghijklmnopQ", "", "abcdefghijklmnopq", "ab", "cd"]
    )
    hashes, counts = hashed_words(texts)
    assert counts.tolist() == [4, 0, 1, 1, 1]
    assert hashes[3] == hashes[4] != hashed_words(pa.array(["abcdefghijklmnopr"]))[0][0]
    assert len(np.unique(hashes)) == 6
    assert hashed_words(texts, with_signs=True)[1][0] == 7
    assert [len(chunk) for chunk in iter_text_chunks(texts, 20)] == [1, 2, 2]
