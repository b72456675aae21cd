import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit, xxhash64

from outagelens.llm import queries
from outagelens.llm.rows import row_key
from outagelens.llm.sharding import assign_shards, fisher_yates_permutations
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    sort_rows,
    get_executed_plan,
    read_parquet_rows,
)


def test_permutations_match_reference_fisher_yates_shuffle(spark):
    counts_df = spark.range(12).selectExpr(
        "int(id) AS bucket", "id * id * id + 1 AS count"
    )
    swaps_expr = "transform(sequence(0, count - 1), step -> pmod(xxhash64(7, bucket, step), step + 1))"
    permutations = dict(fisher_yates_permutations(counts_df, seed=7).collect())
    for bucket, swap_indices in counts_df.selectExpr("bucket", swaps_expr).collect():
        records = []
        for step, swap_index in enumerate(swap_indices):
            records.append(step)
            records[step], records[swap_index] = records[swap_index], records[step]
        assert permutations[bucket] == np.argsort(records).tolist()


def test_shards_and_slots_match_reference_two_pass_shuffle(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id % 7) AS text")
    hashed_docs = sorted(docs.select(xxhash64(lit(5), row_key()), "doc_id").collect())
    steps_df = spark.range(300).selectExpr("int(id % 3) AS bucket", "id div 3 AS step")
    swap_expr = "pmod(xxhash64(5, bucket, step), step + 1)"
    swap_indices = dict(
        steps_df.selectExpr("struct(bucket, step)", swap_expr).collect()
    )
    shuffled_ids = []
    for bucket in range(3):
        records = [doc_id for row_hash, doc_id in hashed_docs if row_hash % 3 == bucket]
        for step in range(len(records)):
            swap_index = swap_indices[bucket, step]
            records[step], records[swap_index] = records[swap_index], records[step]
        shuffled_ids += records
    expected_slots = [
        (shard, slot)
        for shard, num_rows in enumerate([34, 33, 33])
        for slot in range(num_rows)
    ]
    actual = {
        row.doc_id: (row.shard, row.slot)
        for row in assign_shards(docs, 3, seed=5).collect()
    }
    assert actual == dict(zip(shuffled_ids, expected_slots))


def test_assignment_is_deterministic_for_rows_differing_only_in_non_key_columns(spark):
    rows = [(1, "the same", f"source {n}") for n in range(40)]
    forward_result, reversed_result = (
        assign_shards(create_df(spark, data), 3).collect()
        for data in (rows, rows[::-1])
    )
    assert sort_rows(forward_result) == sort_rows(reversed_result)


def test_written_shards_contain_each_document_once_in_slot_order(
    spark, sample_dir, tmp_path
):
    actual = queries.shuffled_shards(
        spark, sample_dir, str(tmp_path / "shards")
    ).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_parquet_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)

    sizes = Counter(row.shard for row in actual)
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    expected_slots = [
        (shard, slot) for shard in range(24) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in actual) == expected_slots
    for file in tmp_path.rglob("*.parquet"):
        assert (np.diff(pq.ParquetFile(file).read()["slot"]) == 1).all()


def test_duplicates_are_evenly_distributed_regardless_of_input_partitioning(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id < 2000, 'copy', string(id)) AS text"
    )
    sharded_df = assign_shards(docs, 4, bucket_bytes=100_000)
    assert (
        "Python" not in get_executed_plan(sharded_df)
        and get_executed_plan(sharded_df).count("Exchange") == 2
    )
    rows = sorted(sharded_df.collect())
    assert all(
        430 < count < 570
        for count in Counter(row.shard for row in rows[:2000]).values()
    )
    assert abs(np.corrcoef(range(6000), [row.slot for row in rows])[0, 1]) < 0.05
    assert (
        sorted(assign_shards(docs.repartition(3), 4, bucket_bytes=100_000).collect())
        == rows
    )


def test_assigns_all_edge_case_rows_with_more_shards_than_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, "x" * 3_000_000, "a")]
    docs = create_df(spark, rows, clashing=True)
    sharded_df = assign_shards(docs.withColumnRenamed("kept", "Shard"), 12)
    assert sharded_df.columns == [*docs.drop("kept").columns, "shard", "slot"]
    actual = sharded_df.collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(rows)
    assert sorted(row[-2:] for row in actual) == [
        (shard, 0) for shard in range(len(rows))
    ]
