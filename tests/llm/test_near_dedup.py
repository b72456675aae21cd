import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from outagelens.llm import queries
from outagelens.llm.gray_index import find_spanning_edges
from outagelens.llm.near_dedup import (
    drop_near_duplicates,
    find_fingerprint_edges,
    gray_rank,
    simhash,
)
from outagelens.llm.rows import utf8_bytes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    sort_rows,
    generate_text,
    read_parquet_rows,
)


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_hamming_pairs(nodes, fingerprints, max_distance):
    return [
        (nodes[a], nodes[b])
        for a, b in np.argwhere(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
        )
    ]


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_parquet_rows(sample_dir, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [plain_simhash(doc["text"]) for doc in docs]
    components = reference_connected_components(
        ids, brute_force_hamming_pairs(ids, np.array(fingerprints, np.uint64), 3)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in zip(ids, fingerprints)
    ]
    assert sort_rows(queries.near_duplicates(spark, sample_dir).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(("distance", "page_size"), [(3, 7), (4, 300)])
def test_index_yields_same_connected_components_as_brute_force(
    spark, distance, page_size
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1] + [rng.getrandbits(64) for _ in range(150)]
    for _ in range(1200):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    unsigned = np.array(fingerprints, np.uint64)
    signed = unsigned.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges = find_fingerprint_edges(fingerprints_df, distance, page_size).collect()
    expected = brute_force_hamming_pairs(signed, unsigned, distance)
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected)


def test_dense_component_yields_fewer_edges_than_nodes():
    nodes, roots = find_spanning_edges(np.arange(4096, dtype=np.uint64), None, 3)
    assert len(nodes) == 4095 and not roots.any()


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes = [row.id for row in spark.range(16).orderBy(gray_rank(col("id"))).collect()]
    assert codes == [rank ^ rank >> 1 for rank in range(16)]


def test_simhash_matches_reference_for_edge_case_texts(spark):
    texts = [
        None,
        " ",
        "One",
        "a\x0bB",
        "a b c d",
        "É\xa0é\x1c x y",
        generate_text(1, 150_000),
    ]
    results = (
        create_df(spark, enumerate(texts))
        .select("doc_id", simhash(utf8_bytes()))
        .collect()
    )
    assert [fingerprint % 2**64 for _, fingerprint in sorted(results)] == list(
        map(plain_simhash, texts)
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = create_df(spark, EDGE_CASE_ROWS, clashing=True)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(row[:3] for row in deduped_df.collect()) == sort_rows(
        EDGE_CASE_ROWS[i] for i in (0, 3, 5, 7)
    )
