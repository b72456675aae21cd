import math
import re

import numpy as np
import pyarrow as pa
import pytest

from outagelens.llm import queries
from outagelens.llm.bit_codes import Quantizer
from outagelens.llm.neighbours import (
    find_bounded_candidates,
    build_index,
    find_nearest_neighbours,
)
from tests.llm.corpus import create_df, get_executed_plan, read_parquet_rows

VECTOR_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))]
)


def assert_close_to_brute_force(results, vectors, k):
    hits, query_ids = 0, range(0, len(vectors), 20)
    for query_id in query_ids:
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -np.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row.query_id == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:k]))
    assert hits >= 0.97 * k * len(query_ids)


def test_query_has_high_recall_and_exact_scores(spark, sample_dir):
    rows = sorted(
        read_parquet_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert_close_to_brute_force(
        queries.nearest_vectors(spark, sample_dir).collect(), vectors, 20
    )


def test_high_recall_across_cells_for_clustered_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 40)) + 2 * rng.normal(size=(6, 40)).repeat(
        500, axis=0
    )
    vectors = (vectors * rng.lognormal(0, 0.3, (3000, 1)) + 1).astype(np.float32)
    vectors_df = create_df(spark, enumerate(vectors), VECTOR_SCHEMA)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = find_nearest_neighbours(
        build_index(vectors_df), query_df, 10, cell_values=40_000
    )
    assert_close_to_brute_force(result_df.collect(), vectors.astype(float), 10)


def test_candidate_search_prunes_most_vectors_without_scanning_embeddings(spark):
    vectors = np.random.default_rng(3).normal(size=(8000, 64)).astype(np.float32)
    vectors[4000:] = vectors[0]
    vectors_df = create_df(spark, enumerate(vectors), VECTOR_SCHEMA)
    candidates = find_bounded_candidates(
        build_index(vectors_df), vectors_df.limit(10), 10, 1.4, 1 << 20
    )
    index_columns, query_columns = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(candidates)
    )
    assert (
        "code" in index_columns
        and "embedding" not in index_columns
        and "floor" in query_columns
    )
    assert 10 * 10 <= candidates.count() < 10 * 300


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20_000, 100)) + 0.5
    query = rng.normal(size=100)
    quantizer = Quantizer.around(vectors.mean(axis=0), seed=0)
    codes = quantizer.encode(vectors)
    residuals = quantizer.stand_ins(codes) @ query - vectors @ query
    residuals /= codes.errors * np.linalg.norm(query)
    assert codes.words.nbytes == 20_000 * 16
    assert abs(residuals.mean()) < 0.05 and (residuals < -2.5).mean() < 0.01


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = create_df(
        spark, [(vec_id, [0.1, 0.2, 0.3]) for vec_id in range(400)], VECTOR_SCHEMA
    )
    results = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 1"), 3
    ).collect()
    assert sorted(row[:3] for row in results) == [(1, 1, 0), (1, 2, 2), (1, 3, 3)]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        (0, [1, 2]),
        (1, [2]),
        (1, [2]),
        (2, [-1, 0, 9]),
        (2, [-2, 0]),
        (None, [5, 5]),
    ]
    vectors_df = create_df(
        spark, rows + list(enumerate(invalid_vectors, 10)), VECTOR_SCHEMA, clashing=True
    )
    query_df = vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    results = find_nearest_neighbours(build_index(vectors_df), query_df, 20).collect()
    assert sorted(map(tuple, results)) == [(0, 1, 1, 2.0), (0, 2, 2, -1.0)]
