import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from outagelens.llm import nra, queries
from outagelens.llm.arrays import lengths_to_offsets
from outagelens.llm.lexical_search import build_index, search
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_sql,
    create_df,
    sort_rows,
    generate_text,
)

ITEM_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(rows, items, k):
    doc_terms = [(row[0], Counter(terms(row[1]))) for row in rows if terms(row[1])]
    doc_freq = Counter(term for _, term_freq in doc_terms for term in term_freq)
    num_docs = len(doc_terms)
    total_terms = sum(term_freq.total() for _, term_freq in doc_terms)
    length_norms = [
        25 + 75 * term_freq.total() * num_docs // total_terms
        for _, term_freq in doc_terms
    ]

    def score(query_terms, term_freq, norm):
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * term_freq[term] // (1000 * term_freq[term] + 8 * norm))
            * query_terms[term]
            for term in query_terms.keys() & term_freq.keys()
        )

    results = []
    for item_id, text in items:
        query_terms = Counter(terms(text))
        scored = [
            (doc_id, score(query_terms, term_freq, norm))
            for (doc_id, term_freq), norm in zip(doc_terms, length_norms)
        ]
        scored.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0]))
        results += [
            (item_id, rank, *pair) for rank, pair in enumerate(scored[:k], 1) if pair[1]
        ]
    return sort_rows(results)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "documents benchmark", queries.BEST_MATCHES_SQL)
    assert len(expected) == 400
    assert (
        sorted(map(tuple, queries.best_matches(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("shard_bytes", "terms_per_block"), [(20_000, 150), (1 << 24, 1 << 17)]
)
def test_ranking_matches_brute_force_for_edge_cases_and_duplicates(
    spark, shard_bytes, terms_per_block
):
    rows = [
        (9000 - n, generate_text(n, 1 + n % 90, 300) if n % 3 else "w1 w7 copy")
        for n in range(1500)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (7, generate_text(7, 200_000)),
        (8, "ÉCOLE école, One_two\x7fTHREE\0four"),
    ]
    items = [(n, generate_text(n, 1 + n, 400)) for n in range(40)] + [
        (50, generate_text(50, 30_000))
    ]
    items += [
        (None, "one FOUR four"),
        (41, None),
        (41, "École café"),
        (42, ""),
        (43, "unseen ?!"),
    ]
    items += [(44, "copy")] * 2
    index = build_index(create_df(spark, rows, clashing=True), shard_bytes=shard_bytes)
    query_df = create_df(spark, items, ITEM_SCHEMA, clashing=True).withColumnRenamed(
        "kept", "query"
    )
    result_df = search(index, query_df, 10, terms_per_block)
    assert sort_rows(result_df.collect()) == brute_force_search(rows, items, 10)


def test_term_in_every_document_returns_no_matches(spark):
    docs = spark.range(9000, numPartitions=1).selectExpr("id AS doc_id", "'a' AS text")
    index = build_index(docs)
    assert search(index, create_df(spark, [(1, "a")], ITEM_SCHEMA), 3).collect() == []
    assert search(index, create_df(spark, [], ITEM_SCHEMA), 3).collect() == []


def search_top_k(impact_matrix, weights, k):
    """Run a top-k search with one posting list per ``impact_matrix`` row and one query per ``weights`` row."""
    postings = [
        np.argsort(-term_impacts, kind="stable")[: np.count_nonzero(term_impacts)]
        for term_impacts in impact_matrix
    ]
    impacts = np.concatenate(
        [term_impacts[rows] for term_impacts, rows in zip(impact_matrix, postings)]
    )
    offsets, (query, term) = lengths_to_offsets(
        [len(rows) for rows in postings]
    ), np.nonzero(weights)
    cursors = nra.Cursors(query, offsets[term], offsets[term + 1], weights[query, term])
    return list(
        nra.find_top_k_rows(
            np.concatenate(postings), impacts, impact_matrix.shape[1], cursors, k
        )
    )


@pytest.mark.parametrize("case", range(30))
def test_score_bounds_converge_to_exact_scores_with_ties(case):
    rng = np.random.default_rng(case)
    num_docs, k = 1 + case**2 * 3, 1 + case % 7
    impact_matrix = rng.integers(1, 2 + case % 5 * 9, (12, num_docs))
    impact_matrix[1:] *= rng.random((11, num_docs)) < rng.random((11, 1)) ** 2
    weights = rng.integers(4, size=(25, 12))
    results = [
        row
        for batch in search_top_k(impact_matrix, weights, k)
        for row in zip(*batch[:3])
    ]
    scores = weights @ impact_matrix
    expected_top_k = [
        (n, row) for n in range(25) for row in np.argsort(-scores[n], kind="stable")[:k]
    ]
    assert results == [
        (n, row, scores[n, row]) for n, row in expected_top_k if scores[n, row]
    ]


def test_search_terminates_early_once_top_k_is_determined():
    impact_matrix = np.random.default_rng(0).integers(1, 100, (4, 50_000))
    impact_matrix[:, [5, 77, 4000]] += 1000
    (result,) = search_top_k(impact_matrix, np.ones((1, 4), int), 3)
    assert sorted(result.row) == [5, 77, 4000] and result.postings_read < 100
