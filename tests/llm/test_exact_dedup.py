import itertools

from outagelens.llm import queries
from outagelens.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_sql,
    create_df,
    sort_rows,
    get_executed_plan,
)


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert "Python" not in get_executed_plan(result_df)
    expected = run_sql(sample_dir, "documents", queries.EXACT_DUPLICATES_SQL)
    assert sorted(map(tuple, result_df.collect())) == expected


def test_groups_only_identical_texts_under_skew(spark):
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product("a\0", repeat=length)
    ]
    texts += ["é", "e\N{COMBINING ACUTE ACCENT}", "aé", "a ", "A"]
    texts += ["aaa\0aaa"] * 600 + texts[:9]
    docs = create_df(spark, enumerate(texts))
    for row in find_exact_duplicates(docs, block_bytes=2).collect():
        duplicate_ids = [
            doc_id for doc_id, text in enumerate(texts) if text == texts[row.doc_id]
        ]
        assert (row.keep_id, row.group_size) == (duplicate_ids[-1], len(duplicate_ids))
        assert row.kept == (row.doc_id == duplicate_ids[-1])


def test_distinguishes_long_texts_differing_in_last_byte(spark):
    long_prefix = "x" * 3_000_000
    docs = create_df(
        spark, enumerate([long_prefix + "a", long_prefix + "b", long_prefix + "a"])
    )
    result_df = find_exact_duplicates(docs, block_bytes=1 << 20).select(
        "doc_id", "keep_id"
    )
    assert sort_rows(result_df.collect()) == [(0, 2), (1, 1), (2, 2)]


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = create_df(spark, EDGE_CASE_ROWS, clashing=True)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(row[:3] for row in deduped_df.collect()) == sort_rows(
        EDGE_CASE_ROWS[i] for i in (1, 2, 3, 5, 7)
    )
    duplicates_df = (
        find_exact_duplicates(docs)
        .filter("group_size = 3")
        .select("doc_id", "keep_id", "kept")
    )
    assert sort_rows(duplicates_df.collect()) == [
        (4, 4, False),
        (4, 4, True),
        (None, 4, False),
    ]
