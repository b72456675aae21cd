import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from outagelens.llm import queries
from outagelens.plans.reuse import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, create_df, generate_text


def test_stages_filter_expected_rows_and_pack_all_mixed_documents(spark, tmp_path):
    clean_rows = [
        (100 + n, generate_text(n, 400), "hot" if n % 3 else "rare") for n in range(40)
    ]
    long_text = generate_text(99, 60_000, vocabulary=5000)
    duplicate_rows = [
        (200, clean_rows[0][1], "hot"),
        (201, long_text, "hot"),
        (202, long_text + " again", "hot"),
    ]
    # Synthetic low-quality text with a high symbol-to-word ratio.
    junk_rows = [
        (300 + n, generate_text(n, 200).replace(" ", "### "), "hot") for n in range(6)
    ]
    labels = {"doc_id": [*range(100, 130), 300, 301], "quality": [1] * 30 + [0] * 2}
    pq.write_table(pa.table(labels | {"toxic": [0] * 32}), tmp_path / "labels.parquet")

    docs = create_df(
        spark, EDGE_CASE_ROWS + clean_rows + duplicate_rows + junk_rows, clashing=True
    )
    docs = docs.withColumnsRenamed(
        {"name": "copy", "value": "shuffle_key", "seed": "pool"}
    )
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        sorted(row.doc_id or 0 for row in rows) for rows in results[:4]
    )
    assert filtered_ids == [0, 0, 1, 2, 3, 4, 4, 4, *range(100, 140), 200, 201, 202]
    assert exact_dedup_ids == [0, 2, 3, 4, 4, *range(101, 140), 200, 201, 202]
    assert near_dedup_ids == [0, 2, 4, 4, *range(101, 140), 200, 201]
    assert set(mixed_ids) < set(near_dedup_ids) and len(mixed_ids) > len(set(mixed_ids))
    assert (
        sorted(piece.doc_id or 0 for piece in results[4] if piece.start == 0)
        == mixed_ids
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.main_texts,
        queries.nearest_vectors,
        queries.mixed_sources,
        queries.exact_duplicates,
        queries.quality_selection,
        queries.archived_pages,
        queries.shuffled_shards,
        queries.near_duplicates,
        queries.packed_pieces,
        queries.likelihood_scores,
        queries.aligned_tokens,
        queries.best_matches,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path, query):
    for table in ("documents", "labels", "pages", "embeddings", "benchmark"):
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
