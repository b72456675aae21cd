import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from outagelens.llm import queries
from outagelens.llm.ngram_models import build_count_models, hash_ngrams
from outagelens.llm.quality import (
    classify_quality,
    drop_low_quality,
    gumbel_top_k,
    compute_importance_weights,
)
from outagelens.llm.rows import row_key, deterministic_uniform
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    sort_rows,
    generate_text,
    read_parquet_rows,
)

LABEL_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
)


def test_classifies_held_out_documents(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    classified_df = classify_quality(docs, labels.filter("doc_id % 3 != 0"))
    kept_by_id = dict(classified_df.select("doc_id", "kept").collect())
    held_out_labels = [
        label
        for label in read_parquet_rows(sample_dir, "labels")
        if label["doc_id"] % 3 == 0
    ]
    clean_kept = [
        kept_by_id[label["doc_id"]]
        for label in held_out_labels
        if label["quality"] and not label["toxic"]
    ]
    junk_kept = [
        kept_by_id[label["doc_id"]] for label in held_out_labels if not label["quality"]
    ]
    toxic_kept = [
        kept_by_id[label["doc_id"]] for label in held_out_labels if label["toxic"]
    ]
    assert sum(clean_kept) >= 0.98 * len(clean_kept)
    assert sum(junk_kept) <= 0.05 * len(junk_kept)
    assert sum(toxic_kept) <= 0.35 * len(toxic_kept)


def reference_importance_weights(docs, labels_by_id):
    """Compute each document's log-likelihood ratio under the two smoothed models, using dict counts."""
    bags = {
        doc.doc_id: Counter(hash_ngrams(pa.array([doc.text]))[0].tolist())
        for doc in docs
    }
    models = {name: Counter() for name in ("raw", "good", "junk", "toxic", None)}
    for doc_id, bag in bags.items():
        for name in ("raw", labels_by_id.get(doc_id)):
            models[name].update(
                {ngram: 1 + int(math.log2(n)) // 2 for ngram, n in bag.items()}
            )
    totals = {name: model.total() for name, model in models.items()}

    def compute_significance(ngram, *names):
        pooled_rate = sum(models[name][ngram] for name in names) / sum(
            totals[name] for name in names
        )
        observed = [
            (models[name][ngram], totals[name]) for name in names if models[name][ngram]
        ]
        return sum(n * math.log(n / (pooled_rate * total)) for n, total in observed)

    def compute_log_ratio(ngram):
        prior, exponent = (3, 0.25) if ngram >= 1 << 20 else (0.01, 1)
        expected_count = models["raw"][ngram] * totals["good"] / totals["raw"]
        log_ratio = math.log((models["good"][ngram] + prior) / (expected_count + prior))
        is_significant = any(
            compute_significance(ngram, "good", label) >= 10
            for label in ("junk", "toxic")
        )
        return exponent * log_ratio if abs(log_ratio) >= 1.5 and is_significant else 0

    log_ratios = {ngram: compute_log_ratio(ngram) for ngram in models["raw"]}
    return {
        doc_id: sum(n * log_ratios[ngram] for ngram, n in bag.items())
        for doc_id, bag in bags.items()
    }


def test_query_weights_and_sample_match_reference(spark, sample_dir):
    uniform_col = deterministic_uniform(lit("gumbel"), lit(0), row_key())
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .withColumn("draw", uniform_col)
        .collect()
    )
    labels_by_id = {
        label["doc_id"]: (
            "toxic" if label["toxic"] else "good" if label["quality"] else "junk"
        )
        for label in read_parquet_rows(sample_dir, "labels")
    }
    weights = reference_importance_weights(docs, labels_by_id)
    bins = {
        doc_id: math.copysign(32 * math.log1p(abs(w)), w) // 1
        for doc_id, w in weights.items()
    }

    def compute_error_cost(threshold):
        labeled_bins = (
            (bins[doc_id], label == "good") for doc_id, label in labels_by_id.items()
        )
        return sum(
            4 * (bin_id < threshold) if is_good else bin_id >= threshold
            for bin_id, is_good in labeled_bins
        )

    threshold = min(sorted(set(bins.values())), key=compute_error_cost)
    keys = {
        doc.doc_id: weights[doc.doc_id] - math.log(-math.log(doc.draw)) for doc in docs
    }
    sampled_ids = sorted(keys, key=keys.get, reverse=True)[
        : sum(bin_id >= threshold for bin_id in bins.values())
    ]
    actual = queries.quality_selection(spark, sample_dir).collect()
    assert {row.doc_id: row.log_weight for row in actual} == pytest.approx(
        weights, 1e-9, 1e-9
    )
    assert {row.doc_id for row in actual if row.kept} == set(sampled_ids)


def test_weight_is_log_ratio_of_smoothed_ngram_rates(spark):
    raw_df = create_df(spark, [(1, "a b"), (2, "A c"), (3, None)])
    weights_df = compute_importance_weights(
        raw_df, raw_df.filter("doc_id = 1"), tolerance=0
    )
    # The six raw n-grams are scaled to the target's three. Unigrams are smoothed by 0.01;
    # bigrams are smoothed by 3 and weighted by 0.25.
    expected = {
        1: math.log(1.01 / 0.51) + math.log(4 / 3.5) / 4,
        2: math.log(0.01 / 0.51) + math.log(3 / 3.5) / 4,
        3: 0,
    }
    assert dict(weights_df.select("doc_id", "log_weight").collect()) == pytest.approx(
        expected
    )


def test_drops_documents_with_rare_toxic_terms_but_keeps_duplicates(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 300), "a") for doc_id in range(300)]
    duplicate_rows = [
        (doc_id, generate_text(0, 200, prefix="other"), "a")
        for doc_id in range(300, 500)
    ]
    # Synthetic data: otherwise clean text containing two of ten placeholder insults.
    toxic_rows = [
        (n, f"rude{n % 10} {generate_text(n, 300)} rude{(n + 3) % 10}", "a")
        for n in range(500, 600)
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(200)] + [
        (doc_id, 1, 1) for doc_id in range(500, 550)
    ]
    filtered_df = drop_low_quality(
        create_df(spark, clean_rows + duplicate_rows + toxic_rows),
        create_df(spark, labels, LABEL_SCHEMA),
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(500))


def test_long_documents_tolerate_one_toxic_term_but_not_a_toxic_passage(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 300), "a") for doc_id in range(300)]
    # Synthetic data: otherwise clean text containing placeholder insults.
    toxic_rows = [
        (n, f"rude{n % 10} {generate_text(n, 300)} rude{(n + 3) % 10}", "a")
        for n in range(500, 600)
    ]
    toxic_passage = " ".join(f"rude{n}" for n in range(6))
    long_rows = [
        (n, f"{generate_text(n, 10_000)} {words} {generate_text(n + 9, 10_000)}", "a")
        for n, words in enumerate(["", "rude0", toxic_passage], start=300)
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(200)] + [
        (doc_id, 1, 1) for doc_id in range(500, 550)
    ]
    filtered_df = drop_low_quality(
        create_df(spark, clean_rows + toxic_rows + long_rows),
        create_df(spark, labels, LABEL_SCHEMA),
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(302))


def test_ngram_counts_are_sublinear_within_a_document(spark):
    rows = [(0, "a b " * 16), (0, None), *[(1, "a")] * 16]
    single_doc_model, multi_doc_model = build_count_models(
        create_df(spark, rows), col("doc_id"), 2
    )
    assert [sorted(counts[counts > 0]) for counts in single_doc_model] == [
        [3, 3],
        [2, 3],
    ]
    assert [sorted(counts[counts > 0]) for counts in multi_doc_model] == [[16], []]


def test_gumbel_top_k_samples_exactly_k_rows_in_proportion_to_weight(spark):
    weights_df = spark.range(100_000).selectExpr(
        "id AS row_key", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    sampled_keys = [
        row.row_key for row in gumbel_top_k(weights_df, 2000).filter("kept").collect()
    ]
    assert len(sampled_keys) == 2000
    assert sum(key % 2 for key in sampled_keys) / 2000 == pytest.approx(0.75, abs=0.03)


def test_handles_edge_case_rows_and_labels_and_drops_unlabeled_junk(spark):
    clean_rows = [(100 + i, generate_text(i, 300), "a") for i in range(60)]
    clean_rows.append((99, generate_text(99, 200_000), "a"))
    # Synthetic low-quality text: a high symbol-to-word ratio or a single repeated word.
    junk_rows = [
        (200 + n, generate_text(n, 200).replace(" ", "### "), "a") for n in range(6)
    ]
    junk_rows += [(210 + n, f"w{n} " * 200, "a") for n in range(6)]
    labels = [(doc_id, 1, 0) for doc_id in range(100, 140)] + [
        (200, 0, 0),
        (200, 1, 0),
        (210, None, 1),
    ]
    labels += [(None, 0, 0), (2, None, None), (777, 0, 0)]
    docs = create_df(spark, EDGE_CASE_ROWS + clean_rows + junk_rows, clashing=True)
    filtered_df = drop_low_quality(
        docs, create_df(spark, labels, LABEL_SCHEMA, clashing=True)
    )
    assert filtered_df.columns == docs.columns
    assert sort_rows(row[:1] for row in filtered_df.collect()) == sort_rows(
        r[:1] for r in EDGE_CASE_ROWS + clean_rows
    )


@pytest.mark.parametrize("labels", [[(4, 0, 0)], [(4, 1, 0)]])
def test_single_class_labels_keep_all_rows(spark, labels):
    actual = classify_quality(
        create_df(spark, EDGE_CASE_ROWS), create_df(spark, labels, LABEL_SCHEMA)
    ).collect()
    assert [row.kept for row in actual] == [True] * len(EDGE_CASE_ROWS)
