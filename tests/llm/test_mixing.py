import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, expr, lit, xxhash64

from outagelens.llm import queries
from outagelens.llm.mixing import mix_sources, compute_repetition_rates
from outagelens.llm.rows import row_key, deterministic_uniform
from tests.llm.corpus import EDGE_CASE_ROWS, create_df, sort_rows


def test_poisson_sampling_matches_source_weights_and_shuffles_globally(spark):
    docs = spark.range(20_001).selectExpr(
        "id AS doc_id",
        "'text' AS text",
        "CASE WHEN id < 15000 THEN 'hot' WHEN id < 19000 THEN NULL WHEN id < 20000 THEN 'unnamed' "
        "ELSE 'single' END AS source",
    )
    weights = {"hot": 3, None: 6, "single": 1, "absent": 5}
    mixed = mix_sources(docs, weights).toArrow().to_pydict()
    proportions = {
        source: count / 20_001 for source, count in Counter(mixed["source"]).items()
    }
    assert proportions == pytest.approx(
        {"hot": 0.3, None: 0.6, "single": 0.1}, abs=0.015
    )

    counts = np.bincount(mixed["doc_id"])[15_000:19_000]
    assert (counts.mean(), counts.var()) == pytest.approx((3, 3), rel=0.07)
    assert (counts == 0).mean() == pytest.approx(np.exp(-3), abs=0.012)
    assert mixed["shuffle_key"] == sorted(mixed["shuffle_key"])
    assert abs(np.corrcoef(mixed["doc_id"], mixed["shuffle_key"])[0, 1]) < 0.03
    assert len(set(zip(mixed["doc_id"], mixed["copy"]))) == len(mixed["copy"])
    assert mix_sources(docs.repartition(3), weights).toArrow().to_pydict() == mixed


def test_query_repetition_counts_match_inverse_cdf_sampling(spark, sample_dir):
    draws = array(
        *(
            deterministic_uniform(xxhash64(lit(0), row_key()), expr(f"{n}L"))
            for n in (1, 2, 3)
        )
    )
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .withColumn("draws", draws)
        .collect()
    )
    source_sizes, expected = Counter(), Counter()
    for doc in docs:
        source_sizes[doc.source] += len(doc.text.encode()) + 1
    for doc in docs:
        rate = (
            source_sizes.total()
            / math.sqrt(source_sizes[doc.source])
            / sum(map(math.sqrt, source_sizes.values()))
        )
        num_draws = math.ceil(rate / 4)
        for draw in doc.draws[:num_draws]:
            count, prob = 0, math.exp(-rate / num_draws)
            while draw > prob:
                draw, count = draw - prob, count + 1
                prob *= rate / num_draws / count
            expected[doc.doc_id] += count
    mixed = queries.mixed_sources(spark, sample_dir).collect()
    assert Counter(row.doc_id for row in mixed) == expected


def test_default_weight_is_square_root_of_source_size(spark):
    rates = compute_repetition_rates(
        create_df(spark, [(1, "x" * 8, "large"), (2, None, "small")]), epochs=2
    )
    assert sort_rows(rates.collect()) == [
        ("large", 9, 0.75, 15 / 9),
        ("small", 1, 0.25, 5.0),
    ]


def test_repeats_edge_case_rows_intact_and_preserves_columns(spark):
    rows = [*EDGE_CASE_ROWS, (9, "x" * 1_000_000, "a")]
    docs = create_df(spark, rows, clashing=True)
    weights = {"a": 1_000_000, "b": 70, None: 20}
    mixed_df = mix_sources(docs.withColumnRenamed("kept", "COPY"), weights, epochs=12)
    assert mixed_df.columns == [*docs.drop("kept").columns, "copy", "shuffle_key"]
    assert {row[:3] for row in mixed_df.collect()} == set(rows)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mix_sources(create_df(spark, []), {"a": -1})
