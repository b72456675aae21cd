"""Select high-quality documents by importance resampling.

Two bag-of-n-grams models are fitted, one on target text and one on the raw corpus. A document's
importance weight is the ratio of its probabilities under them. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    log,
    log1p,
    signum,
    when,
)

from outagelens.llm.arrays import lengths_to_offsets, iter_text_chunks
from outagelens.llm.ngram_models import (
    TOLERANCE,
    build_count_models,
    compute_log_ratios,
    compute_log_weights,
    smooth_models,
)
from outagelens.llm.rows import (
    broadcast_if_small,
    utf8_bytes,
    apply_keep_decisions,
    row_key,
    deterministic_uniform,
    with_global_position,
)
from outagelens.plans.reuse import materialize

# Cost of rejecting a good document, relative to the cost of keeping a bad one.
FALSE_REJECT_COST = 4

_UNLABELLED, _GOOD, _JUNK, _TOXIC = _VERDICTS = range(4)
_BINS_PER_UNIT = 32


def classify_quality(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """Decide whether to keep each row of ``docs`` (``doc_id``, ``text``) based on its quality.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) covers a subset of the documents. Non-toxic
    documents of quality 1 form the target set. Negative labels determine where the two models truly
    differ, and the sample size. Returns ``doc_id``, ``row_key``, ``log_weight``, ``sampling_key``
    and ``kept``.

    Texts are not truncated, and null or empty ones have log weight 0. A label with null quality is
    ignored unless it is toxic, and conflicting labels resolve to the negative one. All rows are
    kept unless there are both positive and negative examples. Null ids are treated as unlabelled.
    Rows with the same id and text get the same decision, as do rows whose keys tie at the cutoff.
    Other columns are ignored, and empty input gives empty output.
    """
    label_class = (
        when(col("toxic") == 1, _TOXIC)
        .when(col("quality") == 1, _GOOD)
        .when(col("quality") != 1, _JUNK)
    )
    doc_labels = materialize(
        labels.groupBy("doc_id").agg(F.max(label_class).alias("verdict"))
    )
    docs_with_labels = docs.select("doc_id", "text").join(
        broadcast_if_small(doc_labels), "doc_id", "left"
    )
    models = build_count_models(
        docs_with_labels, coalesce("verdict", lit(_UNLABELLED)), len(_VERDICTS)
    )
    log_ratios = compute_log_ratios(
        *smooth_models(models[_GOOD], models.sum(axis=0), models[_JUNK:])
    )
    weights = materialize(_add_log_weights(docs, log_ratios))
    k = choose_sample_size(
        weights, doc_labels.withColumn("good", col("verdict") == _GOOD)
    )
    return gumbel_top_k(weights, k, seed)


def drop_low_quality(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps, with all their columns unchanged."""
    return apply_keep_decisions(docs, row_key(), classify_quality(docs, labels, seed))


def compute_importance_weights(
    raw: DataFrame, target: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and ``log_weight`` for each raw document against ``target``.

    No labels are needed, so the target can be another corpus. Both models are fitted on their full
    input, and their rates are tied wherever they differ by less than ``tolerance`` in log space.
    """
    texts = raw.selectExpr("text", "0 AS side").union(target.selectExpr("text", "1"))
    raw_model, target_model = build_count_models(texts, col("side"), 2)
    return _add_log_weights(
        raw,
        compute_log_ratios(
            *smooth_models(target_model, raw_model, tolerance=tolerance)
        ),
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add a Gumbel-perturbed ``sampling_key`` and flag the top ``k`` keys, plus ties, as ``kept``."""
    noise = -log(-log(deterministic_uniform(lit("gumbel"), lit(seed), col("row_key"))))
    keyed = weights.withColumn("sampling_key", col("log_weight") + noise)
    ranked = with_global_position(keyed.select("sampling_key"), [desc("sampling_key")])
    cutoff = ranked.filter(col("position") < k).agg(F.min("sampling_key")).first()[0]
    return keyed.withColumn(
        "kept", lit(False) if cutoff is None else col("sampling_key") >= cutoff
    )


def choose_sample_size(
    weights: DataFrame, labels: DataFrame, false_reject_cost: float = FALSE_REJECT_COST
) -> int:
    """Count the documents above the weight threshold that best separates ``good`` labels from bad.

    A cleaner corpus therefore keeps more documents. Ties go to the lowest threshold. Only a
    log-scale histogram with fewer than two thousand bins is collected to the driver.
    """
    histogram = (
        weights.join(labels, "doc_id", "left")
        .groupBy(_log_weight_bin(col("log_weight")))
        .agg(count("*"), count_if("good"), count_if(~col("good")))
        .collect()
    )
    _, doc_counts, good_counts, bad_counts = (
        np.array(sorted(histogram), np.int64).reshape(-1, 4).T
    )
    if not good_counts.any():
        return int(doc_counts.sum())
    costs = (
        false_reject_cost * lengths_to_offsets(good_counts)
        + bad_counts.sum()
        - lengths_to_offsets(bad_counts)
    )
    return int(doc_counts[costs.argmin() :].sum())


def _add_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Sum the log ratios of each text's n-grams. The bucket count bounds the broadcast size."""
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    @arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        chunk_weights = [
            compute_log_weights(chunk, broadcast_ratios.value)
            for chunk in iter_text_chunks(texts)
        ]
        return pa.array(np.concatenate(chunk_weights), pa.float64())

    return docs.select(
        "doc_id",
        row_key().alias("row_key"),
        log_weight(utf8_bytes()).alias("log_weight"),
    )


def _log_weight_bin(log_weight: Column) -> Column:
    return floor(signum(log_weight) * log1p(F.abs(log_weight)) * _BINS_PER_UNIT)
