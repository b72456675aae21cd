"""Hashed bag-of-n-grams text models with a fixed number of buckets, and their likelihood ratios.

A model is a count array with one row of buckets for unigrams and one for bigrams. There are far
more distinct bigrams, so in a shared row their collisions would mask rare, informative words.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from outagelens.llm.arrays import hashed_words, mix_hash64, iter_text_chunks, top_bits
from outagelens.llm.rows import utf8_bytes
from outagelens.llm.totals import aggregate_counters

BUCKET_BITS = 20
# Two models share an n-gram's rate unless the absolute log ratio of its counts reaches this value.
TOLERANCE = 1.5
# Minimum log-likelihood ratio to conclude that faulty texts use an n-gram at a different rate.
MIN_EVIDENCE = 10

_BUCKETS = 1 << BUCKET_BITS
# Additive smoothing for unigrams and bigrams. New text has many unseen bigrams, few unseen words.
_PRIOR_COUNTS = np.array([[0.01], [3]])
# Exponents of the unigram and bigram models. A bigram is largely redundant with its two unigrams.
_ORDER_WEIGHTS = np.array([[1], [0.25]])
# Replaces any word equal to the previous three, so all runs of a repeated word share n-grams.
_REPEAT_HASH = np.uint64(0xD1770D1770D1770D)


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bucket index and the text index of every word, symbol and bigram."""
    unigrams, token_counts = hashed_words(texts, with_signs=True)
    text_indices = np.repeat(np.arange(len(texts)), token_counts)
    same_text = text_indices[1:] == text_indices[:-1]
    is_repeat = same_text & (unigrams[1:] == unigrams[:-1])
    unigrams[3:][is_repeat[2:] & is_repeat[1:-1] & is_repeat[:-2]] = _REPEAT_HASH
    bigrams = mix_hash64(mix_hash64(unigrams[:-1]) + unigrams[1:])[same_text]
    buckets = [
        top_bits(unigrams, BUCKET_BITS),
        top_bits(bigrams, BUCKET_BITS) + _BUCKETS,
    ]
    return np.concatenate(buckets), np.concatenate(
        [text_indices, text_indices[1:][same_text]]
    )


def build_count_models(docs: DataFrame, group: Column, num_groups: int) -> np.ndarray:
    """Build one count model per 0-based ``group`` of texts, in a single pass over ``docs``.

    Term frequencies are log-scaled to correct for burstiness: an n-gram counts once per text, plus
    once for each fourfold increase in its frequency there (after Rennie et al., "Tackling the Poor
    Assumptions of Naive Bayes Text Classifiers", 2003). The data collected to the driver is the
    size of the models, regardless of corpus size.
    """
    model_size = 2 * _BUCKETS

    def update_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        model_offsets = batch["group"].to_numpy() * model_size
        for chunk in iter_text_chunks(batch["bytes"]):
            buckets, text_indices = hash_ngrams(chunk)
            unique_keys, term_freqs = np.unique(
                text_indices * model_size + buckets, return_counts=True
            )
            text_indices, buckets = np.divmod(unique_keys, model_size)
            np.add.at(
                counts,
                model_offsets[text_indices] + buckets,
                1 + np.log2(term_freqs).astype(np.int64) // 2,
            )
            model_offsets = model_offsets[len(chunk) :]

    texts = docs.select(utf8_bytes().alias("bytes"), group.cast("long").alias("group"))
    return aggregate_counters(texts, num_groups * model_size, update_counts).reshape(
        num_groups, 2, _BUCKETS
    )


def smooth_models(
    target_counts: np.ndarray,
    raw_counts: np.ndarray,
    faulty_counts: Sequence[np.ndarray] = (),
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed probability of each n-gram under the target model and the raw model.

    Both get the same prior counts. The target corpus is much smaller, and its sampling noise on
    thousands of common words would overwhelm the few discriminative ones. It therefore backs off to
    the raw model wherever the two are within ``tolerance``, and the freed probability mass goes to
    unseen n-grams. Given ``faulty_counts``, it also backs off wherever none of those models differs
    significantly from it, so a text is never penalized just for containing a widely duplicated
    passage.
    """
    # Scale to the same total so that both models are smoothed and normalized consistently.
    scaled_raw = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    smoothed_target, smoothed_raw = (
        counts + _PRIOR_COUNTS for counts in (target_counts, scaled_raw)
    )
    is_informative = np.abs(np.log(smoothed_target / smoothed_raw)) >= tolerance
    if len(faulty_counts) and is_informative.any():
        llr_scores = [
            _log_likelihood_ratio(target_counts, model, is_informative)
            for model in faulty_counts
        ]
        is_informative[is_informative] = np.max(llr_scores, axis=0) >= MIN_EVIDENCE
    return (
        np.where(is_informative, smoothed_target, smoothed_raw) / smoothed_target.sum(),
        smoothed_raw / smoothed_target.sum(),
    )


def compute_log_ratios(target_probs: np.ndarray, raw_probs: np.ndarray) -> np.ndarray:
    """Return the weighted log ratios of the ``smooth_models`` outputs by ``hash_ngrams`` bucket."""
    return (np.log(target_probs / raw_probs) * _ORDER_WEIGHTS).ravel()


def compute_log_weights(texts: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    """Sum the ``compute_log_ratios`` values over each text's n-grams."""
    buckets, text_indices = hash_ngrams(texts)
    return np.bincount(text_indices, log_ratios[buckets], len(texts))


def _log_likelihood_ratio(
    counts_a: np.ndarray, counts_b: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood ratio of separate vs. pooled rates for the n-grams in ``mask``."""
    observed = np.array([counts_a[mask], counts_b[mask]])
    totals = np.array([[counts_a.sum()], [counts_b.sum()]])
    expected = observed.sum(axis=0) * (totals / totals.sum())
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    return (observed * np.log(ratios)).sum(axis=0)
