"""Corpus word counts and a baseline unigram language model with add-one (Laplace) smoothing.

Texts are split on ASCII whitespace, and only A to Z are lowercased. Each text also has an
end-of-text token, represented by the empty word.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    floor,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from outagelens.llm.arrays import lengths_to_offsets, iter_text_chunks
from outagelens.llm.rows import text_or_empty
from outagelens.plans.reuse import materialize

# These limits on word count and word length keep the broadcast counts under 12 MB.
MAX_COMMON_WORDS = 1 << 18
_MAX_COMMON_WORD_BYTES = 32

SLICE_BYTES = 4 << 20
_PARTIAL_SCORE_SCHEMA = (
    "tokens long, known long, logs double, rare array<struct<word binary, times long>>"
)
_SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words as bytes, plus the word index and text index of each token."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary.cast(pa.binary())
    word_ids = encoded.indices.to_numpy()
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), tokens.value_lengths().to_numpy()
    )
    # Leading or trailing whitespace produces an empty token.
    empty_id = words.index(b"").as_py()
    if empty_id < 0:
        return words, word_ids, text_ids
    is_word = word_ids != empty_id
    word_ids = word_ids[is_word]
    words = pa.concat_arrays([words[:empty_id], words[empty_id + 1 :]])
    return words, word_ids - (word_ids > empty_id), text_ids[is_word]


def count_words(docs: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each ``word`` in ``docs``, treating null texts as empty."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch.column(0), SLICE_BYTES):
                words, word_ids, _ = split_words(chunk)
                yield pa.record_batch({"word": words, "n": np.bincount(word_ids)})
                yield pa.record_batch({"word": [b""], "n": [len(chunk)]})

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "word binary, n long"
    )
    return materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def score_with_laplace_smoothing(
    docs: DataFrame, counts: DataFrame, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Replace each row's ``text`` with its score, given ``count_words`` of a training corpus.

    ``base_score`` is the sum of log10((c + 1) / (N + V + 1)) over the tokens, where c is the
    token's training count, N is ``train_tokens`` and V is the vocabulary size. ``n_tokens`` counts
    all tokens and ``n_known`` the in-vocabulary ones. Existing columns with these names are
    replaced; others are preserved. A null or empty text counts as one token. Rows are scored
    independently and without truncation, and empty input yields empty output.

    The most frequent words are looked up in a broadcast table. Only the rest are joined with the
    counts, which avoids hot keys in the join and supports any vocabulary size.
    """
    totals = counts.selectExpr(
        "sum(n)", "count(*)", "sum(if(word = X'', n, 0))"
    ).first()
    total_tokens, vocab_size, end_token_count = (value or 0 for value in totals)
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _collect_most_frequent_words(counts, max_common_words)
    )

    def score_chunk(texts: pa.Array) -> pa.Array:
        words, word_ids, text_ids = split_words(texts)
        lookup_indices = pc.index_in(words, broadcast_counts.value["word"])
        train_counts = (
            broadcast_counts.value["n"].take(lookup_indices).fill_null(0).to_numpy()
        )
        is_rare = (train_counts == 0)[word_ids]
        token_counts = np.bincount(text_ids, minlength=len(texts))
        known_counts = token_counts - np.bincount(
            text_ids[is_rare], minlength=len(texts)
        )
        log_sums = np.bincount(
            text_ids, np.log10(train_counts + 1)[word_ids], len(texts)
        )
        pairs = text_ids[is_rare].astype(np.int64) << 32 | word_ids[is_rare]
        pairs, pair_counts = np.unique(pairs, return_counts=True)
        rare_words = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(texts))),
            pa.StructArray.from_arrays(
                [words.take(pairs & 0xFFFFFFFF), pair_counts], ["word", "times"]
            ),
        )
        columns = [
            token_counts + 1,
            known_counts + (end_token_count > 0),
            log_sums + math.log10(end_token_count + 1),
            rare_words,
        ]
        return pa.StructArray.from_arrays(columns, ["tokens", "known", "logs", "rare"])

    @arrow_udf(_PARTIAL_SCORE_SCHEMA)
    def compute_partial_scores(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_chunk(chunk) for chunk in iter_text_chunks(texts, SLICE_BYTES)]
        )

    # Materialize the generated row ids so that task retries can't change them.
    partial_scores = materialize(
        docs.withColumn("text", compute_partial_scores(text_or_empty()))
        .drop(*_SCORE_COLUMNS)
        .select(struct("*").alias("row"))
        .withColumn("number", monotonically_increasing_id())
    )
    rare_sums = (
        partial_scores.select("number", inline("row.text.rare"))
        .join(counts, "word")
        .groupBy("number")
        .agg(expr("sum(times) AS known"), expr("sum(times * log10(n + 1)) AS logs"))
    )
    total_log_sum = expr("row.text.logs + coalesce(logs, 0)")
    scored = partial_scores.join(rare_sums, "number", "left").select(
        "row.*",
        col("row.text.tokens").alias("n_tokens"),
        expr("row.text.known + coalesce(known, 0) AS n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (
            total_log_sum
            - col("row.text.tokens") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
    )
    return scored.drop("text")


def _collect_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short words, using a histogram to avoid a sort."""
    short_words = counts.filter(length("word") <= _MAX_COMMON_WORD_BYTES)
    frequency_bin = floor(log2("n") * 8)
    min_bin, cumulative_count = math.inf, 0
    for bin_index, bin_count in sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_count += bin_count
        if cumulative_count > limit:
            break
        min_bin = bin_index
    return short_words.filter(frequency_bin >= min_bin).toArrow().combine_chunks()
