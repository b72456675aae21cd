import math
import struct
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from outagelens.llm import queries
from outagelens.llm.lattice import PieceModel
from outagelens.llm.lm_scoring import add_lattice_scores
from outagelens.llm.word_model import score_with_laplace_smoothing, count_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    sort_rows,
    generate_text,
    read_parquet_rows,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_file(queries.get_tokenizer_path(queries.PIECES_FILE))


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_baseline(training_texts):
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    total = counts.total()

    def score(text):
        token_counts = [counts[token] for token in tokenize_text(text)]
        log_prob = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return pytest.approx(
            (len(token_counts), np.count_nonzero(token_counts), total, log_prob),
            rel=1e-9,
        )

    return score


def segmentation_probabilities(remaining, piece_probs):
    """Yield the probability of each possible segmentation of a byte string."""
    if not remaining:
        yield 1.0
    for end in range(1, len(remaining) + 1):
        if remaining[:end] in piece_probs:
            yield from (
                piece_probs[remaining[:end]] * prob
                for prob in segmentation_probabilities(remaining[end:], piece_probs)
            )


def build_unigram_model(probabilities):
    """Serialize a synthetic SentencePiece unigram model with a text, score and type per piece."""
    normal, unknown, control = 1, 2, 3
    pieces = [("<unk>", 0, unknown), ("</s>", 0, control)]
    pieces += [(piece, math.log(prob), normal) for piece, prob in probabilities.items()]
    serialized = b""
    for piece, score, piece_type in pieces:
        text = piece.replace(" ", "\N{LOWER ONE EIGHTH BLOCK}").encode()
        fields = (
            bytes([0x0A, len(text)])
            + text
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        serialized += bytes([0x0A, len(fields)]) + fields
    return serialized


def test_segmentations_are_weighted_by_unigram_scores(spark, tmp_path):
    path = tmp_path / "unigram.model"
    probabilities = {" ": 0.2, "a": 0.1, "b": 0.3, " a": 0.15, "ab": 0.25, "z": 1e-9}
    path.write_bytes(build_unigram_model(probabilities))
    result = add_lattice_scores(
        create_df(spark, [(1, "AB ab")]), PieceModel.from_file(path)
    ).first()
    word_prob = 0.2 * 0.1 * 0.3 + 0.15 * 0.3 + 0.2 * 0.25
    # The EOS token has no score of its own, so it gets the probability of the rarest piece.
    assert result.score == pytest.approx(math.log10(word_prob * word_prob * 1e-9))


def test_forward_algorithm_sums_over_all_segmentations(model):
    words = [
        "a",
        "the",
        "transformers",
        "größe",
        "\N{GRINNING FACE}!",
        "x\0y",
        "мир",
        "<s>",
    ]
    words, piece_probs = [word.encode() for word in words], model.spellings()
    expected = [
        math.log(sum(segmentation_probabilities(b" " + word, piece_probs)))
        for word in words
    ]
    assert model.log_marginals(pa.array(words)) == pytest.approx(expected, rel=1e-12)
    assert sum(piece_probs.values()) + math.exp(model.log_end) <= 1


def test_scores_long_word_without_underflow_or_truncation(model):
    short_score, medium_score, long_score = model.log_marginals(
        pa.array([b"ab" * n for n in (100, 200, 40_100)])
    )
    assert long_score == pytest.approx(short_score + 400 * (medium_score - short_score))


def test_query_matches_reference_baseline_and_training_improves_held_out_scores(
    spark, sample_dir, model
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(sample_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    baseline = reference_baseline(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    results = queries.likelihood_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        assert row.held_out == (row.doc_id in held_out_ids)
        assert row[2:6] == baseline(texts[row.doc_id])

    docs = queries.read_table(spark, sample_dir, "documents")
    initial_scores = dict(
        add_lattice_scores(docs, model).select("doc_id", "score").collect()
    )
    trained_total = sum(row.score for row in results if row.held_out)
    assert (
        0.9 * sum(initial_scores[doc_id] for doc_id in held_out_ids) < trained_total < 0
    )


@pytest.mark.parametrize("common_words", [0, 30])
def test_baseline_is_identical_for_broadcast_and_joined_words(spark, common_words):
    rows = EDGE_CASE_ROWS + [(10 + i, generate_text(i, 10**i)) for i in range(6)]
    docs = create_df(spark, rows, clashing=True).selectExpr(
        "*", "text AS original", "1 AS n_known"
    )
    training_texts = [row[1] for row in rows[::2]]
    counts = count_words(create_df(spark, enumerate(training_texts)))
    results = score_with_laplace_smoothing(docs, counts, common_words).collect()
    assert sort_rows((row.doc_id, row.original) for row in results) == sort_rows(
        r[:2] for r in rows
    )
    baseline = reference_baseline(training_texts)
    assert all(row[-4:] == baseline(row.original) for row in results)


def test_edge_case_scores_equal_sum_of_word_and_eos_scores(spark, model):
    rows = [*EDGE_CASE_ROWS, (9, " The\tthe  " * 100_000)]
    results = add_lattice_scores(create_df(spark, rows, clashing=True), model).collect()
    assert len(results) == len(rows)
    for row in results:
        words = pa.array(tokenize_text(row.text)[:-1], pa.binary())
        expected = (model.log_marginals(words).sum() + model.log_end) / math.log(10)
        assert row.score == pytest.approx(expected)


def test_query_matches_reference_lattice_adapted_to_piece_counts(
    spark, sample_dir, model
):
    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECES_FILE)
    )
    docs = {
        doc["doc_id"]: tokenize_text(doc["text"])
        for doc in read_parquet_rows(sample_dir, "documents")
    }
    training_docs = (
        words
        for doc_id, words in docs.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    piece_counts = np.zeros(len(tokenizer))
    for word, count in Counter(
        word for words in training_docs for word in words
    ).items():
        np.add.at(piece_counts, tokenizer.encode(word) or [tokenizer.eos_id()], count)
    adapted_model = model.updated(piece_counts, 10_000)
    piece_probs = adapted_model.spellings()

    @cache
    def log_marginal(remaining):
        piece_ends = [
            end
            for end in range(1, len(remaining) + 1)
            if remaining[:end] in piece_probs
        ]
        log_probs = [
            math.log(piece_probs[remaining[:end]]) + log_marginal(remaining[end:])
            for end in piece_ends
        ]
        return np.logaddexp.reduce(log_probs) if remaining else 0

    for row in queries.likelihood_scores(spark, sample_dir).collect():
        total = (
            sum(log_marginal(b" " + word) for word in docs[row.doc_id][:-1])
            + adapted_model.log_end
        )
        assert row.score == pytest.approx(total / math.log(10), rel=1e-9)
