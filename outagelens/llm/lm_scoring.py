"""Score texts by their likelihood under a unigram model of subword pieces.

The probability of a text is the sum over all its segmentations into pieces from an existing
vocabulary. Pieces never cross word boundaries, so a text's lattice is a chain of word lattices, and
the marginal of each distinct word is computed only once per batch.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from outagelens.llm.arrays import iter_text_chunks
from outagelens.llm.lattice import PieceModel
from outagelens.llm.rows import text_or_empty
from outagelens.llm.totals import broadcast_model, aggregate_counters
from outagelens.llm.word_model import SLICE_BYTES, split_words

# Weight of the vocabulary's original scores, as an equivalent number of training pieces.
PRIOR_WEIGHT = 10_000


def add_lattice_scores(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``score`` column: the log10 probability of the full ``text``, including end-of-text.

    Text is split into words, with A to Z lowercased. Null, empty and blank texts score as
    end-of-text alone, and out-of-vocabulary characters fall back to bytes, so every score is
    finite. Rows are scored independently. An existing ``score`` column is replaced and all others
    are preserved. Empty input produces empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_chunk(texts: pa.Array) -> np.ndarray:
        words, word_indices, text_indices = split_words(texts)
        marginals = np.concatenate(
            [
                [],
                *map(
                    model_broadcast.value.log_marginals,
                    iter_text_chunks(words, 1 << 17),
                ),
            ]
        )
        return (
            np.bincount(text_indices, marginals[word_indices], len(texts))
            + model_broadcast.value.log_end
        )

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        log_probs = np.concatenate(
            [score_chunk(chunk) for chunk in iter_text_chunks(texts, SLICE_BYTES)]
        )
        return pa.array(log_probs / math.log(10))

    return docs.withColumn("score", score_udf(text_or_empty()))


def adapt_model(
    model: PieceModel, word_counts: DataFrame, prior_weight: float = PRIOR_WEIGHT
) -> PieceModel:
    """Adapt a model's probabilities to the piece frequencies of a corpus.

    ``word_counts`` is the ``count_words`` output for that corpus, and is used in full. The
    vocabulary is unchanged, and only one count per piece is collected to the driver.
    """
    model_broadcast = broadcast_model(word_counts.sparkSession, model)

    def update_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        counts += model_broadcast.value.count_pieces(
            batch["word"].to_pylist(), batch["n"].to_numpy()
        )

    return model.updated(
        aggregate_counters(word_counts, len(model.probabilities), update_counts),
        prior_weight,
    )
