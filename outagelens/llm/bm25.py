"""A shard of a BM25 inverted index, with batched query scoring.

A term is the 64-bit hash of a word, and a query is the set of distinct terms in a text. Frequent
terms are scored by dense matrix multiplication and the rest through posting lists. Term frequencies
vary by language and topic, so each group of similar texts has its own matrix. Grouping only affects
how a posting is accumulated: every query is still scored against every text on all of its terms.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from outagelens.llm.arrays import (
    numbers_to_binary,
    flatten_bytes,
    hashed_words,
    narrowed,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    sum_by_offsets,
    iter_text_chunks,
)
from outagelens.llm.text_groups import GROUPING_TERMS, cluster_similar_texts

BM25_K1 = 1.2
BM25_B = 0.75
QUERY_BLOCK_SIZE = 256

# Per-text shard metadata. ``left`` counts the tokens not yet placed, across all copies of the text.
TEXT_DTYPE = np.dtype(
    [(name, "<i8") for name in ("number", "shard", "group", "words", "tokens", "left")]
    + [("draw", "<u8")]
)

# A term shared by more than 1 in this many query-text pairs is faster to score as a dense row.
_DENSE_THRESHOLD = 96
# To bound memory use, more than 1 in this many cells of a dense row must be filled.
_DENSE_FILL = 16
_POSTINGS_PER_STEP = 1 << 18
# Posting lists are split into lines of this length because small fixed-size copies are cheapest.
_POSTINGS_PER_LINE = 8
_LINES_PER_STEP = 1 << 13
# Weights are rounded to multiples of this so that small sums are exact and ties compare equal.
_WEIGHT_RESOLUTION = np.float32(2**-18)


class QueryBatch:
    """The terms of a batch of queries, prepared once and reused for every shard searched.

    Queries between consecutive ``edges`` are scored as one block. For each term, ``askers`` is the
    number of queries containing it, and ``served`` is the total size of the blocks containing it.
    """

    def __init__(self, terms: pa.Array):
        data, offsets = flatten_bytes(terms)
        self.offsets = offsets // 8
        self.vocabulary, self.places, self.askers = np.unique(
            data.view(np.uint64), return_inverse=True, return_counts=True
        )
        self._cut_blocks(np.zeros(len(terms)))

    def sort_into_groups(self) -> np.ndarray:
        """Cluster similar queries into the same blocks and return each query's previous index."""
        lengths = np.diff(self.offsets)
        top_terms = np.argsort(self.askers, kind="stable")[-GROUPING_TERMS:]
        term_columns = np.full(len(self.askers), len(top_terms))
        term_columns[top_terms] = np.arange(len(top_terms))
        has_term = np.zeros((len(lengths), len(top_terms) + 1), bool)
        has_term[
            np.arange(len(lengths)).repeat(lengths), term_columns.take(self.places)
        ] = True
        order, groups = cluster_similar_texts(has_term[:, :-1])
        self.places = self.places.take(
            concat_ranges(self.offsets[order], lengths[order])
        )
        self.offsets = lengths_to_offsets(lengths[order])
        self._cut_blocks(groups)
        return order

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each block's term indices and the offsets that delimit its queries."""
        for start, end in pairwise(self.edges):
            query_offsets = self.offsets[start : end + 1]
            yield self.places[
                query_offsets[0] : query_offsets[-1]
            ], query_offsets - query_offsets[0]

    def _cut_blocks(self, groups: np.ndarray) -> None:
        spans = pairwise([*find_run_starts(groups), len(groups)])
        self.edges = [
            edge for span in spans for edge in range(*span, QUERY_BLOCK_SIZE)
        ] + [len(groups)]
        self.served = np.zeros(len(self.vocabulary), np.int64)
        for terms, query_offsets in self.blocks():
            self.served[terms] += len(query_offsets) - 1


class CorpusStatistics(NamedTuple):
    """Corpus-wide BM25 statistics. ``holders`` is the document frequency of each query term."""

    documents: int
    mean_words: float
    holders: np.ndarray


class _BM25Weighter:
    """Computes the BM25 weights of query terms in the texts of a shard."""

    def __init__(self, words: np.ndarray, corpus_stats: CorpusStatistics):
        relative_lengths = words / (corpus_stats.mean_words or 1)
        length_norms = BM25_K1 * (1 - BM25_B + BM25_B * relative_lengths)
        idf = np.log1p(
            (corpus_stats.documents - corpus_stats.holders + 0.5)
            / (corpus_stats.holders + 0.5)
        )
        self._damping = length_norms.astype(np.float32)
        self._most = (idf * (BM25_K1 + 1) / _WEIGHT_RESOLUTION).astype(np.float32)

    def __call__(
        self, terms: np.ndarray, rows: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        tf = frequencies.astype(np.float32)
        scaled_weights = tf / (tf + self._damping.take(rows)) * self._most.take(terms)
        return np.rint(scaled_weights) * _WEIGHT_RESOLUTION


class _DenseWeightMatrix(NamedTuple):
    """Dense ``weights`` for one group of ``texts``, with one row per entry in ``terms``."""

    terms: np.ndarray
    texts: slice
    weights: np.ndarray


class _WeightedPostingLists(NamedTuple):
    """Posting lists split into lines of ``_POSTINGS_PER_LINE`` ``rows`` and ``weights``.

    ``lines`` is the line count of each list and ``firsts`` is the index of its first line. The last
    line of each list is padded with zero weights.
    """

    firsts: np.ndarray
    lines: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        rows: np.ndarray,
        frequencies: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        weighter: _BM25Weighter,
    ) -> Self:
        """Build weighted lists from each term's postings, located by ``starts`` and ``lengths``."""
        line_counts = (lengths + _POSTINGS_PER_LINE - 1) // _POSTINGS_PER_LINE
        first_lines = lengths_to_offsets(line_counts)[:-1]
        line_terms = np.arange(len(line_counts)).repeat(line_counts)
        row_windows, frequency_windows = (
            sliding_window_view(
                np.pad(values, (0, _POSTINGS_PER_LINE)), _POSTINGS_PER_LINE
            )
            for values in (rows, frequencies)
        )
        # A list's last line can overrun into the next list. Mask n keeps only the first n weights.
        masks = np.tri(_POSTINGS_PER_LINE + 1, _POSTINGS_PER_LINE, -1, np.float32)

        rows = np.empty((len(line_terms), _POSTINGS_PER_LINE), rows.dtype)
        weights = np.empty(rows.shape, np.float32)
        for start in range(0, len(line_terms), _LINES_PER_STEP):
            chunk = slice(start, start + _LINES_PER_STEP)
            terms = line_terms[chunk]
            list_offsets = (
                start + np.arange(len(terms)) - first_lines[terms]
            ) * _POSTINGS_PER_LINE
            rows[chunk] = row_windows[starts[terms] + list_offsets]
            unmasked_weights = weighter(
                terms[:, None],
                rows[chunk],
                frequency_windows[starts[terms] + list_offsets],
            )
            weights[chunk] = unmasked_weights * masks.take(
                lengths[terms] - list_offsets, 0, mode="clip"
            )
        return cls(first_lines, line_counts, rows, weights)

    def add_to(
        self, scores: np.ndarray, terms: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Add each query's posting weights to its row of ``scores``, in place.

        ``offsets`` delimits the ``terms`` of each query.
        """
        first_lines = self.firsts.take(terms)
        line_counts = self.lines.take(terms)
        line_offsets = lengths_to_offsets(line_counts)[offsets]
        chunk_starts = find_run_starts(
            line_offsets[:-1] * _POSTINGS_PER_LINE // _POSTINGS_PER_STEP
        )
        for start, end in pairwise([*chunk_starts, len(scores)]):
            term_slice = slice(offsets[start], offsets[end])
            line_indices = concat_ranges(
                first_lines[term_slice], line_counts[term_slice]
            )
            spans = pairwise(
                (line_offsets[start : end + 1] - line_offsets[start]).tolist()
            )
            for query_scores, (low, high) in zip(scores[start:end], spans):
                query_lines = line_indices[low:high]
                rows = (
                    self.rows.take(query_lines, axis=0, mode="clip")
                    .ravel()
                    .astype(np.intp)
                )
                np.add.at(
                    query_scores,
                    rows,
                    self.weights.take(query_lines, axis=0, mode="clip").ravel(),
                )


class ShardIndex(NamedTuple):
    """An inverted index over ``texts``, with sorted ``terms`` and their posting list ``lengths``.

    Each posting is a text index in ``rows`` and the matching term frequency in ``frequencies``.
    """

    texts: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Index all words in ``texts``. Only the ``words`` field of the metadata is populated."""
        word_hashes, word_counts = map(
            np.concatenate, zip(*map(hashed_words, iter_text_chunks(texts)))
        )
        encoded = pa.array(word_hashes).dictionary_encode()
        terms, term_indices = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        posting_keys = term_indices[encoded.indices.to_numpy()] << 32 | np.arange(
            len(texts)
        ).repeat(word_counts)
        posting_keys, frequencies = np.unique(posting_keys, return_counts=True)
        metadata = np.zeros(len(texts), TEXT_DTYPE)
        metadata["words"] = word_counts
        postings = (
            np.bincount(posting_keys >> 32),
            posting_keys & 0xFFFFFFFF,
            frequencies,
        )
        return cls(metadata, terms, *map(narrowed, postings))

    @classmethod
    def merged(cls, shards: Sequence[Self]) -> Self:
        """Merge several shards into one."""
        texts, terms, lengths, rows, frequencies = map(np.concatenate, zip(*shards))
        row_offsets = narrowed(
            lengths_to_offsets([len(shard.texts) for shard in shards])
        )
        rows = rows + row_offsets[:-1].repeat([len(shard.rows) for shard in shards])
        order = np.argsort(terms, kind="stable")
        posting_indices = concat_ranges(
            lengths_to_offsets(lengths)[order], lengths[order].astype(np.int64)
        )
        starts = find_run_starts(terms[order])
        lengths = narrowed(
            sum_by_offsets(lengths[order], np.append(starts, len(order)))
        )
        return cls(
            texts,
            terms[order[starts]],
            lengths,
            rows[posting_indices],
            frequencies[posting_indices],
        )

    def only(self, text_mask: np.ndarray) -> Self:
        """Return the shard filtered to the texts selected by ``text_mask``."""
        posting_mask = text_mask.take(self.rows)
        lengths = narrowed(
            sum_by_offsets(posting_mask, lengths_to_offsets(self.lengths))
        )
        rows = narrowed(np.cumsum(text_mask) - text_mask).take(self.rows[posting_mask])
        terms_and_lengths = self.terms[lengths > 0], lengths[lengths > 0]
        return type(self)(
            self.texts[text_mask],
            *terms_and_lengths,
            rows,
            self.frequencies[posting_mask]
        )

    def grouped(self) -> Self:
        """Return the shard with similar texts adjacent and in one ``group``, for faster search."""
        top_terms = np.argsort(self.lengths, kind="stable")[-GROUPING_TERMS:]
        lengths = self.lengths[top_terms].astype(np.int64)
        posting_indices = concat_ranges(
            lengths_to_offsets(self.lengths)[top_terms], lengths
        )
        has_term = np.zeros((len(top_terms), len(self.texts)), bool)
        has_term[
            np.arange(len(lengths)).repeat(lengths), self.rows.take(posting_indices)
        ] = True
        order, groups = cluster_similar_texts(has_term.T)
        texts = self.texts[order]
        texts["group"] = groups
        return self._replace(
            texts=texts, rows=narrowed(np.argsort(order)).take(self.rows)
        )

    def queries(self) -> pa.Array:
        """Return the distinct terms of each text, packed into one binary value per text."""
        terms = self.terms.repeat(self.lengths)[np.argsort(self.rows, kind="stable")]
        return numbers_to_binary(
            terms, lengths_to_offsets(np.bincount(self.rows, minlength=len(self.texts)))
        )

    def search(
        self, queries: QueryBatch, corpus_stats: CorpusStatistics
    ) -> Iterator[np.ndarray]:
        """Yield one score matrix per query block, with a row per query and a column per text."""
        matrices, posting_lists = self._layout(queries, corpus_stats)
        is_dense = np.zeros(len(queries.vocabulary), bool)
        is_sparse = posting_lists.lines > 0
        for matrix in matrices:
            is_dense[matrix.terms] = True
        dense_rows = lengths_to_offsets(is_dense)

        for terms, query_offsets in queries.blocks():
            dense_indices, sparse_indices = (
                np.flatnonzero(mask.take(terms)) for mask in (is_dense, is_sparse)
            )
            scores = np.empty((len(query_offsets) - 1, len(self.texts)), np.float32)
            query_matrix = np.zeros((dense_rows[-1], len(scores)), bool)
            query_indices = np.arange(len(scores)).repeat(
                np.diff(np.searchsorted(dense_indices, query_offsets))
            )
            query_matrix[dense_rows[terms[dense_indices]], query_indices] = True
            for matrix in matrices:
                query_submatrix = query_matrix[dense_rows[matrix.terms]]
                is_queried = query_submatrix.any(axis=1)
                group_scores = scores[:, matrix.texts]
                np.matmul(
                    query_submatrix[is_queried].astype(np.float32).T,
                    matrix.weights[is_queried],
                    out=group_scores,
                )
            posting_lists.add_to(
                scores,
                terms[sparse_indices],
                np.searchsorted(sparse_indices, query_offsets),
            )
            yield scores

    def _layout(
        self, queries: QueryBatch, corpus_stats: CorpusStatistics
    ) -> tuple[list[_DenseWeightMatrix], _WeightedPostingLists]:
        """Split the query terms' postings between per-group dense matrices and sparse lists."""
        term_indices = np.searchsorted(self.terms, queries.vocabulary)
        in_shard = (
            np.append(self.terms, np.uint64(0))[term_indices] == queries.vocabulary
        )
        lengths = np.append(self.lengths, 0)[term_indices] * (
            in_shard & (corpus_stats.holders > 0)
        )
        starts = lengths_to_offsets(self.lengths)[term_indices]
        weighter = _BM25Weighter(self.texts["words"], corpus_stats)
        min_densities = np.maximum(
            queries.served / (queries.askers * _DENSE_THRESHOLD), 1 / _DENSE_FILL
        )
        matrices, dense_postings, dense_counts = self._matrices(
            starts, lengths, min_densities, weighter
        )
        rows, frequencies = (
            np.delete(values, dense_postings)
            for values in (self.rows, self.frequencies)
        )
        starts = starts - lengths_to_offsets(dense_counts)[:-1]
        lengths = lengths - dense_counts
        return matrices, _WeightedPostingLists.of(
            rows, frequencies, starts, lengths, weighter
        )

    def _matrices(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        min_densities: np.ndarray,
        weighter: _BM25Weighter,
    ) -> tuple[list[_DenseWeightMatrix], np.ndarray, np.ndarray]:
        """Return each group's dense matrix, the indices of the postings used, and a count per term.

        A term gets a dense row in each group where the fraction of texts containing it exceeds its
        entry in ``min_densities``.
        """
        group_offsets = np.append(find_run_starts(self.texts["group"]), len(self.texts))
        group_sizes = np.diff(group_offsets)
        # Skip shorter posting lists: they could only be dense in small groups, for little gain.
        terms = np.flatnonzero(
            (min_densities < 1)
            & (2 * len(group_sizes) * lengths > min_densities * len(self.texts))
        )
        posting_indices = concat_ranges(starts[terms], lengths[terms])
        # Each pair id identifies one (group, candidate term) combination.
        pair_ids = (
            (np.arange(len(group_sizes)) * len(terms))
            .repeat(group_sizes)
            .take(self.rows.take(posting_indices))
        )
        pair_ids += np.arange(len(terms)).repeat(lengths[terms])
        thresholds = np.outer(group_sizes, min_densities[terms])
        counts = np.bincount(pair_ids, minlength=thresholds.size).reshape(
            thresholds.shape
        )
        is_dense = counts > thresholds
        dense_counts = np.zeros_like(lengths)
        dense_counts[terms] = (counts * is_dense).sum(axis=0)

        is_dense_posting = is_dense.take(pair_ids)
        posting_indices = posting_indices[is_dense_posting]
        pair_ids = pair_ids[is_dense_posting]
        rows = self.rows.take(posting_indices)
        frequencies = self.frequencies.take(posting_indices)
        pair_offsets = lengths_to_offsets(is_dense * group_sizes[:, None])
        flat_indices = (pair_offsets[:-1] - group_offsets[:-1].repeat(len(terms))).take(
            pair_ids
        ) + rows
        weights = np.zeros(pair_offsets[-1], np.float32)
        weights[flat_indices] = weighter(
            np.tile(terms, len(group_sizes)).take(pair_ids), rows, frequencies
        )
        weights_by_group = np.split(
            weights, np.cumsum(is_dense.sum(axis=1) * group_sizes)
        )
        matrices = [
            _DenseWeightMatrix(
                terms[term_mask],
                slice(low, high),
                group_weights.reshape(-1, high - low),
            )
            for term_mask, (low, high), group_weights in zip(
                is_dense, pairwise(group_offsets), weights_by_group
            )
        ]
        return matrices, posting_indices, dense_counts
