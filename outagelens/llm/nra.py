"""Top-k search with the No Random Access (NRA) algorithm over one shard's impact-sorted postings.

Based on Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003). A query's
posting lists are scanned in parallel, highest impact first. A document's partial score is its lower
bound. Its upper bound adds the next impact of each list in which it has not been seen yet. A
document is pruned once its upper bound falls below the k-th largest lower bound, and the scan stops
when the bounds of every remaining candidate are equal. Membership, ties and scores are then exact.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from outagelens.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

_FIRST_DEPTH = 16
_DEPTH_GROWTH_FACTOR = 3
# Queries are batched so that their score matrix cells and postings total roughly this many.
_CELLS_PER_STEP = 1 << 19


class Cursors(NamedTuple):
    """One cursor for each posting list that a query scans, sorted by ``query``.

    The postings occupy the range [``start``, ``end``), and their impacts are scaled by ``weight``.
    """

    query: np.ndarray
    start: np.ndarray
    end: np.ndarray
    weight: np.ndarray


class TopKResult(NamedTuple):
    """The top rows and scores for a batch of queries, and the number of postings read."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray
    postings_read: int


def find_top_k_rows(
    rows: np.ndarray, impacts: np.ndarray, num_rows: int, cursors: Cursors, k: int
) -> Iterator[TopKResult]:
    """Yield each query's top ``k`` rows with a positive score, breaking ties by lowest row index."""
    query_offsets = np.append(find_run_starts(cursors.query), len(cursors.query))
    cell_offsets = (
        lengths_to_offsets(cursors.end - cursors.start)[query_offsets[:-1]]
        + np.arange(len(query_offsets) - 1) * num_rows
    )
    for start, end in pairwise(
        [
            *query_offsets[find_run_starts(cell_offsets // _CELLS_PER_STEP)],
            query_offsets[-1],
        ]
    ):
        yield _resolve_top_k(
            rows,
            impacts,
            num_rows,
            Cursors(*(field[start:end] for field in cursors)),
            k,
        )


def _resolve_top_k(
    rows: np.ndarray, impacts: np.ndarray, num_rows: int, cursors: Cursors, k: int
) -> TopKResult:
    queries, cursor_query_idx = np.unique(cursors.query, return_inverse=True)
    lower = np.zeros((len(queries), num_rows), np.int64)
    is_candidate = np.ones(lower.shape, bool)
    # For each posting read for a remaining candidate: its flat index in ``lower`` and its cursor.
    seen_cells = seen_cursors = np.zeros(0, np.int64)
    position = cursors.start
    is_active = cursors.start < cursors.end
    depth = _FIRST_DEPTH

    while is_active.any():
        counts = np.minimum(cursors.end - position, depth) * is_active
        postings = concat_ranges(position, counts)
        cursor_idx = np.arange(len(counts)).repeat(counts)
        cells = (cursor_query_idx * num_rows).repeat(counts) + rows.take(postings)
        candidate_idx = np.flatnonzero(is_candidate.ravel().take(cells))
        postings = postings[candidate_idx]
        cursor_idx = cursor_idx[candidate_idx]
        cells = cells[candidate_idx]
        np.add.at(lower.ravel(), cells, cursors.weight[cursor_idx] * impacts[postings])
        seen_cells = np.append(seen_cells, cells)
        seen_cursors = np.append(seen_cursors, cursor_idx)
        position = position + counts
        depth = depth * _DEPTH_GROWTH_FACTOR

        frontier = (
            cursors.weight
            * impacts.take(position, mode="clip")
            * (position < cursors.end)
        )
        upper = (
            lower
            + np.add.reduceat(frontier, find_run_starts(cursor_query_idx))[:, None]
        )
        np.subtract.at(upper.ravel(), seen_cells, frontier[seen_cursors])
        threshold = np.partition(lower, -k, axis=1)[:, [-k]] if k <= num_rows else 0
        is_candidate &= upper >= np.maximum(threshold, 1)

        retained_idx = np.flatnonzero(is_candidate.ravel().take(seen_cells))
        seen_cells = seen_cells[retained_idx]
        seen_cursors = seen_cursors[retained_idx]
        has_unseen_candidates = (
            np.bincount(seen_cursors, minlength=len(cursor_query_idx))
            < is_candidate.sum(axis=1)[cursor_query_idx]
        )
        is_active = has_unseen_candidates & (frontier > 0)

    query_idx, row = np.nonzero(is_candidate & (lower > 0))
    sort_order = np.lexsort((row, -lower[query_idx, row], query_idx))
    top_k_idx = sort_order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    query_idx = query_idx[top_k_idx]
    row = row[top_k_idx]
    return TopKResult(
        queries[query_idx],
        row,
        lower[query_idx, row],
        int((position - cursors.start).sum()),
    )
