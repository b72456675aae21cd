"""Lower levels of the fingerprint index: Hamming search between two pages within a single task.

A page is a range of fingerprints in Gray code order, so neighbours share most of their leading
bits. Each tree node stores a mask of the bits shared by all its fingerprints, and the values of
those bits. If two nodes differ in a masked bit, so does every pair of fingerprints beneath them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FANOUT = 4
_PAIRS_PER_STEP = 1 << 12


class _TreeLevel(NamedTuple):
    masks: np.ndarray
    patterns: np.ndarray


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray | None, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connected components as the close pairs between two pages.

    If ``right`` is None, ``left`` is compared with itself. A pair is close if its Hamming distance
    is at most ``max_distance`` overall and at most ``max_distance // 2`` in the upper 32 bits.
    There are fewer edges than fingerprints, regardless of how many pairs are close.
    """
    fingerprints = left if right is None else np.concatenate([left, right])
    right_offset = 0 if right is None else len(left)
    roots = np.arange(len(fingerprints))
    for left_idx, right_idx in _iter_close_pairs(left, right, max_distance):
        _union_sets(roots, left_idx, right_idx + right_offset)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return fingerprints[non_roots], fingerprints[roots[non_roots]]


def _build_tree_levels(page: np.ndarray, page_size: int) -> list[_TreeLevel]:
    """Build tree levels from the leaves up, to the height needed for ``page_size`` fingerprints."""
    ones, zeros = page, ~page
    levels = [_TreeLevel(ones | zeros, ones)]
    while _FANOUT ** len(levels) < page_size:
        starts = np.arange(0, len(ones), _FANOUT)
        ones = np.bitwise_and.reduceat(ones, starts)
        zeros = np.bitwise_and.reduceat(zeros, starts)
        levels.append(_TreeLevel(ones | zeros, ones))
    return levels


def _iter_close_pairs(
    left: np.ndarray, right: np.ndarray | None, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close pairs, traversing both trees depth-first to limit memory use."""
    page_size = len(left) if right is None else max(len(left), len(right))
    left_tree = _build_tree_levels(left, page_size)
    right_tree = left_tree if right is None else _build_tree_levels(right, page_size)
    left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    stack = [(len(left_tree) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, left_parents, right_parents = stack.pop()
        nodes_a = left_tree[level]
        nodes_b = right_tree[level]
        a = (left_parents[:, None] * _FANOUT + left_child).ravel()
        b = (right_parents[:, None] * _FANOUT + right_child).ravel()
        is_valid = (a < len(nodes_a.masks)) & (b < len(nodes_b.masks))
        if right is None:
            is_valid &= a <= b
        a, b = a[is_valid], b[is_valid]
        diff = (
            (nodes_a.patterns[a] ^ nodes_b.patterns[b])
            & nodes_a.masks[a]
            & nodes_b.masks[b]
        )
        is_close = np.bitwise_count(diff) <= max_distance
        is_close &= np.bitwise_count(diff >> np.uint64(32)) <= max_distance // 2
        a, b = a[is_close], b[is_close]
        if level == 0:
            yield a, b
            continue
        for start in range(0, len(a), _PAIRS_PER_STEP):
            batch = slice(start, start + _PAIRS_PER_STEP)
            stack.append((level - 1, a[batch], b[batch]))


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so all elements point to a root."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
