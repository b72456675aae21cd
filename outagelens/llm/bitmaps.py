"""Compressed bitmaps over the rows of a segment, with bit planes that encode row multiplicities.

A row's bit is set in plane p if bit p of its multiplicity is set. Only non-zero words are stored,
each as a 32-bit entry holding the word index, the plane and the word's 16 bits. A bitmap is a
sorted list of entries. Partial bitmaps are merged by concatenating and sorting their entries: a
row's multiplicities then add up, and ORing the entries for its word shows whether it is present.
"""

import numpy as np

from outagelens.llm.arrays import find_run_starts, sum_by_offsets

ENTRY_DTYPE = np.dtype("<u4")
ROW_BITS = 14
MAX_ROWS = 1 << ROW_BITS

_BIT_INDEX_BITS = 4
_WORD_BITS = 1 << _BIT_INDEX_BITS
_PLANE_BITS = 6
_WORD_INDEX_SHIFT = _WORD_BITS + _PLANE_BITS
_ENTRIES_PER_STEP = 1 << 18


def pack_keyed_entries(
    keyed_rows: np.ndarray, multiplicities: np.ndarray
) -> np.ndarray:
    """Pack distinct, ascending ``key << ROW_BITS | row`` values into bitmap entries.

    Returns integers of the form ``key << 32 | entry``.
    """
    plane_entries = [np.zeros(0, np.int64)]
    for plane in range(int(multiplicities.max(initial=0)).bit_length()):
        plane_rows = keyed_rows[multiplicities & 1 == 1]
        word_keys = plane_rows >> _BIT_INDEX_BITS
        starts = find_run_starts(word_keys)
        bits = np.bitwise_or.reduceat(1 << (plane_rows & _WORD_BITS - 1), starts)
        plane_entries.append(
            word_keys[starts] << _WORD_INDEX_SHIFT | plane << _WORD_BITS | bits
        )
        remaining = np.flatnonzero(multiplicities > 1)
        keyed_rows = keyed_rows[remaining]
        multiplicities = multiplicities[remaining] >> 1
    return np.concatenate(plane_entries)


def popcounts(
    entries: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and total multiplicity of each bitmap delimited by ``offsets``."""
    bits, planes, word_indices = _unpack_entries(entries)
    bitmap_ids = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
    starts = find_run_starts(bitmap_ids << ROW_BITS | word_indices)
    merged = np.bitwise_or.reduceat(bits, starts)
    row_counts = sum_by_offsets(
        np.bitwise_count(merged), np.searchsorted(starts, offsets)
    )
    return row_counts, sum_by_offsets(np.bitwise_count(bits) << planes, offsets)


def weighted_sums(
    entries: np.ndarray, offsets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum each row's multiplicities across all bitmaps, using one weight per bitmap."""
    bitmap_ids = np.arange(len(weights), dtype=np.int32).repeat(np.diff(offsets))
    # Pre-aggregate weights by the value of each byte of a word to avoid unpacking individual bits.
    byte_histogram = np.zeros(MAX_ROWS // 8 * 256, np.int64)
    for start in range(0, len(entries), _ENTRIES_PER_STEP):
        chunk = slice(start, start + _ENTRIES_PER_STEP)
        bits, planes, word_indices = _unpack_entries(entries[chunk])
        entry_weights = weights[bitmap_ids[chunk]].astype(np.int64) << planes
        np.add.at(byte_histogram, word_indices << 9 | bits & 255, entry_weights)
        np.add.at(byte_histogram, word_indices << 9 | 256 | bits >> 8, entry_weights)
    return (
        byte_histogram.reshape(-1, 256) @ (np.arange(256)[:, None] >> np.arange(8) & 1)
    ).ravel()


def _unpack_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bits, plane and word index of each entry."""
    high_bits = (entries >> _WORD_BITS).astype(np.int64)
    return (
        entries.astype(np.uint16),
        high_bits & (1 << _PLANE_BITS) - 1,
        high_bits >> _PLANE_BITS,
    )
