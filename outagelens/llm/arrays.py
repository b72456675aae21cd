"""Array helpers for executor-side code that processes Arrow batches of non-null texts."""

import io
import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_SPACE, _SIGN, _LETTER = range(3)
_BYTE_CLASSES = bytes(
    _SPACE if byte <= 32 else _SIGN if chr(byte) in string.punctuation else _LETTER
    for byte in range(256)
)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View ``data`` as a binary array delimited by ``offsets``. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_chunks(texts: pa.Array, chunk_bytes: int = 1 << 18) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, about ``chunk_bytes`` each, to bound memory use."""
    _, offsets = flatten_bytes(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield texts[start:end]


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of at most ``max_rows`` and about ``max_bytes`` in ``column``."""
    pending = []
    free_bytes = max_bytes
    free_rows = max_rows
    for batch in batches:
        while len(batch):
            _, offsets = flatten_bytes(batch[column])
            num_rows = min(
                int(np.searchsorted(offsets, free_bytes)), free_rows, len(batch)
            )
            pending.append(batch[:num_rows])
            batch = batch[num_rows:]
            free_bytes = free_bytes - offsets[num_rows]
            free_rows = free_rows - num_rows
            if free_bytes <= 0 or not free_rows:
                full_batch = pa.concat_batches(pending)
                pending = []
                free_bytes = max_bytes
                free_rows = max_rows
                yield full_batch
    if pending:
        yield pa.concat_batches(pending)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def sum_by_offsets(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays, with their dtypes and shapes, into one value for a binary column."""
    stream = io.BytesIO()
    np.savez(stream, *arrays)
    return stream.getvalue()


def deserialize_arrays(value: bytes) -> list[np.ndarray]:
    """Load the arrays written by ``serialize_arrays``."""
    with np.load(io.BytesIO(value)) as arrays:
        return list(arrays.values())


def numbers_to_binary(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each offset range of ``numbers`` into a binary value, which Spark transfers cheaply."""
    return unflatten_bytes(
        numbers, np.asarray(offsets, np.int64) * numbers.itemsize
    ).cast(pa.binary())


def build_padded_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch with the given schema, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    indices = (starts + lengths - lengths.cumsum()).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that the high bits depend on every input bit."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values


def hashed_words(
    texts: pa.Array, with_signs: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the word count of each text.

    A word is a run of letters, digits and non-ASCII characters. ASCII letters are lowercased.
    If ``with_signs`` is set, runs of punctuation also count as words.
    """
    data, offsets = flatten_bytes(texts)
    padded = data.tobytes().lower() + bytes(8)
    byte_classes = np.frombuffer(
        padded.translate(_BYTE_CLASSES), np.uint8, len(data) + 1
    )
    is_boundary = np.concatenate([[True], byte_classes[1:] != byte_classes[:-1]])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(
        byte_classes.take(boundaries) >= (_SIGN if with_signs else _LETTER)
    )
    starts = boundaries.take(word_runs)
    word_counts = np.diff(np.searchsorted(starts, offsets))

    # Hash all words in vectorized passes of eight bytes each.
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = boundaries[1:].take(word_runs) - starts
    hashes = mix_hash64(
        windows[starts] & _PREFIX_BYTE_MASKS.take(np.minimum(lengths, 8))
    )
    pending = np.flatnonzero(lengths > 8)
    bytes_read = 8
    while len(pending):
        remaining = lengths[pending] - bytes_read
        next_bytes = windows[starts[pending] + bytes_read] & _PREFIX_BYTE_MASKS.take(
            np.minimum(remaining, 8)
        )
        hashes[pending] = mix_hash64(hashes[pending] ^ next_bytes)
        pending = pending[remaining > 8]
        bytes_read = bytes_read + 8
    return hashes, word_counts


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets using its most significant bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
