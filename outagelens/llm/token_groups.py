"""Line up the tokens that two tokenizers give the same words, inside one task.

Both tokenizers always end a token before a lone space. So a text lines up word by word, and each
distinct word of a batch needs to be encoded and lined up only once.
"""

from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from outagelens.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    sum_by_offsets,
    iter_text_chunks,
)
from outagelens.llm.token_ids import TokenEncoder

ID_BITS = 24

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Delimiters in a serialized group: between IDs, before tokenizer B's IDs, and at the end.
_SEPARATORS = ",|;"


class Tokens(NamedTuple):
    """Concatenated token ``ids`` for a sequence of words, with the word boundary ``offsets``."""

    ids: np.ndarray
    offsets: np.ndarray


class TokenizerPair:
    """A byte-level BPE tokenizer A and a SentencePiece model B that prepends a space to its input.

    Both treat special token strings as plain text. The files are read on the driver, so executors
    don't need access to them.
    """

    def __init__(self, byte_level_file: str, sentencepiece_file: str):
        self._a = TokenEncoder(byte_level_file, plain_specials=True)
        if not self._a.ranks:
            raise ValueError(f"{byte_level_file} is no plain byte-level BPE tokenizer.")
        self._model = Path(sentencepiece_file).read_bytes()
        b = SentencePieceProcessor(model_proto=self._model)
        self._b_bytes = pa.array(
            [_piece_to_bytes(b, piece_id) for piece_id in range(len(b))], pa.binary()
        )
        if any(b" " in piece.lstrip(b" ") for piece in self._b_bytes.to_pylist()):
            raise ValueError(
                f"{sentencepiece_file} has pieces that reach across words."
            )
        token_by_rank = {rank: token for token, rank in self._a.ranks.items()}
        self._a_bytes = pa.array(
            [token_by_rank.get(rank, b"") for rank in range(max(token_by_rank) + 1)]
        )

    def align(self, words: pa.Array) -> pa.RecordBatch:
        """Return one alignment row per word. All ``words`` must begin with a space.

        A word is ``faithful`` if it round-trips exactly through both tokenizers; other words get no
        tokens. Each row also has the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the
        serialized groups in ``spelling``, and ``links``: each ``pair`` of IDs in a group, with its
        count in ``times``.
        """
        return pa.concat_batches(
            [self._align(chunk) for chunk in iter_text_chunks(words)]
        )

    def _align(self, words: pa.Array) -> pa.RecordBatch:
        a, b = Tokens(*self._a.encode(words)), self._encode_b(words)
        is_lossless = _tokens_match_words(
            a, self._a_bytes, words
        ) & _tokens_match_words(b, self._b_bytes, words)
        a, b = _filter_tokens(a, is_lossless), _filter_tokens(b, is_lossless)

        a_ends = _token_end_offsets(a, self._a_bytes)
        b_ends = _token_end_offsets(b, self._b_bytes)
        a_is_boundary = np.isin(a_ends, b_ends)
        b_is_boundary = np.isin(b_ends, a_ends)
        a_groups, b_groups = (
            Tokens(tokens.ids, np.concatenate([[0], np.flatnonzero(is_boundary) + 1]))
            for tokens, is_boundary in ((a, a_is_boundary), (b, b_is_boundary))
        )
        group_offsets = lengths_to_offsets(a_is_boundary)[a.offsets]
        links, link_offsets = _build_token_links(a_groups, b_groups)
        serialized, byte_offsets = flatten_bytes(
            self._numerals.take(_interleave_ids_with_separators(a_groups, b_groups))
        )
        return pa.record_batch(
            {
                "faithful": is_lossless,
                "n_a": np.diff(a.offsets),
                "n_b": np.diff(b.offsets),
                "n_groups": np.diff(group_offsets),
                "n_links": sum_by_offsets(
                    links.field("times").to_numpy(), link_offsets[group_offsets]
                ),
                "spelling": unflatten_bytes(
                    serialized, byte_offsets[a.offsets + b.offsets]
                ),
                "links": pa.LargeListArray.from_arrays(
                    link_offsets[group_offsets], links
                ),
            }
        )

    def _encode_b(self, words: pa.Array) -> Tokens:
        texts = [word[1:].decode(errors="replace") for word in words.to_pylist()]
        ids = pa.array(self._b.encode(texts, num_threads=1), pa.large_list(pa.uint32()))
        return Tokens(ids.values.to_numpy(), ids.offsets.to_numpy())

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _numerals(self) -> pa.Array:
        ids = range(max(len(self._a_bytes), len(self._b_bytes)))
        return pa.array([f"{token_id}{sep}" for token_id in ids for sep in _SEPARATORS])


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    text = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(text[1:-1], 16)])
    return text.replace(_SPACE_MARKER, " ").encode()


def _tokens_match_words(
    tokens: Tokens, vocabulary: pa.Array, words: pa.Array
) -> np.ndarray:
    """Return a mask of the words that exactly equal the concatenated bytes of their tokens."""
    data, byte_offsets = flatten_bytes(vocabulary.take(tokens.ids))
    return np.asarray(
        pc.equal(unflatten_bytes(data, byte_offsets[tokens.offsets]), words)
    )


def _filter_tokens(tokens: Tokens, word_mask: np.ndarray) -> Tokens:
    lengths = np.diff(tokens.offsets)
    return Tokens(
        tokens.ids[word_mask.repeat(lengths)].astype(np.int64),
        lengths_to_offsets(lengths * word_mask),
    )


def _token_end_offsets(tokens: Tokens, vocabulary: pa.Array) -> np.ndarray:
    """Return the byte offset at which each token ends."""
    return lengths_to_offsets(pc.binary_length(vocabulary).to_numpy().take(tokens.ids))[
        1:
    ]


def _interleave_ids_with_separators(a: Tokens, b: Tokens) -> np.ndarray:
    """Return each group's A IDs and then its B IDs, each encoded with its trailing separator."""
    codes = np.empty(len(a.ids) + len(b.ids), np.int64)
    group_starts = a.offsets + b.offsets
    b_starts = a.offsets[1:] + b.offsets[:-1]
    codes[concat_ranges(group_starts[:-1], np.diff(a.offsets))] = a.ids * len(
        _SEPARATORS
    )
    codes[concat_ranges(b_starts, np.diff(b.offsets))] = b.ids * len(_SEPARATORS)
    codes[b_starts - 1] += 1
    codes[group_starts[1:] - 1] += 2
    return codes


def _build_token_links(a: Tokens, b: Tokens) -> tuple[pa.StructArray, np.ndarray]:
    """Return the linked token pairs of all groups, and the group boundary offsets.

    IDs are deduplicated and counted within each group first. This avoids a quadratic number of
    pairs for a long run of one character, where the tokenizers may never share a boundary.
    """
    (a, a_counts), (b, b_counts) = _count_ids_per_group(a), _count_ids_per_group(b)
    a_sizes = np.diff(a.offsets)
    b_sizes = np.diff(b.offsets)
    fanout = b_sizes.repeat(a_sizes)
    a_idx = np.arange(len(a.ids)).repeat(fanout)
    b_idx = concat_ranges(b.offsets[:-1].repeat(a_sizes), fanout)
    columns = [
        a.ids[a_idx] << ID_BITS | b.ids[b_idx],
        a_counts[a_idx] * b_counts[b_idx],
    ]
    return pa.StructArray.from_arrays(columns, ["pair", "times"]), lengths_to_offsets(
        a_sizes * b_sizes
    )


def _count_ids_per_group(groups: Tokens) -> tuple[Tokens, np.ndarray]:
    """Return the distinct IDs in each group and their counts."""
    group_prefixes = np.arange(len(groups.offsets)) << ID_BITS
    keys = group_prefixes[:-1].repeat(np.diff(groups.offsets)) | groups.ids
    keys, counts = np.unique(keys, return_counts=True)
    return (
        Tokens(keys & (1 << ID_BITS) - 1, np.searchsorted(keys, group_prefixes)),
        counts,
    )
