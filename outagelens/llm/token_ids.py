"""Encode batches of texts as token IDs using a tokenizer JSON file."""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from outagelens.llm.arrays import unflatten_bytes, flatten_bytes, lengths_to_offsets

# Pre-tokenization pattern for byte-level BPE. The atomic group doesn't change what matches, but
# avoids backtracking in the common cases.
_SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Leading bytes that rule out whitespace. The four listed bytes can start non-ASCII whitespace.
_NON_SPACE_BYTE_MASK = bytes(
    byte > 32 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)
# This can't occur inside a word, because texts are split before its second space.
_WORD_SEPARATOR = " < >"
_WORDS_PER_STEP = 1 << 15


class TokenEncoder:
    """Produce the same token IDs as the ``tokenizers`` library, without adding special tokens.

    Special token strings in a text are encoded as those tokens, or as ordinary text if
    ``plain_specials`` is set. The file is read on the driver, so executors don't need access to it.
    For plain byte-level BPE, each distinct word in a batch is encoded only once, by ``tiktoken``
    with the same vocabulary, which is several times faster. In that case ``ranks`` maps each
    token's bytes to its ID; for other tokenizers it is None.
    """

    def __init__(self, tokenizer_file: str, plain_specials: bool = False):
        self._definition = Path(tokenizer_file).read_text("utf-8")
        config = json.loads(self._definition)
        self.ranks = _extract_merge_ranks(config)
        self._plain_specials = plain_specials
        self._specials = [token["content"] for token in config["added_tokens"]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``texts`` (UTF-8 bytes) and the text offsets."""
        if not self.ranks:
            return self._encode_each(texts)
        has_special = np.zeros(len(texts), bool)
        for special in [] if self._plain_specials else self._specials:
            has_special |= np.asarray(
                pc.match_substring_regex(texts, re.escape(special))
            )
        if not has_special.any():
            return self._encode_plain(texts)
        plain_ids, plain_offsets = self._encode_plain(
            pc.if_else(has_special, b"", texts)
        )
        ids, offsets = self._encode_each(texts.filter(has_special))
        lengths = np.diff(plain_offsets)
        lengths[has_special] = np.diff(offsets)
        insert_positions = plain_offsets[:-1][has_special].repeat(np.diff(offsets))
        return np.insert(plain_ids, insert_positions, ids), lengths_to_offsets(lengths)

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        try:
            return self._encode_distinct_words(texts)
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million spaces.
            return self._encode_each(texts)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encoded]
        return np.concatenate(ids), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )

    def _encode_distinct_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = split_at_spaces(texts)
        empty, separator = (
            pa.scalar(text, pa.large_binary()) for text in ("", _WORD_SEPARATOR)
        )
        joined, _ = flatten_bytes(
            pc.binary_join_element_wise(words.dictionary, empty, separator)
        )
        encoded = self._merger.encode_to_numpy(
            joined.tobytes().decode(errors="replace"), allowed_special="all"
        )
        is_separator = encoded == self._merger.max_token_value
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        ids_by_word = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), encoded[~is_separator]
        )

        token_offsets = lengths_to_offsets(lengths.take(words.indices.to_numpy()))
        ids = np.empty(token_offsets[-1], np.uint32)
        for start in range(0, len(words), _WORDS_PER_STEP):
            chunk_ids = ids_by_word.take(
                words.indices[start : start + _WORDS_PER_STEP]
            ).values
            ids[token_offsets[start] :][: len(chunk_ids)] = chunk_ids.to_numpy()
        return ids, token_offsets[word_offsets]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._plain_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={_WORD_SEPARATOR: max(self.ranks.values()) + 1},
        )


def split_at_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words at boundaries no token spans. Return the words and text offsets."""
    # The pattern always splits before a space that is followed by non-whitespace. Runs of spaces
    # are kept intact because SentencePiece has tokens for them.
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = np.frombuffer(
        data[1:].tobytes().translate(_NON_SPACE_BYTE_MASK), bool
    )
    is_boundary[:-2] &= data[:-1] == ord(" ")
    is_boundary[1:] &= data != ord(" ")
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    # Arrow's default memory pool would retain the hash table's memory for the worker's lifetime.
    words = pc.dictionary_encode(
        unflatten_bytes(data, boundaries), memory_pool=pa.system_memory_pool()
    )
    return words, np.searchsorted(boundaries, offsets)


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs for plain byte-level BPE with IDs in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    # The file stores visible bytes as themselves and remaps the rest to characters from U+0100 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(remapped_bytes)}
    vocabulary = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [vocabulary[token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= vocabulary.keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in [*char_to_byte, *merged_tokens]
    }
