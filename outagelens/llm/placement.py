"""Fill the sequences for one wave of seed documents from their ranked matches."""

from collections.abc import Iterator

import numpy as np

# A span is a token range in one copy of a text. ``turn`` identifies the copy, and ``left`` is the
# number of tokens still unplaced across all copies.
SPAN_COLUMNS = ("text", "turn", "start", "length", "position", "left")

# Caps the output of one wave for heavily duplicated texts. The next wave resumes from there.
_SPANS_PER_WAVE = 1 << 18
_MATCH_BATCH_SIZE = 64


class SequencePacker:
    """Greedily fills each sequence with the best unused matches of its seed.

    Texts are identified by their index into ``token_counts`` (the length of one copy) and ``left``
    (the unplaced tokens across all copies). Sequences are laid out contiguously from ``position``.
    """

    def __init__(
        self,
        token_counts: np.ndarray,
        left: np.ndarray,
        sequence_length: int,
        position: int,
    ):
        self._tokens = token_counts
        self._sequence_length = sequence_length
        self.left, self.position = left.copy(), position
        self.spans, self.filled, self.short = [], 0, 0

    @property
    def is_full(self) -> bool:
        """Whether the wave has reached its span limit."""
        return len(self.spans) >= _SPANS_PER_WAVE

    def fill(self, seed: int, matches: np.ndarray) -> None:
        """Fill a sequence per copy of ``seed`` until copies or matches run out, or the wave is full."""
        while self.left[seed] and not self.is_full:
            selected = self._choose(seed, matches)
            if selected is None:
                self.short += 1
                return
            self._place(selected)
            self.filled += 1

    def _choose(self, seed: int, matches: np.ndarray) -> list[int] | None:
        """Return the seed and the top matches that fill its sequence, or None if too few remain."""
        selected = [seed]
        remaining_capacity = -self._next_length(seed) % self._sequence_length
        candidates = (text for text in self._unused(matches) if text != seed)
        while remaining_capacity > 0:
            if (text := next(candidates, None)) is None:
                return None
            selected.append(text)
            remaining_capacity -= self._next_length(text)
        return selected

    def _unused(self, matches: np.ndarray) -> Iterator[int]:
        for start in range(0, len(matches), _MATCH_BATCH_SIZE):
            batch = matches[start : start + _MATCH_BATCH_SIZE]
            yield from batch[self.left[batch] > 0].tolist()

    def _next_length(self, text: int) -> int:
        """Return the number of unplaced tokens in the current copy of ``text``."""
        return int((self.left[text] - 1) % self._tokens[text]) + 1

    def _place(self, texts: list[int]) -> None:
        """Place texts contiguously, truncating the last one at the final sequence boundary."""
        lengths = [self._next_length(text) for text in texts]
        lengths[-1] -= sum(lengths) % self._sequence_length
        for text, length in zip(texts, lengths):
            negated_turn, start = divmod(-self.left[text], self._tokens[text])
            self.left[text] -= length
            self.spans.append(
                (text, -negated_turn, start, length, self.position, self.left[text])
            )
            self.position += length
