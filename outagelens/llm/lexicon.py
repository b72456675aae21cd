"""A weighted lexicon with exception phrases, matched by an Aho-Corasick automaton."""

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import ahocorasick

from outagelens.llm.folding import fold

# The entry "idiot*" matches every word that begins with "idiot".
STEM_WILDCARD = "*"
# Length normalization pivot: weights are halved in a text with three times this many words.
PIVOT_WORDS = 200


class LexiconMatch(NamedTuple):
    """A matched entry, with the offsets of the spaces before and after the matched words."""

    start: int
    end: int
    entry: str


class ScoreCurve(NamedTuple):
    """Maps a text's rate to a score: ``background`` at 0, and halfway to 1 at ``midpoint``."""

    background: float = 0.0
    midpoint: float = 1.0
    steepness: float = 4.0

    def chance(self, rate: float) -> float:
        """Return the score for a rate, or element-wise for an array of rates."""
        odds = (rate / self.midpoint) ** self.steepness
        return self.background + (1 - self.background) * (odds / (1 + odds))


class Lexicon:
    """Words, stems and phrases with ``weights``, and the ``exceptions`` in which they are harmless.

    Entries and exceptions are normalized with ``fold``, like the texts, and match whole words only.
    With the default ``curve``, a short text whose matched weights sum to 1 scores 0.5.
    """

    def __init__(
        self,
        weights: Mapping[str, float],
        exceptions: Iterable[str] = (),
        curve: ScoreCurve = ScoreCurve(),
    ):
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("Weights must be finite and not negative.")
        self.weights = dict(weights)
        self.exceptions = frozenset(exceptions)
        self.curve = curve

    def hits(self, normalized_text: str) -> list[LexiconMatch]:
        """Return all matches in a normalized text, excluding those inside an exception phrase."""
        if not len(self._automaton):
            return []
        matches, exception_spans = [], []
        for end_index, (length, entry) in self._automaton.iter(normalized_text):
            hit = LexiconMatch(
                end_index + 1 - length, normalized_text.index(" ", end_index), entry
            )
            (exception_spans if entry is None else matches).append(hit)
        exception_spans.sort()
        starts = [span.start for span in exception_spans]
        max_ends = [-1, *accumulate((span.end for span in exception_spans), max)]
        return [
            hit
            for hit in matches
            if max_ends[bisect_right(starts, hit.start)] < hit.end
        ]

    def score(self, text: str) -> tuple[float, list[str]]:
        """Return the probability that a text is toxic, and the entries that contributed."""
        rate, entries = self.rate(fold(text))
        return min(self.curve.chance(rate), 1.0), entries

    def rate(self, normalized_text: str) -> tuple[float, list[str]]:
        """Return the length-normalized weight and the distinct entries, by descending weight.

        Among overlapping matches, only the highest-weighted one counts. The total weight is divided
        by the square root of the length, so a long text needs more matches but can't fully dilute
        an abusive passage.
        """
        selected_hits = []
        for hit in sorted(self.hits(normalized_text)):
            if not selected_hits or selected_hits[-1].end <= hit.start:
                selected_hits.append(hit)
            elif self.weights[hit.entry] > self.weights[selected_hits[-1].entry]:
                selected_hits[-1] = hit
        total_weight = sum(self.weights[hit.entry] for hit in selected_hits)
        rate = total_weight / math.sqrt(
            1 + (normalized_text.count(" ") - 1) / PIVOT_WORDS
        )
        entries = sorted(
            {hit.entry for hit in selected_hits},
            key=lambda entry: (-self.weights[entry], entry),
        )
        return rate, entries

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        # If phrases normalize to the same pattern, exceptions take precedence, then highest weight.
        entries = [
            (phrase, phrase) for phrase in sorted(self.weights, key=self.weights.get)
        ]
        for phrase, entry in [
            *entries,
            *((exception, None) for exception in self.exceptions),
        ]:
            pattern = fold(phrase)
            if pattern.strip():
                pattern = pattern[:-1] if phrase.endswith(STEM_WILDCARD) else pattern
                automaton.add_word(pattern, (len(pattern), entry))
        automaton.make_automaton()
        return automaton
