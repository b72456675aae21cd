"""Word probabilities under a unigram subword model, marginalized over all segmentations."""

from collections.abc import Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from outagelens.llm.arrays import flatten_bytes, lengths_to_offsets, concat_ranges

_NODES_PER_STEP = 1 << 16


class PieceModel:
    """A fixed SentencePiece vocabulary with a probability for each piece and for the end of text.

    A text is encoded as its words, each prefixed with a space, followed by the end-of-text token.
    """

    def __init__(self, vocabulary: bytes, probabilities: np.ndarray):
        self._vocabulary = vocabulary
        self.probabilities = probabilities / probabilities.sum()

    @classmethod
    def from_file(cls, model_file: str) -> Self:
        """Build a model from the scores in a SentencePiece model file.

        A unigram vocabulary stores log probabilities, which are used directly. A BPE vocabulary
        stores only integer ranks, which are converted to probabilities using Zipf's law. Byte and
        special pieces have no score, so they are assigned the score of the rarest piece.
        """
        vocabulary = Path(model_file).read_bytes()
        sp = SentencePieceProcessor(model_proto=vocabulary)
        ids = list(range(len(sp)))
        scores = np.array(sp.get_score(ids))
        unscored = np.any([sp.is_byte(ids), sp.is_control(ids), sp.is_unknown(ids)], 0)
        scores[unscored] = scores[~unscored].min()
        are_ranks = (scores == np.rint(scores)).all()
        weights = (
            1 / (1 + np.minimum(-scores, len(ids))) if are_ranks else np.exp(scores)
        )
        return cls(vocabulary, weights)

    def updated(self, counts: np.ndarray, prior_weight: float) -> Self:
        """Return a model fit to ``counts``, with this one as a prior of weight ``prior_weight``."""
        return type(self)(self._vocabulary, counts + prior_weight * self.probabilities)

    def count_pieces(
        self, words: Sequence[bytes], frequencies: np.ndarray
    ) -> np.ndarray:
        """Tokenize ``words`` and count each piece. An empty word counts as end-of-text."""
        encoded = self._pieces.encode(list(words), num_threads=1)
        encoded = [ids if word else [self._end_id] for word, ids in zip(words, encoded)]
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        weights = np.repeat(frequencies, [len(piece_ids) for piece_ids in encoded])
        return np.bincount(ids, weights, len(self.probabilities)).astype(np.int64)

    @property
    def log_end(self) -> float:
        """The natural log probability of the end-of-text token."""
        return float(np.log(self.probabilities[self._end_id]))

    def spellings(self) -> dict[bytes, float]:
        """Map the surface form (as bytes) of each within-word piece to its probability.

        The unknown piece's probability is split evenly across all 256 bytes, so that every text
        has a segmentation.
        """
        sp = self._pieces
        fallback_prob = self.probabilities[sp.unk_id()] / 256
        surface_probs = {bytes([byte]): fallback_prob for byte in range(256)}
        for piece_id, probability in enumerate(self.probabilities):
            if sp.is_control(piece_id) or sp.is_unknown(piece_id):
                continue
            piece = sp.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            surface = (
                bytes.fromhex(piece[3:5]) if sp.is_byte(piece_id) else piece.encode()
            )
            if b" " not in surface[1:]:
                surface_probs[surface] = surface_probs.get(surface, 0) + probability
        return surface_probs

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Compute the natural log of each word's probability, summed over all its segmentations.

        The lattice has a node after each byte and an edge for each matching piece. The forward
        algorithm scores each node with the log-sum-exp over its incoming edges. It is vectorized
        across words, advancing one byte position at a time.
        """
        space, newline, empty = (
            pa.scalar(text, words.type) for text in (" ", "\n", "")
        )
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(space, words, newline, empty)
        )
        depths = concat_ranges(0, np.diff(offsets))
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        sorted_nodes = np.argsort(depths, kind="stable")[len(words) :]
        forward = np.zeros(len(data))
        for batch_start in range(0, len(sorted_nodes), _NODES_PER_STEP):
            nodes = sorted_nodes[batch_start : batch_start + _NODES_PER_STEP]
            indptr, sources, scores = self._incoming(data, nodes)
            layer_starts = np.flatnonzero(np.diff(depths[nodes]) != 0) + 1
            for lo, hi in pairwise([0, *layer_starts.tolist(), len(nodes)]):
                edges = slice(indptr[lo], indptr[hi])
                path_scores = forward[sources[edges]] + scores[edges]
                forward[nodes[lo:hi]] = np.logaddexp.reduceat(
                    path_scores, indptr[lo:hi] - edges.start
                )
        return forward[offsets[1:] - 1]

    def _incoming(self, data: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return incoming edges in CSR form: node offsets, source nodes and log probabilities."""
        transitions, log_probabilities = self._backward_trie
        node_idx = np.arange(len(nodes))
        cursors = nodes
        states = np.zeros(len(nodes), np.int64)
        edges = []
        while len(node_idx):
            cursors = cursors - 1
            states = transitions.take(states << 8 | data.take(cursors)).astype(np.int64)
            active = np.flatnonzero(states != 0)
            node_idx = node_idx.take(active)
            cursors = cursors.take(active)
            states = states.take(active)
            scores = log_probabilities.take(states)
            matched = np.flatnonzero(scores > -np.inf)
            edges.append(
                (node_idx.take(matched), cursors.take(matched), scores.take(matched))
            )
        targets, sources, scores = map(np.concatenate, zip(*edges))
        order = np.argsort(
            targets.astype(np.min_scalar_type(len(nodes) - 1)), kind="stable"
        )
        return (
            lengths_to_offsets(np.bincount(targets)),
            sources.take(order),
            scores.take(order),
        )

    @cached_property
    def _backward_trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The transition table of a trie of reversed pieces, and each state's log probability."""
        transitions, probabilities = {}, [0.0]
        for surface, probability in self.spellings().items():
            state = 0
            for byte in reversed(surface):
                state = transitions.setdefault(state << 8 | byte, len(probabilities))
                if state == len(probabilities):
                    probabilities.append(0.0)
            probabilities[state] = probability
        table = np.zeros(
            len(probabilities) << 8, np.min_scalar_type(len(probabilities))
        )
        table[list(transitions)] = list(transitions.values())
        with np.errstate(divide="ignore"):
            return table, np.log(probabilities)

    @cached_property
    def _pieces(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._vocabulary)

    @cached_property
    def _end_id(self) -> int:
        return (
            self._pieces.eos_id()
            if self._pieces.eos_id() >= 0
            else self._pieces.unk_id()
        )
