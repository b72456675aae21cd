"""A linear-chain conditional random field (CRF) over tokens with named features.

A chain is a sequence of tokens, and each token is a list of feature names. All chains in a batch
are processed together, one time step at a time, so the recursions are vectorized.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from outagelens.llm.arrays import lengths_to_offsets, concat_ranges

Chain = Sequence[Sequence[str]]

_TOLERANCE = 1e-4
_LBFGS_HISTORY_SIZE = 12


class LinearChainCRF(NamedTuple):
    """CRF parameters: the feature index, feature-label weights and label transition weights."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray


class _ChainBatch:
    """A flattened batch of chains. ``steps`` holds the token indices at each time step."""

    def __init__(self, chains: Sequence[Chain], feature_index: dict[str, int]):
        self.lengths = np.array([len(chain) for chain in chains], np.int64)
        tokens = [token for chain in chains for token in chain]
        ids = np.array(
            [feature_index.get(f, -1) for token in tokens for f in token], np.int64
        )
        token_indices = np.repeat(
            np.arange(len(tokens)), [len(token) for token in tokens]
        )
        known = ids >= 0
        self.size = len(tokens)
        self.features = ids[known]
        self.owners = token_indices[known]
        positions = concat_ranges(0, self.lengths)
        split_points = np.cumsum(np.bincount(positions))[:-1]
        self.steps = np.split(np.argsort(positions, kind="stable"), split_points)
        self.followers = np.flatnonzero(positions)

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Compute the emission score of each label for each token."""
        scores = [
            np.bincount(self.owners, w.take(self.features), self.size)
            for w in weights.T
        ]
        return np.stack(scores, axis=1, dtype=float)


def decode(model: LinearChainCRF, chains: Sequence[Chain]) -> list[np.ndarray]:
    """Return each chain's most likely labels by Viterbi decoding, ignoring unseen features."""
    batch = _ChainBatch(chains, model.features)
    best_scores = batch.emissions(model.weights)
    backpointers = np.zeros(best_scores.shape, np.int8)
    for indices in batch.steps[1:]:
        path_scores = best_scores[indices - 1, :, None] + model.transitions
        backpointers[indices] = path_scores.argmax(axis=1)
        best_scores[indices] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for indices in reversed(batch.steps[1:]):
        labels[indices - 1] = backpointers[indices, labels[indices]]
    return np.split(labels, lengths_to_offsets(batch.lengths)[1:-1])


def fit(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[int]],
    n_labels: int,
    penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of ``labels``.

    Labels must be less than ``n_labels``. At least one chain is required, and none may be empty.
    """
    names = sorted({name for chain in chains for token in chain for name in token})
    feature_index = {name: index for index, name in enumerate(names)}
    batch = _ChainBatch(chains, feature_index)
    observed = np.eye(n_labels)[np.concatenate(labels)]
    observed_pairs = observed[batch.followers - 1].T @ observed[batch.followers]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.split(params.reshape(-1, n_labels), [len(names)])
        emissions = batch.emissions(weights)
        log_z, expected, expected_pairs = _forward_backward(
            batch, emissions, transitions
        )
        loss = (
            log_z - (emissions * observed).sum() - (transitions * observed_pairs).sum()
        )
        residuals = (column.take(batch.owners) for column in (expected - observed).T)
        weight_grad = np.stack(
            [np.bincount(batch.features, r, len(names)) for r in residuals], 1
        )
        gradient = np.concatenate(
            [weight_grad, expected_pairs - observed_pairs]
        ).ravel()
        return loss + penalty * (params @ params) / 2, gradient + penalty * params

    solution = _minimize(
        loss_and_gradient, np.zeros((len(names) + n_labels) * n_labels)
    )
    return LinearChainCRF(
        feature_index, *np.split(solution.reshape(-1, n_labels), [len(names)])
    )


def _forward_backward(
    batch: _ChainBatch, emissions: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log normalizer, per-token label marginals and expected transition counts."""
    max_scores = emissions.max(axis=1, keepdims=True)
    unary = np.exp(emissions - max_scores)
    pairwise = np.exp(transitions)
    forward = unary.copy()
    backward = np.ones_like(unary)
    scales = np.ones_like(max_scores)
    for step, indices in enumerate(batch.steps):
        unscaled = (
            unary[indices] * (forward[indices - 1] @ pairwise)
            if step
            else unary[indices]
        )
        scales[indices] = unscaled.sum(axis=1, keepdims=True)
        forward[indices] = unscaled / scales[indices]
    unary /= scales
    for indices in reversed(batch.steps[1:]):
        backward[indices - 1] = (unary[indices] * backward[indices]) @ pairwise.T
    pair_counts = pairwise * (
        forward[batch.followers - 1].T @ (unary * backward)[batch.followers]
    )
    return (np.log(scales) + max_scores).sum(), forward * backward, pair_counts


def _minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Minimize a strictly convex loss with L-BFGS, stopping when the loss converges."""
    loss, gradient = loss_and_gradient(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append((step @ direction) / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - (grad_diff @ direction) / (step @ grad_diff)) * step

        while True:
            new_loss, new_gradient = loss_and_gradient(params + direction)
            if new_loss <= loss + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        if loss - new_loss <= _TOLERANCE * abs(loss):
            return params + direction
        history.append((direction, new_gradient - gradient))
        params = params + direction
        loss = new_loss
        gradient = new_gradient
