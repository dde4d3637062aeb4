"""Inference and training for a binary linear-chain conditional random field (Lafferty et al., 2001).

The weights are a flat vector: each hashed feature's emission score for label 1, followed by a 2 x 2 matrix of
transition scores for each transition type. The initial state of a chain is label 0.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from webcorpus.llm.arrays import sizes_to_offsets, parent_indices

NUM_FEATURES = 1 << 16
NUM_TRANSITION_TYPES = 3
NUM_WEIGHTS = NUM_FEATURES + 4 * NUM_TRANSITION_TYPES

_LEARNING_RATE = 0.3
_DROPOUT = 0.1


class Chain(NamedTuple):
    """An input sequence: flattened features, their positions, and the transition type into each position (`joints`)."""

    features: np.ndarray
    positions: np.ndarray
    joints: np.ndarray

    @classmethod
    def of(
        cls, features: Sequence[Sequence[int]], transition_types: Sequence[int]
    ) -> "Chain":
        """Build a chain from per-position feature lists and transition types."""
        flat_features = np.array(
            [
                feature
                for position_features in features
                for feature in position_features
            ],
            np.int64,
        )
        return cls(
            flat_features,
            parent_indices(sizes_to_offsets(np.fromiter(map(len, features), int))),
            np.array(transition_types, np.int64),
        )


def log_potentials(weights: np.ndarray, chain: Chain) -> np.ndarray:
    """Return the sum of transition and emission scores, indexed by `[position, previous label, label]`."""
    potentials = (
        weights[NUM_FEATURES:]
        .reshape(NUM_TRANSITION_TYPES, 2, 2)[chain.joints]
        .astype(np.float64)
    )
    potentials[:, :, 1] += np.bincount(
        chain.positions, weights[chain.features], len(potentials)
    )[:, None]
    return potentials


def viterbi(weights: np.ndarray, chain: Chain) -> list[int]:
    """Return the highest-scoring label sequence, breaking ties in favour of label 0."""
    scores, backpointers = (0.0, -np.inf), []
    for from_zero, from_one in log_potentials(weights, chain).tolist():
        candidates = [
            (scores[0] + from_zero[label], scores[1] + from_one[label])
            for label in (0, 1)
        ]
        backpointers.append(
            [int(via_one > via_zero) for via_zero, via_one in candidates]
        )
        scores = [max(pair) for pair in candidates]
    labels, label = [], int(scores[1] > scores[0])
    for backpointer in reversed(backpointers):
        labels.append(label)
        label = backpointer[label]
    return labels[::-1]


def marginals(weights: np.ndarray, chain: Chain) -> np.ndarray:
    """Compute pairwise marginals with the forward-backward algorithm, indexed by `[position, previous label, label]`."""
    potentials = log_potentials(weights, chain)
    forward, backward = np.zeros((2, len(potentials) + 1, 2))
    forward[0, 1] = -np.inf
    for t in range(len(potentials)):
        forward[t + 1] = np.logaddexp(*(forward[t][:, None] + potentials[t]))
        backward[-t - 2] = np.logaddexp(*(potentials[-t - 1] + backward[-t - 1]).T)
    return np.exp(
        forward[:-1, :, None] + potentials + backward[1:, None, :] - backward[0, 0]
    )


def train_epoch(
    weights: np.ndarray, examples: Iterable[tuple[Chain, Sequence[int]]]
) -> np.ndarray:
    """Take one AdaGrad step on the log-likelihood of each labelled chain and return the updated weights.

    Feature dropout keeps the model from relying on any single feature and helps it generalise to unseen tags.
    """
    weights, sum_squared_grads, rng = (
        weights.copy(),
        np.ones_like(weights),
        np.random.default_rng(0),
    )
    for full_chain, labels in examples:
        keep_mask = rng.random(len(full_chain.features)) >= _DROPOUT
        chain = Chain(
            full_chain.features[keep_mask],
            full_chain.positions[keep_mask],
            full_chain.joints,
        )
        residuals = -marginals(weights, chain)
        residuals[np.arange(len(labels)), [0, *labels[:-1]], labels] += 1
        weight_indices = np.r_[
            chain.features,
            (NUM_FEATURES + 4 * chain.joints[:, None] + np.arange(4)).ravel(),
        ]
        weight_indices, inverse = np.unique(weight_indices, return_inverse=True)
        grad = np.bincount(
            inverse,
            np.r_[residuals[:, :, 1].sum(axis=1)[chain.positions], residuals.ravel()],
        )
        sum_squared_grads[weight_indices] += grad * grad
        weights[weight_indices] += (
            _LEARNING_RATE * grad / np.sqrt(sum_squared_grads[weight_indices])
        )
    return weights
