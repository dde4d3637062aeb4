"""Inference and training for a second-order factorization machine with logistic loss (Rendle, 2010).

    logit(x) = bias + sum_i w_i x_i + sum_{i < j} <v_i, v_j> x_i x_j

The weights are a single matrix with one column per feature: `w` in the first row and the latent factors `v` in the
remaining rows. An extra final column holds the bias.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from webcorpus.llm.arrays import sizes_to_offsets, concat_ranges

_BATCH_ROWS = 64
_LINEAR_LEARNING_RATE = 0.5
_FACTOR_LEARNING_RATE = 0.2
_LINEAR_DECAY = 1e-5
_FACTOR_DECAY = 1e-4
_INITIAL_ACCUMULATOR = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: the indices and values of each row's nonzero features."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Select the rows at the given indices."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        entries = concat_ranges(self.bounds[indices], sizes)
        return SparseRows(
            self.features[entries], self.values[entries], sizes_to_offsets(sizes)
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by sparse row, reducing one column per nonzero entry to one column per row."""
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        totals = np.zeros((len(terms), len(self.bounds) - 1), terms.dtype)
        totals[:, nonempty_rows] = np.add.reduceat(
            terms, self.bounds[nonempty_rows], axis=1
        )
        return totals


def init_weights(
    linear_weights: np.ndarray, bias: float, num_factors: int
) -> np.ndarray:
    """Build the initial weight matrix. Factors get small random values, since zeros would receive no gradient."""
    weights = np.random.default_rng(0).normal(
        0, 0.02, (num_factors + 1, len(linear_weights) + 1)
    )
    weights[0] = np.append(linear_weights, bias)
    return weights.astype(np.float32)


def predict_proba(weights: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the probability of label 1 for each row."""
    return _forward(weights, rows)[0]


def train_epoch(
    weights: np.ndarray, examples: Iterable[tuple[SparseRows, np.ndarray]]
) -> np.ndarray:
    """Run AdaGrad over shuffled mini-batches of each (rows, labels) batch and return the updated weights."""
    weights, sum_squared_grads = weights.astype(np.float32), np.full(
        weights.shape, _INITIAL_ACCUMULATOR, np.float32
    )
    is_linear = np.arange(len(weights))[:, None] == 0
    learning_rates = np.where(
        is_linear, _LINEAR_LEARNING_RATE, _FACTOR_LEARNING_RATE
    ).astype(np.float32)
    weight_decays = np.where(is_linear, _LINEAR_DECAY, _FACTOR_DECAY).astype(np.float32)
    rng = np.random.default_rng(0)
    for rows, labels in examples:
        for batch_indices in np.array_split(
            rng.permutation(len(labels)), len(labels) // _BATCH_ROWS + 1
        ):
            grad = (
                gradient(weights, rows.take(batch_indices), labels[batch_indices])
                + weight_decays * weights
            )
            sum_squared_grads += grad * grad
            weights -= learning_rates * grad / np.sqrt(sum_squared_grads)
    return weights


def gradient(weights: np.ndarray, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Compute the gradient of the mean logistic loss."""
    probabilities, terms, totals = _forward(weights, rows)
    sizes = np.diff(rows.bounds)
    errors = ((probabilities - labels) / len(labels)).astype(weights.dtype)
    entry_grads = np.repeat(totals, sizes, axis=1) - terms
    entry_grads[0] = 1
    entry_grads *= np.repeat(errors, sizes) * rows.values
    grad = np.zeros_like(weights)
    for grad_row, entry_grad_row in zip(grad, entry_grads):
        np.add.at(grad_row, rows.features, entry_grad_row)
    grad[0, -1] = errors.sum()
    return grad


def _forward(
    weights: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass, computing pairwise interactions in linear time as (square of sum - sum of squares) / 2."""
    terms = weights.take(rows.features, axis=1) * rows.values
    totals = rows.sums(terms)
    interactions = (
        (totals[1:] ** 2).sum(axis=0)
        - rows.sums((terms[1:] ** 2).sum(axis=0, keepdims=True))[0]
    ) / 2
    logits = (weights[0, -1] + totals[0] + interactions).astype(np.float64)
    return np.exp(-np.logaddexp(0, -logits)), terms, totals
