"""Numerical routines for a hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001).

A token's probability is P(class) * P(token | class). Classes are hierarchical with at most 16 members each, so a token
costs about three small softmaxes instead of one over the vocabulary. The logits of a softmax are the members' unigram
log probabilities plus, for each n-gram or skip-gram context feature, one weight table row selected by hashing the
feature and the class. With all weights zero, the model reduces to the unigram model.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np

from webcorpus.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
)

_CLASS_BITS = 4
CLASSES_PER_SOFTMAX = 1 << _CLASS_BITS

_CACHE_LINE_DTYPE = np.dtype((np.void, 4 * CLASSES_PER_SOFTMAX))
_BATCH_TOKENS = 2048
# A row's learning rate is 1 / (_BASE_INVERSE_LR + _INVERSE_LR_PER_UPDATE * visits), as for a running mean with a prior.
_BASE_INVERSE_LR = 16.0
_INVERSE_LR_PER_UPDATE = 0.125
# Clip logits so that exp(logit) stays finite and positive, even with extreme weights.
_MAX_LOGIT = 30.0
_MASKED_LOGIT = -1e4


@dataclass(frozen=True)
class WordClasses:
    """Each token's path through the class hierarchy, and each member's log probability within its class.

    Path steps are stored in `choices` as class * CLASSES_PER_SOFTMAX + member.
    """

    choices: np.ndarray
    bounds: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(cls, frequencies: np.ndarray) -> "WordClasses":
        """Build the hierarchy, placing frequent tokens near the root and grouping adjacent tokens of equal depth."""
        ideal_depths = np.log(frequencies.sum() / frequencies) / np.log(
            CLASSES_PER_SOFTMAX
        )
        candidate_depths = (
            np.maximum(np.ceil(ideal_depths - slack), 1)
            for slack in np.linspace(1, -1, 201)
        )
        depths = next(
            depths
            for depths in candidate_depths
            if np.sum(CLASSES_PER_SOFTMAX**-depths) <= 1
        ).astype(np.int64)
        offsets = sizes_to_offsets(depths)
        targets = np.empty(offsets[-1], np.int32)
        probs = []
        num_classes = 0
        # Each token starts as its own representative, and is then represented by the first token of its class.
        representatives = np.arange(len(frequencies))
        for depth in range(depths.max(), 0, -1):
            tokens = np.flatnonzero(depths >= depth)
            members, member_indices = np.unique(
                representatives[tokens], return_inverse=True
            )
            targets[offsets[tokens] + depth - 1] = (
                num_classes * CLASSES_PER_SOFTMAX + member_indices
            )
            representatives[tokens] = members[
                member_indices - member_indices % CLASSES_PER_SOFTMAX
            ]
            mass = np.bincount(
                member_indices,
                frequencies[tokens],
                len(members) + -len(members) % CLASSES_PER_SOFTMAX,
            ).reshape(-1, CLASSES_PER_SOFTMAX)
            probs.append(mass / mass.sum(axis=1, keepdims=True))
            num_classes += len(mass)
        probs = np.vstack(probs)
        log_probs = np.log(
            probs, out=np.full(probs.shape, _MASKED_LOGIT), where=probs > 0
        )
        return cls(targets, offsets.astype(np.int32), log_probs.astype(np.float32))


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model. Features are tuples of distances: (1, 2) is a trigram; (2,) skips the previous token.

    Weights are sent to tasks in half precision and converted to single precision for computation.
    """

    classes: WordClasses
    features: Sequence[Sequence[int]]
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, features: Sequence[Sequence[int]], table_bits: int
    ) -> "MaxEnt":
        """Create a model with zero weights, equivalent to the unigram model for the given token frequencies."""
        num_rows = 1 << table_bits
        return cls(
            WordClasses.of(frequencies),
            features,
            np.zeros((num_rows, CLASSES_PER_SOFTMAX), np.half),
            np.zeros(num_rows, np.float32),
        )

    def lifts(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's log10 likelihood ratio against the unigram model."""
        log_ratios = np.zeros(len(tokens))
        for batch_slice, depths, targets, _, logits in self._working_copy._batches(
            tokens, offsets
        ):
            step_log_ratios = logits.take(
                _flat_target_indices(targets)
            ) - self.classes.log_shares.take(targets)
            step_log_ratios -= np.log(_exp_and_sum_rows(logits))
            log_ratios[batch_slice] = np.add.reduceat(
                step_log_ratios, sizes_to_offsets(depths)[:-1]
            )
        return np.bincount(
            parent_indices(offsets), log_ratios, len(offsets) - 1
        ) / np.log(10)

    def update_from(
        self, batches: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Run gradient ascent on a copy of the weights. Return an update to sum across tasks and pass to `updated`."""
        local_model = self._copy()
        for tokens, offsets in batches:
            local_model._ascend(tokens, offsets)
        update = np.empty((len(self.visits), CLASSES_PER_SOFTMAX + 1), np.float32)
        update[:, :-1] = (local_model.weights - self.weights) * _inverse_learning_rate(
            local_model.visits
        )[:, None]
        update[:, -1] = local_model.visits - self.visits
        return update

    def updated(self, update: np.ndarray) -> "MaxEnt":
        """Return the model with summed updates applied. They add up for rare rows and average out for frequent ones."""
        visits = self.visits + update[:, -1]
        weights = (
            self.weights + update[:, :-1] / _inverse_learning_rate(visits)[:, None]
        )
        return MaxEnt(self.classes, self.features, weights.astype(np.half), visits)

    def _copy(self) -> "MaxEnt":
        """Return a working copy with NumPy's built-in dtypes; `np.add.at` is many times slower on unpickled dtypes."""
        return MaxEnt(
            self.classes,
            self.features,
            _align_to_cache_lines(self.weights),
            self.visits.astype(np.float64),
        )

    @cached_property
    def _working_copy(self) -> "MaxEnt":
        return self._copy()

    def _ascend(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        scratch = np.empty(len(self.visits), np.uint16)
        for _, _, targets, rows, logits in self._batches(tokens, offsets):
            gradients = _scale_rows(logits, -1 / _exp_and_sum_rows(logits))
            gradients.ravel()[_flat_target_indices(targets)] += 1
            np.add.at(self.visits, rows.ravel(), 1.0)
            for feature_rows, learning_rates in zip(
                rows, 1 / _inverse_learning_rate(self.visits.take(rows))
            ):
                _scatter_add_rows(
                    self.weights,
                    feature_rows,
                    _scale_rows(gradients, learning_rates),
                    scratch,
                )

    def _batches(self, tokens: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield each mini-batch's slice, token depths, softmax targets, weight row indices and logits.

        Mini-batches are interleaved so that one repetitive text does not fill an entire training step.
        """
        num_batches = len(tokens) // _BATCH_TOKENS + 1
        paths = self.classes.bounds.take(tokens), np.diff(self.classes.bounds).take(
            tokens
        )
        batched = [
            _split_round_robin(values, num_batches)
            for values in chain(paths, self._hashes(tokens, offsets))
        ]
        for batch_index, (starts, depths, *hashes) in enumerate(zip(*batched)):
            targets = self.classes.choices.take(concat_ranges(starts, depths)).astype(
                np.int64
            )
            classes = targets >> _CLASS_BITS
            rows = np.repeat(hashes, depths, axis=1) + classes
            rows &= len(self.weights) - 1
            logits = self.classes.log_shares.take(classes, axis=0)
            for feature_rows in rows:
                logits += self.weights.take(feature_rows, axis=0)
            yield slice(
                batch_index, None, num_batches
            ), depths, targets, rows, logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)

    def _hashes(self, tokens: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the tokens' context hashes for each feature. Positions before a text's start use a padding token."""
        positions = concat_ranges(
            np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
        )
        token_ids = tokens + 1
        for feature_index, distances in enumerate(self.features):
            context = np.full(len(tokens), feature_index + 1, np.uint64)
            for distance in distances:
                context *= GOLDEN_GAMMA
                context += (
                    np.roll(token_ids, distance) * (positions >= distance)
                ).view(np.uint64)
            yield mix64(context)


def _split_round_robin(values: np.ndarray, num_splits: int) -> list[np.ndarray]:
    """Return `values[i::num_splits]` for each split `i`, as contiguous int32 arrays."""
    padded = np.zeros(_BATCH_TOKENS * num_splits, np.int32)
    padded[: len(values)] = values
    splits = np.ascontiguousarray(padded.reshape(-1, num_splits).T)
    return [
        split[: len(range(i, len(values), num_splits))]
        for i, split in enumerate(splits)
    ]


def _align_to_cache_lines(table: np.ndarray) -> np.ndarray:
    """Return a copy aligned so that each row occupies exactly one CPU cache line."""
    buffer = np.empty(table.size + CLASSES_PER_SOFTMAX, np.float32)
    aligned = buffer[
        -buffer.ctypes.data % _CACHE_LINE_DTYPE.itemsize // buffer.itemsize :
    ][: table.size].reshape(table.shape)
    aligned[:] = table
    return aligned


def _scale_rows(matrix: np.ndarray, factors: np.ndarray) -> np.ndarray:
    scaled = np.repeat(factors, CLASSES_PER_SOFTMAX).reshape(matrix.shape)
    scaled *= matrix
    return scaled


def _scatter_add_rows(
    table: np.ndarray, rows: np.ndarray, updates: np.ndarray, scratch: np.ndarray
) -> None:
    """A faster `np.add.at(table, rows, updates)`. One update per row is applied as a whole-row write, and only the
    remaining updates for duplicate indices go through `np.add.at`.
    """
    positions = np.arange(len(rows), dtype=scratch.dtype)
    scratch.put(rows, positions)
    duplicates = np.flatnonzero(scratch.take(rows) != positions)
    duplicate_updates = updates.take(duplicates, axis=0).view(np.complex64)
    updates += table.take(rows, axis=0)
    table.view(_CACHE_LINE_DTYPE).put(rows, updates.view(_CACHE_LINE_DTYPE))
    flat_indices = (
        np.arange(duplicate_updates.shape[1])[:, None]
        + rows[duplicates] * duplicate_updates.shape[1]
    )
    np.add.at(
        table.view(np.complex64).ravel(),
        flat_indices.ravel(),
        duplicate_updates.T.ravel(),
    )


def _inverse_learning_rate(update_counts: np.ndarray) -> np.ndarray:
    return _BASE_INVERSE_LR + _INVERSE_LR_PER_UPDATE * update_counts.astype(np.float32)


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    """Return the index of each softmax target in the flattened logits."""
    return np.arange(0, len(targets) * CLASSES_PER_SOFTMAX, CLASSES_PER_SOFTMAX) + (
        targets & (CLASSES_PER_SOFTMAX - 1)
    )


def _exp_and_sum_rows(logits: np.ndarray) -> np.ndarray:
    """Exponentiate the logits in place and return each row's sum."""
    return np.exp(logits, out=logits) @ np.ones(CLASSES_PER_SOFTMAX, np.float32)
