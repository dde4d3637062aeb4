"""BagMinHash (Ertl, 2018): signatures whose components collide with probability equal to weighted Jaccard similarity.

Each text is a bag of shingles weighted by frequency. Weights are discretised into unit levels, which is exact for
counts. Each level of each shingle has a rate-1 Poisson process whose points are assigned to random components. A
component's value is its earliest point across the bag's active levels. Two bags collide in a component if that point
comes from a level active in both, which happens with probability sum(min weights) / sum(max weights).

The processes form a hierarchy. One process represents a range of levels and is split in two only while its next point
can still affect the signature, so a signature costs about `shingles + size * log(size)` steps regardless of weights.
The top-level ranges are (0, 1], (1, 2], (2, 4], ..., so a shingle that occurs once needs no split.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from webcorpus.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    changes,
    mix64,
    parent_indices,
    concat_ranges,
    bits_to_uniform,
)
from webcorpus.llm.words import NOT_SPACE, Words

# Times are integer ticks so that sums of waiting times do not depend on summation order.
_TICKS = 1 << 44
_MAX_TIME = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Bags:
    """Distinct shingles and their counts for each text in a batch. Sorted `keys` identify (text, shingle) pairs."""

    keys: np.ndarray
    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build bags of `shingle_size`-word shingles, splitting on whitespace and lowercasing A-Z."""
        shingles, offsets = Words.of(texts, NOT_SPACE).shingles(shingle_size)
        bag_indices = parent_indices(offsets)
        keys = shingles + bag_indices.view(np.uint64) * GOLDEN_GAMMA
        order = np.argsort(keys)
        run_starts = np.flatnonzero(changes(keys[order]))
        first = order[run_starts]
        return cls(
            keys[first],
            bag_indices[first],
            shingles[first],
            np.diff(run_starts, append=len(keys)),
            np.diff(offsets),
        )

    def similarities(self, other: "Bags") -> np.ndarray:
        """Return the exact weighted Jaccard similarity between each bag and the bag at the same index in `other`."""
        match_indices = np.minimum(
            np.searchsorted(other.keys, self.keys), len(other.keys) - 1
        )
        min_weights = np.minimum(self.weights, other.weights[match_indices]) * (
            other.keys[match_indices] == self.keys
        )
        intersection = np.bincount(self.owners, min_weights, len(self.sizes))
        return intersection / (self.sizes + other.sizes - intersection)

    def signatures(self, size: int) -> np.ndarray:
        """Compute a signature of `size` components for each bag.

        Points are sampled up to a time horizon by which nearly all bags have a point in every component, so later
        points cannot change their signatures. Incomplete bags are retried with twice the horizon.
        """
        min_times = np.full((len(self.sizes), size), _MAX_TIME)
        horizons = (_TICKS * size * (np.log(size) + 3) / self.sizes).astype(
            np.int64
        ) + 1
        pending = np.arange(len(self.keys))
        while len(pending):
            bag_indices = self.owners[pending]
            shingle_indices, seeds, times = _sample_first_points(
                self.shingles[pending], self.weights[pending], horizons[bag_indices]
            )
            _update_earliest_points(
                min_times, bag_indices[shingle_indices], seeds, times, horizons
            )
            pending = pending[(min_times.max(axis=1) > horizons)[bag_indices]]
            horizons *= 2
        return min_times


def _sample_waiting_times(bits: np.ndarray, rates: np.ndarray | int = 1) -> np.ndarray:
    return (np.log(bits_to_uniform(bits)) * (-_TICKS / rates)).astype(np.int64)


def _sample_first_points(
    shingles: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Descend the hierarchy and return the shingle index, seed and time of active levels with a point by the horizon."""

    def derive_seeds(
        indices: np.ndarray, low: np.ndarray, width: np.ndarray
    ) -> np.ndarray:
        return mix64(
            shingles[indices] + (2 * low + width).view(np.uint64) * GOLDEN_GAMMA
        )

    range_counts = np.frexp(weights - 1)[1].astype(np.int64) + 1
    indices, high = np.repeat(
        np.arange(len(weights)), range_counts
    ), 1 << concat_ranges(np.zeros_like(range_counts), range_counts)
    low, width = high // 2, high - high // 2
    times = _sample_waiting_times(derive_seeds(indices, low, width), width)
    levels = []
    while len(indices):
        is_candidate = (low < weights[indices]) & (times <= horizons[indices])
        seeds = derive_seeds(indices, low, width)
        leaves = np.flatnonzero(is_candidate & (width == 1))
        levels.append((indices[leaves], seeds[leaves], times[leaves]))
        to_split = np.flatnonzero(is_candidate & (width > 1))
        indices, low, half, times = (
            indices[to_split],
            low[to_split],
            width[to_split] // 2,
            times[to_split],
        )
        # Assign the point to either half with equal probability. Sample the sibling's first point from that time on.
        in_upper = (mix64(seeds[to_split]) & np.uint64(1)).view(np.int64)
        chosen_low = low + half * in_upper
        sibling_low = low + half * (1 - in_upper)
        times = np.r_[
            times,
            times
            + _sample_waiting_times(derive_seeds(indices, sibling_low, half), half),
        ]
        indices, low, width = (
            np.r_[indices, indices],
            np.r_[chosen_low, sibling_low],
            np.r_[half, half],
        )
    return [np.concatenate(column) for column in zip(*levels)]


def _update_earliest_points(
    min_times: np.ndarray,
    bag_indices: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
    horizons: np.ndarray,
) -> None:
    """Advance each level's process from its first point past the horizon, updating each component's minimum in place."""
    size = min_times.shape[1]
    while len(bag_indices):
        counts = (horizons[bag_indices] - times) // _TICKS + 1
        offsets = sizes_to_offsets(counts)
        bits = mix64(concat_ranges(seeds.view(np.int64), counts))
        elapsed = sizes_to_offsets(_sample_waiting_times(bits))
        components = ((bits & np.uint64(0xFFFFFF)) * np.uint64(size) >> 24).view(
            np.int64
        )
        points = elapsed[:-1] + np.repeat(times - elapsed[offsets[:-1]], counts)
        np.minimum.at(
            min_times.ravel(),
            np.repeat(bag_indices * size, counts) + components,
            points,
        )
        times = times + np.diff(elapsed[offsets])
        seeds = seeds + counts.view(np.uint64)
        pending = np.flatnonzero(times <= horizons[bag_indices])
        bag_indices = bag_indices[pending]
        seeds = seeds[pending]
        times = times[pending]
