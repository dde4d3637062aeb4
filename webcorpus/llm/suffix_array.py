"""A word-level suffix array over one shard, with vectorised search for batches of queries."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from webcorpus.llm.arrays import GOLDEN_GAMMA, changes, mix64, parent_indices

# Matches are compared word by word up to this length. Rolling hashes are only used to extend longer matches.
EXACT_WORDS = 64

_INVERSE_GOLDEN = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one array of word ids. Each ends with a unique negative sentinel that stops any match."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, word_ids: np.ndarray, bounds: np.ndarray, first_mark: int = -1
    ) -> "Texts":
        """Build from word ids, ending each text with a sentinel. Sentinels count down from `first_mark`."""
        sentinels = first_mark - np.arange(len(bounds) - 1)
        return cls(
            np.insert(word_ids, bounds[1:], sentinels), bounds + np.arange(len(bounds))
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each position."""
        return parent_indices(self.bounds)

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        """Return the word offset of each position within its text."""
        return positions - self.bounds[self.owners[positions]]

    def remaining(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of words from each position to the end of its text."""
        return self.bounds[self.owners[positions] + 1] - 1 - positions

    def digests(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the polynomial hash of each word range in constant time."""
        prefix_sums, inverse_powers = self._rolling_hashes
        return (
            prefix_sums[positions + lengths] - prefix_sums[positions]
        ) * inverse_powers[positions]

    @cached_property
    def _rolling_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        terms = mix64(self.symbols) * np.cumprod(
            np.full(len(self.symbols), GOLDEN_GAMMA)
        )
        return np.cumsum(terms) - terms, np.cumprod(
            np.full(len(self.symbols), _INVERSE_GOLDEN)
        )


@dataclass(frozen=True)
class SuffixArray:
    """The start positions of all suffixes of `texts`, in lexicographic order of their word ids."""

    texts: Texts
    order: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "SuffixArray":
        """Build by prefix doubling. Each pass doubles the prefix length and sorts only the suffixes still tied."""
        size = len(texts.symbols)
        symbols = texts.symbols - texts.symbols.min(initial=0)
        keys = symbols * (symbols.max(initial=0) + 1) + np.roll(symbols, -1)
        prefix_length = 2
        order = np.arange(size)
        ranks = np.empty(size, np.int64)
        indices = np.arange(size)
        while len(indices):
            key_order = np.argsort(keys)
            order[indices] = positions = order[indices[key_order]]
            is_group_start = changes(keys[key_order])
            ranks[positions] = np.maximum.accumulate(indices * is_group_start)
            tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
            indices = indices[tied]
            positions = positions[tied]
            keys = ranks[positions] * size + ranks[positions + prefix_length]
            prefix_length = 2 * prefix_length
        return cls(texts, order)

    def longest(self, query: Texts, starts: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest prefix match for each suffix of `query` at `starts`."""
        lengths = query.remaining(starts)
        indices = self._bisect(query, starts, lengths, after_matches=False)
        left, right = (
            self.order.take(indices + shift, mode="clip") for shift in (-1, 0)
        )
        return np.maximum(
            self._shared(left, query, starts, lengths),
            self._shared(right, query, starts, lengths),
        )

    def occurrences(
        self, query: Texts, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching index in `order` and the occurrence count for each word range in `query`."""
        lower_bound = self._bisect(query, starts, lengths, after_matches=False)
        return (
            lower_bound,
            self._bisect(query, starts, lengths, after_matches=True) - lower_bound,
        )

    def _bisect(
        self, query: Texts, starts: np.ndarray, lengths: np.ndarray, after_matches: bool
    ) -> np.ndarray:
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            positions = self.order[middle]
            start = starts[active]
            length = lengths[active]
            lcp = self._shared(positions, query, start, length)
            is_smaller = (
                self.texts.symbols[positions + lcp] < query.symbols[start + lcp]
            )
            go_right = np.where(lcp == length, after_matches, is_smaller)
            low[active[go_right]] = middle[go_right] + 1
            high[active[~go_right]] = middle[~go_right]
        return low

    def _shared(
        self,
        positions: np.ndarray,
        query: Texts,
        starts: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of indexed and query suffixes, up to `limits`."""
        lcp = np.zeros(len(positions), np.int64)
        active = np.flatnonzero(limits)
        for offset in range(EXACT_WORDS):
            active = active[
                self.texts.symbols[positions[active] + offset]
                == query.symbols[starts[active] + offset]
            ]
            lcp[active] = offset + 1
            active = active[limits[active] > offset + 1]
            if not len(active):
                return lcp
        positions = positions[active]
        starts = starts[active]
        max_lengths = np.minimum(limits[active], self.texts.remaining(positions))
        for bit in reversed(range(int(max_lengths.max()).bit_length())):
            candidate_lengths = np.minimum(lcp[active] + (1 << bit), max_lengths)
            hashes_match = self.texts.digests(
                positions, candidate_lengths
            ) == query.digests(starts, candidate_lengths)
            lcp[active[hashes_match]] = candidate_lengths[hashes_match]
        return lcp
