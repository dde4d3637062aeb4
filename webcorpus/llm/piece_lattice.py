"""Sample segmentations from the lattice of a subword vocabulary (Kudo, 2018).

Texts are split into fragments wherever no piece spans two adjacent bytes. The forward pass runs once per distinct
fragment in a batch, and the backward pass samples a path for each occurrence. Both advance all fragments in lockstep,
so unbroken runs over 4 KB, which are not real words, get a forced piece boundary every 4 KB.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from webcorpus.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    mix64,
    numbered,
    parent_indices,
    concat_ranges,
    bits_to_uniform,
)

# This byte never occurs in valid UTF-8, so it can separate fragments.
_SEPARATOR_BYTE = 0xFF
_MAX_FRAGMENT_LENGTH = 4096
_LOG_ZERO = -1e30


@dataclass(frozen=True)
class Lattice:
    """A trie of reversed pieces: the `edges` (state * 256 + byte) into states 2, 3, ..., and each state's piece ID.

    State 1 is the root and state 0 is the dead state. Piece ID -1 means no piece and uses the last `log_weights` entry.
    """

    edges: np.ndarray
    pieces: np.ndarray
    byte_pieces: np.ndarray
    log_weights: np.ndarray
    joined_pairs: np.ndarray

    @classmethod
    def of(
        cls,
        bytes_by_id: dict[int, bytes],
        byte_pieces: Sequence[int],
        log_weights: np.ndarray,
    ) -> "Lattice":
        """Build a lattice from normal pieces keyed by ID and the 256 byte-fallback pieces for unknown characters."""
        states = {}
        pieces = [-1, -1]
        joined_pairs = np.zeros((256, 256), bool)
        for piece_id, piece_bytes in bytes_by_id.items():
            state = 1
            for byte in reversed(piece_bytes):
                state = states.setdefault(state * 256 + byte, len(states) + 2)
            pieces += [-1] * (len(states) + 2 - len(pieces))
            pieces[state] = piece_id
        pairs = {
            pair
            for piece_bytes in bytes_by_id.values()
            for pair in zip(piece_bytes, piece_bytes[1:])
        }
        joined_pairs[tuple(np.array([*pairs], int).reshape(-1, 2).T)] = True
        joined_pairs[:, 0x80:0xC0] = True
        pieces = np.array(pieces, np.int32)
        byte_pieces = np.array(byte_pieces, np.int32)
        return cls(
            np.array([*states]),
            pieces,
            byte_pieces,
            np.append(log_weights, _LOG_ZERO),
            joined_pairs.ravel(),
        )

    def sample(
        self, content: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one segmentation per text, with probability proportional to the product of its piece weights.

        Returns the piece IDs and their offsets. Each random draw depends only on the text's seed and the position
        within that text.
        """
        split_points = self._cuts(content, offsets)
        fragment_ids, fragments = numbered(to_binary_array(content, split_points))
        pieces, cdf, last_nodes = self._filter_forward(fragments)

        sampled_ids = np.full(len(content), -1, np.int32)
        seeds = (seeds - offsets[:-1])[
            parent_indices(np.searchsorted(split_points, offsets))
        ]
        nodes = last_nodes[fragment_ids]
        positions = split_points[1:] - 1
        starts = split_points[:-1]
        while len(nodes):
            draws = bits_to_uniform(mix64(seeds + positions))
            lengths = np.ones(len(nodes), np.int64)
            to_extend = np.flatnonzero(draws > cdf[0, nodes])
            for row in cdf[1:]:
                if not len(to_extend):
                    break
                lengths[to_extend] += 1
                to_extend = to_extend[draws[to_extend] > row[nodes[to_extend]]]
            sampled_ids[positions] = pieces[lengths - 1, nodes]
            nodes = nodes - lengths
            positions = positions - lengths
            active = np.flatnonzero(positions >= starts)
            nodes = nodes[active]
            positions = positions[active]
            starts = starts[active]
            seeds = seeds[active]
        ends = np.flatnonzero(sampled_ids >= 0)
        return sampled_ids[ends], np.searchsorted(ends, offsets)

    def _cuts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = ~self.joined_pairs[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[offsets] = True
        split_points = np.flatnonzero(is_boundary)
        oversized = np.flatnonzero(np.diff(split_points) > _MAX_FRAGMENT_LENGTH)
        if not len(oversized):
            return split_points
        extra_splits = (
            split_points[oversized + 1] - split_points[oversized] - 1
        ) // _MAX_FRAGMENT_LENGTH
        positions = np.repeat(
            split_points[oversized], extra_splits
        ) + _MAX_FRAGMENT_LENGTH * concat_ranges(
            np.ones_like(extra_splits), extra_splits
        )
        for _ in range(3):
            positions -= content[positions] & 0xC0 == 0x80
        is_boundary[positions] = True
        return np.flatnonzero(is_boundary)

    def _filter_forward(
        self, fragments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, with one lattice node per fragment byte.

        For each length and node, returns the piece ending there and the probability that a path to the node ends with
        a piece of at most that length. Also returns each fragment's last node.
        """
        content, offsets = to_byte_buffer(fragments)
        separator_positions = offsets[:-1] + np.arange(len(fragments))
        sizes = np.diff(offsets)
        pieces = self._pieces_ending(
            np.insert(content, offsets[:-1], _SEPARATOR_BYTE), separator_positions
        )
        log_totals = np.zeros(pieces.shape[1])
        cdf = np.ones(pieces.shape, np.float32)
        nodes = separator_positions
        last_nodes = separator_positions + sizes
        lengths = np.arange(1, len(pieces) + 1)[:, None]
        for depth in range(1, sizes.max(initial=0) + 1):
            active = nodes < last_nodes
            nodes = nodes[active] + 1
            last_nodes = last_nodes[active]
            path_scores = (
                self.log_weights[pieces[:depth].take(nodes, axis=1)]
                + log_totals[nodes - lengths[:depth]]
            )
            max_scores = path_scores.max(axis=0)
            cumulative_weights = np.exp(
                path_scores - max_scores, dtype=np.float32
            ).cumsum(axis=0)
            log_totals[nodes] = max_scores + np.log(cumulative_weights[-1])
            cdf[:depth, nodes] = cumulative_weights / cumulative_weights[-1]
        return pieces, cdf, separator_positions + sizes

    def _pieces_ending(
        self, content: np.ndarray, separator_positions: np.ndarray
    ) -> np.ndarray:
        rows = []
        nodes = np.arange(len(content))
        states = np.ones(len(content), np.int64)
        while len(nodes) or len(rows) < 4:
            states = self._transitions[states * 256 + content[nodes - len(rows)]]
            active = np.flatnonzero(states)
            nodes = nodes[active]
            states = states[active].astype(np.int64)
            rows.append(np.full(len(content), -1, np.int32))
            rows[-1][nodes] = self.pieces[states]
        pieces = np.array(rows)
        is_char_start = content & 0xC0 != 0x80
        is_char_start[separator_positions + 1] = True
        char_starts = np.flatnonzero(is_char_start)
        widths = np.diff(char_starts, append=len(content))
        is_unknown = np.repeat(
            (widths > 4)
            | (pieces[np.minimum(widths, 4) - 1, char_starts + widths - 1] < 0),
            widths,
        )
        pieces[0, is_unknown] = self.byte_pieces[content[is_unknown]]
        return pieces

    @cached_property
    def _transitions(self) -> np.ndarray:
        table = np.zeros(len(self.pieces) * 256, np.min_scalar_type(len(self.pieces)))
        table[self.edges] = np.arange(2, len(self.pieces))
        return table
