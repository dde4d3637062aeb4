"""Vectorized word splitting and hashing for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from webcorpus.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    mix64,
    parent_indices,
    concat_ranges,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table of the bytes that match a regular expression, for use with `in_class`."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


def in_class(content: np.ndarray, table: bytes) -> np.ndarray:
    """Return a Boolean mask of the bytes that belong to a `byte_class`."""
    return np.frombuffer(content.tobytes().translate(table), bool)


# Word characters. NOT_SPACE excludes ASCII whitespace; ALPHANUMERIC also excludes ASCII controls and punctuation.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The concatenated bytes of all words, with the byte offsets of each word and the word offsets of each text."""

    content: np.ndarray
    word_bounds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes, lower: bool = True) -> "Words":
        """Split texts into maximal runs of `alphabet` bytes, optionally lowercasing A-Z. Null texts yield no words."""
        content, text_offsets = to_byte_buffer(texts)
        is_word_byte = in_class(content, alphabet)
        continues_word = np.zeros(len(content) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
        word_bytes = content[is_word_byte]
        if lower:
            word_bytes = np.frombuffer(word_bytes.tobytes().lower(), np.uint8)
        return cls(
            word_bytes,
            sizes_to_offsets(ends - starts + 1),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return np.diff(self.word_bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow array."""
        return to_binary_array(self.content, self.word_bounds)

    def beginnings(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._numbers(self.word_bounds[:-1], self.lengths)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word."""
        lengths = self.lengths
        hashes = mix64(self.beginnings() + lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, block_counts)
        offsets = 8 * concat_ranges(np.ones_like(block_counts), block_counts)
        tail_blocks = self._numbers(
            self.word_bounds[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, mix64(tail_blocks ^ mix64(offsets)))
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of all `width`-word shingles and per-text offsets. A shorter or empty text yields one shingle."""
        starts = self.bounds + width * np.arange(len(self.bounds))
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], self.counts)] = self.hashes()
        window_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[shift : shift + len(window_hashes)]
        shingle_counts = np.maximum(self.counts - width + 1, 1)
        return mix64(
            window_hashes[concat_ranges(starts[:-1], shingle_counts)]
        ), sizes_to_offsets(shingle_counts)

    def _numbers(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        strided_view = np.ndarray(len(self.content), "<u8", padded, strides=(1,))
        return strided_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
