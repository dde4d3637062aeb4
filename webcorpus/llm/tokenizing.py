"""Text tokenization using a tokenizer file from the `tokenizers` library."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from webcorpus.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    to_byte_buffer,
    flatten_lists,
    numbered,
    lookup_indices,
)
from webcorpus.llm.words import NOT_SPACE, byte_class, in_class

_LETTER = byte_class(rb"[A-Za-z]")
_ASCII_NON_LETTER = byte_class(rb"[^A-Za-z\x80-\xFF]")
# Leading UTF-8 bytes of characters that cannot be whitespace.
_KNOWN_NON_WHITESPACE = byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_CACHE_BYTES = 48 << 20
_FRAGMENTS_PER_CALL = 4096


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file on the driver. `directory` defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class TextEncoder:
    """A caching encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level tokenizer never merges across certain boundaries, such as the space before a word. For these
    tokenizers, texts are split at those boundaries and each distinct fragment is encoded once per task, which avoids
    most of the tokenization work. Any other tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_file: str | Path):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex")
            and not pre_tokenizer["add_prefix_space"]
        )
        self.may_cut = is_plain_byte_level and not config["normalizer"]
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self.forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text. Nulls are treated as empty texts."""
        content, text_offsets = to_byte_buffer(texts)
        split_points = np.flatnonzero(self._cuts(texts, content, text_offsets))
        fragment_indices, fragments = numbered(to_binary_array(content, split_points))
        cache_indices = self._remember(fragments)
        ids, id_offsets = flatten_lists(self._ids.take(cache_indices[fragment_indices]))
        return ids, id_offsets[np.searchsorted(split_points, text_offsets)]

    def forget(self) -> None:
        """Clear the fragment cache and release its memory, which an idle worker would otherwise hold."""
        self._fragments, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )
        pa.default_memory_pool().release_unused()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates only one core to the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _cuts(
        self, texts: pa.Array, content: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Mark splits before the last whitespace preceding a word and after ASCII letters. Skip texts with added tokens."""
        split_mask = np.zeros(len(content) + 1, bool)
        if self.may_cut:
            split_mask[:-2] = ~in_class(content[:-1], NOT_SPACE) & in_class(
                content[1:], _KNOWN_NON_WHITESPACE
            )
            split_mask[1:-1] |= in_class(content[:-1], _LETTER) & in_class(
                content[1:], _ASCII_NON_LETTER
            )
            raw_bytes = content.tobytes()
            for token in (
                token for token in self.added_tokens if token.encode() in raw_bytes
            ):
                for text_index in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    split_mask[
                        text_offsets[text_index] : text_offsets[text_index + 1]
                    ] = False
        split_mask[text_offsets] = True
        return split_mask

    def _remember(self, fragments: pa.Array) -> np.ndarray:
        """Given distinct fragments, encode and cache the uncached ones, and return each fragment's cache index."""
        if self._fragments.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self.forget()
        input_indices = lookup_indices(self._fragments, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(
            len(uncached)
        )
        encoded = (
            self._call(uncached[i : i + _FRAGMENTS_PER_CALL])
            for i in range(0, len(uncached), _FRAGMENTS_PER_CALL)
        )
        self._fragments, self._ids = pa.concat_arrays(
            [self._fragments, uncached]
        ), pa.concat_arrays([self._ids, *encoded])
        return cache_indices

    def _call(self, fragments: pa.Array) -> pa.Array:
        strings = [
            fragment.decode(errors="replace")
            for fragment in fragments.to_numpy(zero_copy_only=False)
        ]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            sizes_to_offsets(np.fromiter(map(len, ids), int)),
        )
