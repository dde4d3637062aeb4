"""Text statistics used by the quality rules. Words are split on ASCII whitespace, and lines on line feeds."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from webcorpus.llm.arrays import (
    to_binary_array,
    to_struct_array,
    to_byte_buffer,
    count_true_per_list,
    numbered,
    parent_indices,
    concat_ranges,
)
from webcorpus.llm.batches import sliced_udf
from webcorpus.llm.words import NOT_SPACE, Words, byte_class, in_class

_REPEAT_NGRAM_SIZE = 5
_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_CONTINUATION_BYTES = byte_class(rb"[\x80-\xBF]")

# RE2 patterns for words that contain a letter, are alphabetic with ordinary punctuation, are all caps, or end a sentence.
_WORD_PATTERNS = {
    "n_lettered_words": r"\pL",
    "n_plain_words": r"^[\p{Ps}\p{Pi}\"'¿¡]?[\pL\pM]+([-'’][\pL\pM]+)*[\p{Pe}\p{Pf}\"']?[.,;:!?]?[\p{Pe}\p{Pf}\"']?$",
    "n_shouted_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_sentences": r"[.!?。！？][\p{Pe}\p{Pf}\"']?$",
}

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_top_word",
    "n_doubled_words",
    *_WORD_PATTERNS,
)


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of the `STATISTICS` for the full text. All values are 0 for null text.

    `word_chars` counts code points in words. Blank lines are ignored, and `n_dup_lines` counts duplicates of an earlier
    line. `n_repeat_words` counts words in a 5-gram that occurs more than once. `n_top_word` is the count of the most
    frequent word, and `n_doubled_words` counts words equal to the previous word.
    """
    return sliced_udf(
        _compute_batch_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )(text)


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts, NOT_SPACE, lower=False)
    word_ids, vocabulary = numbered(words.strings())
    text_indices = words.owners
    byte_offsets = words.word_bounds[words.bounds]
    keys = text_indices << 32 | word_ids
    distinct_keys, counts = np.unique(keys, return_counts=True)
    key_text_indices = distinct_keys >> 32
    key_word_ids = distinct_keys & 0xFFFFFFFF
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, key_text_indices, counts)

    def count_matching_words(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(
            vocabulary.view(pa.large_string()), pattern
        ).to_numpy(zero_copy_only=False)
        return np.bincount(
            key_text_indices, counts * matches[key_word_ids], len(texts)
        ).astype(np.int64)

    line_counts, distinct_line_counts = _count_lines(texts)
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(byte_offsets)
        - count_true_per_list(
            in_class(words.content, _CONTINUATION_BYTES), byte_offsets
        ),
        n_symbols=count_true_per_list(in_class(words.content, _SYMBOLS), byte_offsets),
        n_dup_lines=line_counts - distinct_line_counts,
        n_repeat_words=count_true_per_list(
            _in_repeated_ngram(word_ids, text_indices, words.bounds), words.bounds
        ),
        n_lines=line_counts,
        n_distinct_words=np.bincount(key_text_indices, minlength=len(texts)),
        n_top_word=top_word_counts,
        n_doubled_words=np.bincount(
            text_indices[1:][keys[1:] == keys[:-1]], minlength=len(texts)
        ),
        **{
            name: count_matching_words(pattern)
            for name, pattern in _WORD_PATTERNS.items()
        },
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_lists = pc.split_pattern(to_binary_array(*to_byte_buffer(texts)), "\n")
    lines = line_lists.flatten()
    text_indices = parent_indices(line_lists.offsets.to_numpy())
    is_non_blank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    keys = (text_indices << 32 | numbered(lines)[0])[is_non_blank]
    return np.bincount(keys >> 32, minlength=len(texts)), np.bincount(
        np.unique(keys) >> 32, minlength=len(texts)
    )


def _in_repeated_ngram(
    word_ids: np.ndarray, text_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    in_repeat = np.zeros(len(word_ids), bool)
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - _REPEAT_NGRAM_SIZE + 1, 0)
    )
    if len(starts):
        ngrams = np.empty((len(starts), _REPEAT_NGRAM_SIZE + 1), np.int32)
        ngrams[:, 0], ngrams[:, 1:] = (
            text_indices[starts],
            sliding_window_view(word_ids.astype(np.int32), _REPEAT_NGRAM_SIZE)[starts],
        )
        ngram_ids, _ = numbered(
            pa.Array.from_buffers(
                pa.binary(ngrams.strides[0]), len(ngrams), [None, pa.py_buffer(ngrams)]
            )
        )
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        in_repeat[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return in_repeat
