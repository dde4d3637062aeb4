"""Detect benchmark passages in training documents and remove contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for
every suffix of every benchmark item. The documents are not shuffled. The benchmark is sent to the tasks in
size-bounded blocks, and each block costs one scan of the documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from webcorpus.functions.basics import evaluate_once
from webcorpus.llm.arrays import (
    to_list_array,
    to_struct_array,
    numbered,
    lookup_indices,
    concat_ranges,
)
from webcorpus.llm.batches import MEGABYTE, slice_record_batches, sliced_udf
from webcorpus.llm.frames import text_or_empty, unique_column_name, with_struct_fields
from webcorpus.llm.spans import merge_spans
from webcorpus.llm.suffix_array import SuffixArray, Texts
from webcorpus.llm.words import ALPHANUMERIC, Words
from webcorpus.operators.frames import union_by_name
from webcorpus.operators.ordered import SlicedGroups
from webcorpus.sources.scratch import materialize

_OVERLAP_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>, longest bigint"
_MATCHES_SCHEMA = (
    "item_id string, item_word bigint, length bigint, doc_id bigint, doc_word bigint"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds and size limits for the search.

    A window is an n-gram of `window` words from an item, or the whole item if it is shorter. A document is contaminated
    if matching windows cover at least 1 / `one_word_in` of its words. A benchmark block holds at most `block_bytes`,
    plus one item.
    """

    window: int = 13
    one_word_in: int = 20
    shard_bytes: int = 2 * MEGABYTE
    block_bytes: int = 8 * MEGABYTE


@dataclass(frozen=True)
class _Block:
    """An indexed block of benchmark items. `suffixes` holds the position of every word in the items."""

    item_ids: pa.Array
    vocabulary: pa.Array
    index: SuffixArray
    suffixes: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> "_Block":
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
        word_ids, vocabulary = numbered(words.strings())
        index = SuffixArray.of(Texts.of(word_ids, words.bounds))
        return cls(
            items["item_id"].combine_chunks(),
            vocabulary,
            index,
            np.flatnonzero(index.texts.symbols >= 0),
        )

    def shard_of(self, texts: pa.Array) -> SuffixArray:
        """Build a suffix array over a shard of documents, reusing this block's word ids for shared words."""
        words = Words.of(texts, ALPHANUMERIC)
        word_ids, vocabulary = numbered(words.strings())
        block_word_ids = lookup_indices(vocabulary, self.vocabulary)
        id_map = np.where(
            block_word_ids >= 0,
            block_word_ids,
            len(self.vocabulary) + np.arange(len(block_word_ids)),
        )
        return SuffixArray.of(
            Texts.of(id_map[word_ids], words.bounds, first_mark=-1 - len(self.item_ids))
        )


def with_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add columns describing the overlap between each row's `text` and the benchmark items (`item_id`, `text`).

    The columns are `n_words`; `spans`, the zero-based, half-open word ranges covered by matching windows; `n_hit`, the
    number of words in those spans; `item_ids`, as sorted strings; `longest_match`, the word count of the longest exact
    match that starts with a window; and `contaminated`. Existing columns with these names are replaced.

    Each row is evaluated on its text alone, so duplicate rows and null ids are preserved. Null and empty texts have no
    words and are never contaminated, and null or empty items match nothing. `item_ids` excludes duplicates and nulls.
    """
    annotated_docs, overlap, temp_columns = _search_benchmark(docs, benchmark, rule)
    return with_struct_fields(annotated_docs, overlap).drop(*temp_columns)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `with_overlaps` flags as contaminated, leaving the rest unchanged."""
    annotated_docs, overlap, temp_columns = _search_benchmark(docs, benchmark, rule)
    return annotated_docs.filter(~overlap["contaminated"]).drop(*temp_columns)


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find the longest exact match in any document starting at each word of each benchmark item.

    Returns `item_id`, `item_word` (zero-based), `length` in words, `doc_id` and `doc_word`. Ties are broken by lowest
    `doc_id`, then earliest position. Words found in no document produce no row, and documents with null ids are skipped.
    """
    valid_docs = docs.select(col("doc_id").cast("bigint"), text_or_empty()).filter(
        col("doc_id").isNotNull()
    )
    block_matches = [
        materialize(
            valid_docs.mapInArrow(
                partial(
                    _longest_matches_in_partition, _Block.of(items.toArrow()), rule
                ),
                _MATCHES_SCHEMA,
            )
        )
        for items in _split_benchmark(benchmark, rule)
    ]
    best_match = F.min(
        struct((-col("length")).alias("rank"), "doc_id", "doc_word", "length")
    ).alias("best")
    matches = (
        union_by_name(*block_matches).groupBy("item_id", "item_word").agg(best_match)
    )
    return matches.select(
        "item_id", "item_word", "best.length", "best.doc_id", "best.doc_word"
    )


def _split_benchmark(
    benchmark: DataFrame, rule: ContaminationConfig
) -> list[DataFrame]:
    """Split the benchmark by byte size into blocks small enough to collect on the driver."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= rule.block_bytes:
        return [items]
    ordered_items = SlicedGroups.of(
        items.distinct().withColumn("all", lit(0)), ["all"], ["item_id", "text"]
    )
    sized_items = materialize(ordered_items.with_totals(bytes=item_bytes).rows())
    block_id = floor(col("bytes_so_far") / rule.block_bytes)
    return [
        sized_items.filter(block_id == i).select(*items.columns)
        for i in range(total_bytes // rule.block_bytes + 1)
    ]


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationConfig
) -> tuple[DataFrame, Column, list[str]]:
    """Return the documents with any temporary columns, the overlap struct across all blocks, and those columns' names."""

    def search_block(items: DataFrame) -> Column:
        search = partial(_search_shard, _Block.of(items.toArrow()), rule.window)
        return sliced_udf(search, _OVERLAP_SCHEMA, rule.shard_bytes)(text_or_empty())

    first_block, *other_blocks = _split_benchmark(benchmark, rule)
    if not other_blocks:
        return docs, _merge_overlaps(array(search_block(first_block)), rule), []
    join_key = unique_column_name(docs, "digest")
    overlaps_column = unique_column_name(docs, "earlier")
    digest = sha2(text_or_empty(), 256)
    scans = (
        docs.select(
            digest.alias(join_key), explode(array(search_block(items))).alias("found")
        )
        for items in other_blocks
    )
    hits = union_by_name(
        *(
            materialize(scan.filter(size("found.spans") > 0).distinct())
            for scan in scans
        )
    )
    hits_by_digest = materialize(
        hits.groupBy(join_key).agg(collect_list("found").alias(overlaps_column))
    )
    block_overlaps = array_append(
        coalesce(overlaps_column, array()), search_block(first_block)
    )
    return (
        docs.join(hits_by_digest, digest == col(join_key), "left"),
        _merge_overlaps(block_overlaps, rule),
        [join_key, overlaps_column],
    )


def _merge_overlaps(block_overlaps: Column, rule: ContaminationConfig) -> Column:
    """Merge a document's per-block overlaps into one summary struct."""

    def summarize(overlaps: Column, spans: Column) -> Column:
        n_words = overlaps[0]["n_words"]
        n_hit = aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        return struct(
            n_words.alias("n_words"),
            spans.alias("spans"),
            n_hit.alias("n_hit"),
            sort_array(
                array_compact(array_distinct(flatten(overlaps["item_ids"])))
            ).alias("item_ids"),
            array_max(overlaps["longest"]).alias("longest_match"),
            ((n_hit > 0) & (rule.one_word_in * n_hit >= n_words)).alias("contaminated"),
        )

    return evaluate_once(
        block_overlaps,
        lambda overlaps: evaluate_once(
            merge_spans(flatten(overlaps["spans"])),
            lambda spans: summarize(overlaps, spans),
        ),
    )


def _search_shard(block: _Block, window: int, texts: pa.Array) -> pa.Array:
    """Return one `_OVERLAP_SCHEMA` struct for each document in a shard."""
    shard = block.shard_of(texts)
    items = block.index.texts
    docs = shard.texts
    doc_indices = np.arange(len(texts) + 1)
    min_lengths = np.minimum(window, np.diff(items.bounds) - 1)[
        items.owners[block.suffixes]
    ]
    is_match = shard.longest(items, block.suffixes) >= min_lengths
    starts = block.suffixes[is_match]
    lengths = min_lengths[is_match]

    # Items may repeat a window, so deduplicate to list its occurrences only once.
    match_ranges = np.c_[*shard.occurrences(items, starts, lengths), lengths]
    windows, window_indices = np.unique(match_ranges, axis=0, return_inverse=True)
    ranks, counts, lengths = windows.T
    positions = shard.order[concat_ranges(ranks, counts)]
    matched_windows = np.repeat(np.arange(len(windows)), counts)

    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, docs.owners[positions], block.index.longest(docs, positions))

    span_starts = np.sort(positions)
    span_ends = np.sort(positions + lengths[matched_windows])
    has_gap = span_starts[1:] > span_ends[:-1]
    span_starts = np.r_[span_starts[:1], span_starts[1:][has_gap]]
    span_ends = np.r_[span_ends[:-1][has_gap], span_ends[-1:]]
    spans = to_struct_array(
        start=docs.offsets(span_starts), end=docs.offsets(span_ends)
    )

    hit_windows, hit_docs = _distinct_pairs(matched_windows, docs.owners[positions])
    item_windows, matched_items = _distinct_pairs(window_indices, items.owners[starts])
    low = np.searchsorted(hit_windows, item_windows)
    high = np.searchsorted(hit_windows, item_windows, "right")
    matched_docs, matched_items = _distinct_pairs(
        hit_docs[concat_ranges(low, high - low)], np.repeat(matched_items, high - low)
    )
    return to_struct_array(
        n_words=np.diff(docs.bounds) - 1,
        spans=to_list_array(spans, np.searchsorted(span_starts, docs.bounds)),
        item_ids=to_list_array(
            block.item_ids.take(matched_items),
            np.searchsorted(matched_docs, doc_indices),
        ),
        longest=longest,
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _longest_matches_in_partition(
    block: _Block, rule: ContaminationConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the longest match for each benchmark suffix across all shards of a partition."""
    items = block.index.texts
    suffixes = block.suffixes
    best = np.zeros((3, len(suffixes)), np.int64)
    for doc_ids, texts in slice_record_batches(batches, rule.shard_bytes):
        id_order = pc.sort_indices(doc_ids)
        shard = block.shard_of(texts.take(id_order))
        lengths = shard.longest(items, suffixes)
        candidates = np.flatnonzero(lengths >= np.maximum(best[0], 1))
        match_ranges = np.c_[
            shard.occurrences(items, suffixes[candidates], lengths[candidates])
        ]
        unique_ranges, inverse = np.unique(match_ranges, axis=0, return_inverse=True)
        positions = np.array(
            [shard.order[rank : rank + count].min() for rank, count in unique_ranges],
            np.int64,
        )[inverse]
        doc_id = doc_ids.take(id_order).to_numpy()[shard.texts.owners[positions]]
        doc_word = shard.texts.offsets(positions)
        best_length, best_id, best_word = best[:, candidates]
        is_better = (
            (lengths[candidates] > best_length)
            | (doc_id < best_id)
            | ((doc_id == best_id) & (doc_word < best_word))
        )
        best[:, candidates[is_better]] = (
            lengths[candidates][is_better],
            doc_id[is_better],
            doc_word[is_better],
        )
    columns = [
        block.item_ids.take(items.owners[suffixes]),
        items.offsets(suffixes),
        *best,
    ]
    yield pa.record_batch(
        columns, ["item_id", "item_word", "length", "doc_id", "doc_word"]
    ).filter(best[0] > 0)
