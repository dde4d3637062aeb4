"""Column expressions on arrays of spans: structs with a 0-based `start` and an exclusive `end`.

They run in roughly linear time, even on long texts with many spans.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    floor,
    get,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from webcorpus.functions.basics import evaluate_once

_CHUNK_SIZE = 256


def merge_spans(spans: Column) -> Column:
    """Sort the spans and merge those that overlap or are adjacent."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = evaluate_once(
        spans, lambda arr: array(sort_array(arr["start"]), sort_array(arr["end"]))
    )
    return evaluate_once(
        sorted_bounds, lambda bounds: merge_sorted(bounds[0], bounds[1])
    )


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each contiguous range of characters covered by the spans with `mask`."""

    # Indexing a character scans the string from its start, so split the text into chunks first.
    def slice_chunks(chunks: Column, start: Column, end: Column) -> Column:
        first = floor(start / _CHUNK_SIZE).cast("int")
        last = floor(end / _CHUNK_SIZE).cast("int")
        return array_join(F.slice(chunks, first + 1, last - first + 1), "").substr(
            start % _CHUNK_SIZE + 1, end - start
        )

    def apply_mask(chunks: Column, merged: Column) -> Column:
        starts = array_prepend(merged["end"], 0)
        ends = array_append(merged["start"], length(text))
        return array_join(
            zip_with(starts, ends, lambda start, end: slice_chunks(chunks, start, end)),
            mask,
        )

    text_chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    masked = evaluate_once(
        text_chunks,
        lambda chunks: evaluate_once(
            merge_spans(spans), lambda merged: apply_mask(chunks, merged)
        ),
    )
    return when(size(spans) > 0, masked).otherwise(text)
