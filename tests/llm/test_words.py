"""Tests for the word splitting, batching and span masking helpers shared by all operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import TOKEN_PATTERN, ascii_lower
from tests.support.tables import create_df
from webcorpus.llm.batches import slice_batches, sum_over_tasks
from webcorpus.llm.spans import mask_spans
from webcorpus.llm.words import ALPHANUMERIC, NOT_SPACE, Words

TEXTS = st.lists(
    st.none() | st.text("aB é.\n\x00漢", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_reference_regex(texts):
    for alphabet, pattern in (
        (NOT_SPACE, TOKEN_PATTERN),
        (ALPHANUMERIC, re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")),
    ):
        words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], alphabet)
        expected = [pattern.findall(ascii_lower(text)) for text in texts]
        decoded = [word.decode() for word in words.strings().to_pylist()]
        assert (decoded, words.counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )
        assert (
            len(set(zip(decoded, words.hashes())))
            == len(set(decoded))
            == len(set(words.hashes()))
        )


def test_slice_batches_limits_size_and_preserves_rows():
    texts = pa.array(["x" * 3000, None, "y" * 50_000, *["z" * 1000] * 40])
    chunks = [chunk for (chunk,) in slice_batches([[texts], [texts[:0]]], size=10_000)]
    assert pa.concat_arrays(chunks) == texts
    assert max(len(chunk) for chunk in chunks) <= 10


def test_sums_arrays_across_tasks(spark):
    def compute_partial_sum(batches):
        return sum(len(batch) for batch in batches) * np.arange(200_000)

    total = sum_over_tasks(
        spark.range(7, numPartitions=9), compute_partial_sum, (2, 100_000)
    )
    assert np.array_equal(total.ravel(), 7 * np.arange(200_000))


def test_mask_spans_merges_overlapping_spans(spark):
    text = "é" * 300 + "0123456789" + "👍" * 300
    spans = [
        {"start": start, "end": end}
        for start, end in [(305, 308), (0, 2), (302, 306), (303, 304), (609, 610)]
    ]
    df = create_df(
        spark,
        "text string, spans array<struct<start: int, end: int>>",
        [(text, spans), (None, [])],
    )
    expected = ["#" + "é" * 298 + "01#89" + "👍" * 299 + "#", None]
    assert [
        row[0]
        for row in df.select(mask_spans(col("text"), col("spans"), "#")).collect()
    ] == expected
