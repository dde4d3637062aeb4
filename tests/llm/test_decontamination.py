"""Test benchmark overlap detection against a brute-force n-gram search."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    ascii_lower,
    documents,
    odd_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan
from tests.support.tables import create_df
from webcorpus.llm.decontamination import (
    ContaminationConfig,
    decontaminate,
    longest_matches,
    with_overlaps,
)
from webcorpus.llm.suffix_array import SuffixArray, Texts

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def compute_expected_overlaps(docs, items):
    """Yield (doc ID, word count, matched word count, matched item IDs, contaminated flag) for each document."""
    ngram_index = {}
    for item_id, item in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(item) - 12, 1) if item else 0):
            ngram_index.setdefault(item[start : start + 13], set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, doc in ((doc_id, tokenize_words(text)) for doc_id, text in docs):
        matches = [
            (i, n)
            for n in lengths
            for i in range(len(doc) - n + 1)
            if doc[i : i + n] in ngram_index
        ]
        num_matched = len(
            {position for i, n in matches for position in range(i, i + n)}
        )
        item_ids = {
            str(item)
            for i, n in matches
            for item in ngram_index[doc[i : i + n]]
            if item is not None
        }
        yield doc_id, len(doc), num_matched, sorted(
            item_ids
        ), num_matched > 0 and 20 * num_matched >= len(doc)


def shared(left, right):
    return next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 12),
    st.lists(st.integers(0, 2), max_size=5),
)
def test_suffix_array_sorts_suffixes_and_finds_longest_matches(period, repeats, tail):
    text = period * repeats + tail
    query = tail + period * (repeats + 1)
    index = SuffixArray.of(Texts.of(np.array(text, np.int64), np.array([0, len(text)])))
    assert index.order.tolist() == sorted(range(len(text) + 1), key=lambda i: text[i:])
    query_texts = Texts.of(
        np.array(query, np.int64), np.array([0, len(query)]), first_mark=-2
    )
    starts = np.arange(len(query))[:8]
    expected = [
        max(shared(query[start:], text[i:]) for i in range(len(text) + 1))
        for start in starts
    ]
    assert index.longest(query_texts, starts).tolist() == expected


@pytest.mark.parametrize(
    "rule",
    [ContaminationConfig(), ContaminationConfig(shard_bytes=4096, block_bytes=3500)],
)
def test_overlaps_match_brute_force_across_shard_and_block_sizes(spark, rule):
    rng = Random(1)
    items = [(item_id, prose(f"item {item_id}", 30)) for item_id in range(12)]
    items += [
        (20, "Again, AGAIN again"),
        (21, "again " * 900),
        (3, items[4][1]),
        (None, "z"),
        (22, None),
        (23, "?!"),
    ]
    docs = list(odd_rows())
    for doc_id in range(60):
        excerpts = [
            rng.choice(items[:12])[1].split()[rng.randrange(9) :][: rng.randint(11, 25)]
            for _ in "ab"
        ]
        filler = words(doc_id, rng.choice([0, 40, 700]))
        docs.append(
            (doc_id, " ".join([*excerpts[0], *filler, *excerpts[1]]).replace("a", "A"))
        )
    result_df = with_overlaps(
        documents(spark, docs), create_df(spark, BENCHMARK_SCHEMA, items), rule
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        compute_expected_overlaps(docs, items),
    )


def test_matches_report_offsets_and_do_not_span_documents(spark):
    item = [f"w{i}" for i in range(200)]
    texts = [item[:8], item[8:16], ["other", "words", *item[50:150]], item[50:150]]
    docs_df = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(7, " ".join(item))])
    result_df = with_overlaps(docs_df, benchmark_df).select(
        "doc_id", "spans.start", "spans.end", "longest_match"
    )
    assert_same_rows(
        result_df,
        [(0, [], [], 0), (1, [], [], 0), (2, [2], [102], 100), (3, [0], [100], 100)],
    )
    expected = [("7", i, 8 - i % 8, i // 8, i % 8) for i in range(16)]
    expected += [("7", i, 150 - i, 2, i - 48) for i in range(50, 150)]
    assert_same_rows(
        longest_matches(docs_df, benchmark_df, ContaminationConfig(shard_bytes=1024)),
        expected,
    )


def test_drops_at_five_percent_overlap_and_preserves_other_rows_without_shuffle(spark):
    item = words("item", 13)
    rows = [
        (num_extra, " ".join(item + words(num_extra, num_extra)))
        for num_extra in (247, 248)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "contaminated", "digest", "n_hit"
    )
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item))])
    for config in (ContaminationConfig(), ContaminationConfig(block_bytes=50)):
        assert_same_rows(
            decontaminate(docs_df, benchmark_df, config), docs_df.filter("doc_id = 248")
        )
    assert_same_rows(
        with_overlaps(docs_df, benchmark_df).select("n_hit", "digest"),
        [(13, "mine")] * 2,
    )
    assert "Exchange" not in get_physical_plan(decontaminate(docs_df, benchmark_df))


def test_empty_tables(spark):
    assert decontaminate(
        documents(spark, odd_rows()), create_df(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(odd_rows())
    assert (
        with_overlaps(
            documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        longest_matches(
            documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, [])
        ).collect()
        == []
    )
