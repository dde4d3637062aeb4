"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    TOKEN_PATTERN,
    ascii_lower,
    documents,
    odd_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import create_large_scale_session
from tests.support.tables import create_df
from webcorpus.llm.bag_minhash import Bags
from webcorpus.llm.components import connected_components
from webcorpus.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def count_shingles(text, width=5):
    tokens = TOKEN_PATTERN.findall(ascii_lower(text))
    return Counter(
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    )


def weighted_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def classes(rows):
    bags = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    pairs = (
        (a, b, left, right)
        for (a, left), (b, right) in combinations(bags, 2)
        if left.keys() & right.keys()
    )
    roots = find_component_roots(
        dict(bags),
        [(a, b) for a, b, left, right in pairs if weighted_jaccard(left, right) >= 0.8],
    )
    return [(doc_id, roots.get(doc_id)) for doc_id, _ in rows]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({"a": 1, "b": 1, "c": 1}, {"a": 1, "b": 1, "d": 1}),
        ({"a": 3}, {"a": 7}),
        ({"a": 1000, "b": 37, "c": 5}, {"a": 600, "b": 300, "d": 90}),
        (
            {f"w{n}": 1 + n % 6 for n in range(3000)},
            {f"w{n}": 1 + n % 7 for n in range(3000)},
        ),
    ],
)
def test_minhash_signatures_estimate_weighted_jaccard_similarity(one, other):
    texts = [" ".join(Counter(weights).elements()) for weights in (one, other)]
    signatures = Bags.of(pa.array(texts), 1).signatures(20_000)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        weighted_jaccard(Counter(one), Counter(other)), abs=0.012
    )
    assert np.array_equal(
        Bags.of(pa.array(texts[1:]), 1).signatures(20_000)[0], signatures[1]
    )


def test_finds_connected_components_of_chains_and_stars_across_tasks(spark):
    ids = Random(3).sample(range(-500, 500), 400)
    edges = [
        *zip(ids[:149], ids[1:150]),
        *((node, ids[150]) for node in ids[151:300]),
        *zip(ids[300::2], ids[301::2]),
    ]
    result_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges * 2).repartition(6),
        links_per_task=150,
    )
    assert_same_rows(
        result_df,
        [
            (node, root)
            for node, root in find_component_roots(ids, edges).items()
            if node != root
        ],
    )


@pytest.mark.parametrize("tally_cells", [1 << 21, 997])
def test_clusters_match_brute_force_with_skewed_buckets_and_edge_cases(
    spark, monkeypatch, tally_cells
):
    rng = Random(5)
    base = words("base", 150)
    passage = words("passage", 100)

    def apply_edits(tokens, num_edits):
        tokens = list(tokens)
        for _ in range(num_edits):
            tokens[rng.randrange(len(tokens))] = rng.choice(["", "this", "that"])
        return tokens

    texts = [apply_edits(base, rng.randint(0, 6)) for _ in range(150)]
    texts += [passage + words(seed, rng.randint(5, 60)) for seed in range(80)]
    texts.append(words("drifting", 200))
    for _ in range(12):
        texts.append(apply_edits(texts[-1], 3))
    texts += [["same"] * count for count in (100, 110, 200)]
    rng.shuffle(texts)
    rows = [
        *enumerate(map(" ".join, texts)),
        *odd_rows(),
        (2000, prose("x")),
        (2000, prose("y")),
        (2001, prose("y")),
    ]
    monkeypatch.setattr("webcorpus.llm.rare_shingles.TALLY_CELLS", tally_cells)
    monkeypatch.setattr(
        "webcorpus.llm.near_duplicates.broadcast_if_small", lambda lookup: lookup
    )
    assert_same_rows(
        cluster_near_duplicates(
            documents(create_large_scale_session(spark), rows),
            SimilarityConfig(crowd=8),
        ),
        classes(rows),
    )


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    tokens = words("text", 104)
    rows = [
        (5, " ".join(tokens)),
        (3, " ".join(tokens[:84])),
        (9, " ".join(tokens[21:])),
        *[(7, "Twice")] * 2,
    ]
    rows += [(8, "twice"), (None, "twice"), (1, None), (2, "")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "class_id", "root", "size", "bucket", "row", "digest"
    )
    assert_same_rows(
        drop_near_duplicates(docs_df),
        docs_df.filter("doc_id IN (1, 3, 7, 9) OR doc_id IS NULL").distinct(),
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
