"""Tests that the factorization machine learns pairwise term interactions. All insults and group names are fictional."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import documents, odd_rows, with_conflicting_columns, words
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df
from webcorpus.llm.factorization import SparseRows, gradient, predict_proba
from webcorpus.llm.toxicity import ToxicityModel, Training, drop_toxic, with_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
ROWS = SparseRows(
    np.array([0, 2, 3, 1, 2]),
    np.array([0.5, 1.0, -2.0, 0.3, 0.7]),
    np.array([0, 3, 3, 5]),
)


def test_probabilities_match_brute_force_pairwise_sum():
    weights = np.random.default_rng(0).normal(size=(4, 5))
    entries = list(zip(ROWS.features[:3], ROWS.values[:3]))
    logit = weights[0, -1] + sum(weights[0, i] * x for i, x in entries)
    logit += sum(
        weights[1:, i] @ weights[1:, j] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    assert predict_proba(weights, ROWS)[:2] == pytest.approx(
        1 / (1 + np.exp([-logit, -weights[0, -1]]))
    )


def test_gradient_matches_finite_differences():
    weights = np.random.default_rng(1).normal(size=(4, 5))
    labels = np.array([1, 0, 0])

    def log_loss(perturbed_weights):
        return -np.mean(
            np.log(np.abs(1 - labels - predict_proba(perturbed_weights, ROWS)))
        )

    numerical_gradient = [
        (log_loss(weights + step) - log_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(20).reshape(20, 4, 5)
    ]
    assert gradient(weights, ROWS, labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_learns_term_pairs_that_are_not_linearly_separable(spark):
    pairs = [
        ("grubby", "zorvians"),
        ("rusty", "quelfolk"),
        ("grubby", "quelfolk"),
        ("rusty", "zorvians"),
    ]
    rows = [
        (n, " ".join([*words(n, 10), pairs[n % 4][0], *words(-n, 10), pairs[n % 4][1]]))
        for n in range(3400)
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 < 2)) for n in range(3000)]
    )
    model = ToxicityModel.train(documents(spark, rows), labels_df)
    held_out = with_toxicity(documents(spark, rows[3000:]), model).collect()
    assert (
        np.mean([row["predicted"] == (row["doc_id"] % 4 < 2) for row in held_out]) > 0.9
    )


def test_generalizes_to_unseen_suffixes_and_scores_edge_cases(spark):
    rows = [
        (n, " ".join(words(n, 60) + [f"Snarglib{n}", f"snarglib{-n}"] * (n % 5 == 0)))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    labels += [(5, 0), (7, None), (None, 1), (1000, 0), (1001, 0), (9999, 1)]
    docs_df = with_conflicting_columns(
        documents(spark, rows + odd_rows()), "score", "toxic", "family", "features"
    )
    model = ToxicityModel.train(
        docs_df,
        with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels), "text"),
        Training(passes=2),
    )
    scored_df = with_toxicity(docs_df, model)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == docs_df.count()
    assert_same_rows(
        scored_df.filter("predicted = 1").select("doc_id"),
        [[n] for n in range(0, 400, 5)],
    )
    assert_same_rows(
        drop_toxic(docs_df, model),
        docs_df.filter("NOT (doc_id BETWEEN 0 AND 399 AND doc_id % 5 = 0) <=> true"),
    )
    toxic_ending_df = documents(
        spark, [(1, " ".join(words("long", 50_000) + ["snarglibs"] * 20))]
    )
    assert drop_toxic(toxic_ending_df, model).count() == 0


def test_score_defaults_to_one_half_without_labels(spark):
    model = ToxicityModel.train(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, []), Training(passes=1)
    )
    assert_same_rows(
        with_toxicity(documents(spark, [(1, "text")]), model), [(1, "text", 0.5, 0)]
    )
    assert drop_toxic(documents(spark, []), model).collect() == []
