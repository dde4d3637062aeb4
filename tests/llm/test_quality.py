"""Test that text statistics are exact and the label model learns rule accuracies. Low-quality texts are synthetic."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    TOKEN_PATTERN,
    documents,
    odd_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df
from webcorpus.llm.quality import LabelModel, Rule, score_quality

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_statistics(doc_id, text):
    tokens = TOKEN_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if TOKEN_PATTERN.search(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        tokens
    ) < 10 or 100 * num_repeated > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_statistics_match_brute_force(spark):
    rng, parts = Random(0), [
        "a ",
        "a ",
        "b ",
        "A ",
        "é# ",
        "<|>",
        "\n",
        "\n",
        "\r\n",
        " \n",
        "\xa0",
    ]
    rows = [
        *odd_rows(),
        *((n, "".join(rng.choices(parts, k=rng.randrange(90)))) for n in range(300)),
    ]
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, rows), "n_words", "kept", "pattern")
    )
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS), [base_statistics(*row) for row in rows]
    )
    assert (
        scored_df.filter("base_failed AND kept OR quality NOT BETWEEN 0 AND 1").count()
        == 0
    )


def test_label_model_recovers_accuracies_without_labels_and_beats_all_must_pass_baseline(
    spark,
):
    rng = Random(1)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.85, "d": 0.7, "e": 0.55}

    def simulate_votes(label):
        votes = (
            label if rng.random() < accuracy else -label
            for accuracy in accuracies.values()
        )
        return label, *(vote * (rng.random() < 0.8) for vote in votes)

    rows = [simulate_votes(rng.choice([1, 1, 1, -1])) for _ in range(8000)]
    votes_df = create_df(
        spark, ", ".join(f"{name} int" for name in ("truth", *accuracies)), rows
    )
    model = LabelModel.fit(
        votes_df, [Rule(name, f"{name} < 0", f"{name} > 0") for name in accuracies]
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.025)
    assert model.good_share == pytest.approx(0.75, abs=0.025)
    num_correct = votes_df.filter(
        (model.probability() > 0.5) == (votes_df["truth"] > 0)
    ).count()
    assert (
        num_correct
        > 0.94 * len(rows)
        > 1.5 * sum((min(row[1:]) >= 0) == (row[0] > 0) for row in rows)
    )


def test_rejects_low_quality_text_but_tolerates_one_weak_negative_vote(spark):
    def generate_bad_texts(seed):
        tokens = words(seed, 90)
        return [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            "$$$ ".join(tokens),
            " ".join(sorted(tokens[:3] * 30)),
        ]

    good_texts = [
        *(prose(n, 60 + n) for n in range(200)),
        *(prose(n, 18) for n in range(10)),
    ]
    scored_df = score_quality(
        documents(
            spark,
            list(
                enumerate(
                    [
                        *good_texts,
                        *(text for n in range(8) for text in generate_bad_texts(n)),
                    ]
                )
            ),
        )
    )
    assert_same_rows(
        scored_df.filter("kept").select("doc_id"),
        [[doc_id] for doc_id in range(len(good_texts))],
    )
    assert (
        scored_df.filter("kept AND array_contains(objections, 'length')").count() == 10
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    rows = [(doc_id, prose(doc_id, 25 if doc_id % 3 else 300)) for doc_id in range(300)]
    assert score_quality(documents(spark, rows)).filter("kept").count() == len(rows)


def test_empty_input(spark):
    assert score_quality(documents(spark, [])).collect() == []
