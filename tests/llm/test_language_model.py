"""Test that the language model counts tokens exactly, normalises probabilities and learns from context."""

from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    TOKEN_PATTERN,
    ascii_lower,
    documents,
    odd_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from webcorpus.llm.language_model import LanguageModel, TrainingConfig
from webcorpus.llm.maxent import MaxEnt


def tokens(text):
    return [*TOKEN_PATTERN.findall(ascii_lower(text)), None]


def unigram_scores(train_rows, eval_rows):
    """Yield (doc ID, token count, in-vocabulary token count, log10 probability) for each evaluation row."""
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, doc_tokens in ((doc_id, tokens(text)) for doc_id, text in eval_rows):
        score = sum(log10((counts[token] + 0.1) / total) for token in doc_tokens)
        yield doc_id, len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), score


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    unigram_weights = 1 / rng.permutation(np.arange(1, 5001))
    model = MaxEnt.untrained(unigram_weights, TrainingConfig().features, 8)
    model.weights[:] = rng.normal(0, 1, model.weights.shape)
    history = np.array([7, 4000, 12])
    texts = np.c_[np.tile(history, (5000, 1)), np.arange(5000)]
    log_ratios = model.lifts(texts.ravel(), 4 * np.arange(5001)) - model.lifts(
        history, np.array([0, 3])
    )
    assert unigram_weights @ 10**log_ratios / unigram_weights.sum() == pytest.approx(
        1, abs=1e-4
    )


def test_counts_and_base_scores_are_exact_including_rare_words(spark):
    train_rows = [*odd_rows(), (1, "(None) None")]
    eval_rows = [*train_rows, (2, "never seen A"), (3, prose("new"))]
    column_names = ("row", "word", "count", "rare", "score")
    config = TrainingConfig(frequent_words=50, table_bits=10)
    model = LanguageModel.train(
        with_conflicting_columns(documents(spark, train_rows), *column_names), config
    )
    scores = model.score(
        with_conflicting_columns(documents(spark, eval_rows), *column_names)
    ).collect()
    assert_same_rows([row[:4] for row in scores], unigram_scores(train_rows, eval_rows))
    assert all(-np.inf < row["score"] < 0 for row in scores)


def test_learns_bigrams_and_skip_grams_across_tasks(spark):
    rng = Random(0)

    def generate_text(bigram_shift: int, skip_shift: int) -> str:
        numbers = rng.choices(range(40), k=25)
        return " ".join(
            f"a{n} b{(n + bigram_shift) % 40} c{rng.randrange(9)} d{(n + skip_shift) % 40}"
            for n in numbers
        )

    train_df = documents(
        spark, [(doc_id, generate_text(0, 0)) for doc_id in range(900)]
    ).repartition(4)
    model = LanguageModel.train(
        train_df, TrainingConfig(table_bits=14, phases=2, tokens_per_task=12_000)
    )
    held_out_df = documents(
        spark,
        [(1, generate_text(0, 0)), (2, generate_text(0, 7)), (3, generate_text(7, 0))],
    )
    baseline, *perturbed = model.score(held_out_df).orderBy("doc_id").collect()
    assert baseline["score"] > 0.6 * baseline["base_score"]
    assert all(row["perplexity"] > 1.5 * baseline["perplexity"] for row in perturbed)


def test_empty_input(spark):
    model = LanguageModel.train(
        documents(spark, []), TrainingConfig(table_bits=4, phases=1)
    )
    scores_df = model.score(documents(spark, [(1, "two words")]))
    assert_same_rows(scores_df.select("n_tokens", "n_known", "base_score"), [(3, 0, 0)])
    assert model.score(documents(spark, [])).collect() == []
