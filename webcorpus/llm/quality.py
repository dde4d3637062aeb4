"""Text quality scoring with weak supervision: rules vote or abstain, and a label model combines their votes.

No labels are needed. Assuming the votes are conditionally independent given the true quality (Dawid and Skene, 1979),
expectation-maximisation (EM) estimates each rule's accuracy on good and bad texts from the agreement between rules.
Texts are filtered by their posterior probability of being good, so one unreliable rule cannot veto a text.
Abstentions carry no weight; otherwise a clean corpus would be split into long and short texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, lit, when

from webcorpus.llm.frames import text_or_empty, with_struct_fields
from webcorpus.llm.text_statistics import compute_text_statistics
from webcorpus.sources.scratch import materialize

BAD, GOOD, ABSTAIN = range(3)

# Fitting collects one count per vote pattern to the driver, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12

# Pseudo-counts for bad and good texts: a weak prior that each rule usually votes correctly.
_PRIOR_COUNTS = np.array([[2.0, 0.5], [0.5, 2.0]])[:, None, :]
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Rule:
    """A labelling function with SQL predicates on the text statistics. `bad` takes precedence over `good`."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """Return `BAD` or `GOOD`, or `ABSTAIN` if neither predicate matches."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("length", "n_words < 20", "n_words >= 50"),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars < 7 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "letters",
        "n_lettered_words < 0.7 * n_words",
        "n_lettered_words > 0.9 * n_words",
    ),
    Rule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.8 * n_words"
    ),
    Rule(
        "shouting", "n_shouted_words > 0.4 * n_words", "n_shouted_words < 0.1 * n_words"
    ),
    Rule(
        "sentences",
        "n_sentences > 0.5 * n_words OR n_words > 100 * (n_sentences + 1)",
        "50 * n_sentences > n_words",
    ),
    Rule("top_word", "n_top_word > 4 + 0.2 * n_words", "n_top_word < 0.15 * n_words"),
    Rule(
        "variety",
        "n_distinct_words < 0.6 * pow(n_words, 0.85)",
        "n_distinct_words > pow(n_words, 0.85)",
    ),
    Rule(
        "doubled_words",
        "n_doubled_words > 0.3 * n_words",
        "n_doubled_words < 0.1 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 1 + 0.3 * n_lines",
        "n_dup_lines = 0 AND n_lines > 1",
    ),
    Rule(
        "repeated_runs",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
)

# Hard filter: texts that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class LabelModel:
    """The class prior `good_share` and `likelihoods[quality, rule, vote]`, where quality and vote are `BAD` or `GOOD`."""

    rules: Sequence[Rule]
    good_share: float
    likelihoods: np.ndarray

    @classmethod
    def fit(cls, stats_df: DataFrame, rules: Sequence[Rule] = RULES) -> "LabelModel":
        """Fit the model to the votes on all rows using EM. Empty input falls back to the prior."""
        if len(rules) > MAX_RULES:
            raise ValueError(f"at most {MAX_RULES} rules can be fitted")
        pattern = sum(rule.vote() * 3**i for i, rule in enumerate(rules))
        pattern_counts = (
            stats_df.groupBy(pattern.alias("pattern"))
            .count()
            .toArrow()
            .sort_by("pattern")
        )
        votes = (
            pattern_counts["pattern"].to_numpy()
            // 3 ** np.arange(len(rules))[:, None]
            % 3
        )
        counts = pattern_counts["count"].to_numpy()
        # Initialise EM by labelling a text good only if no rule votes it bad.
        p_good = 1.0 * (votes != BAD).all(axis=0)
        for _ in range(_MAX_ITERATIONS):
            vote_counts = [
                [np.bincount(rule_votes, counts * p, 3) for rule_votes in votes]
                for p in (1 - p_good, p_good)
            ]
            smoothed = _PRIOR_COUNTS + np.array(vote_counts)[:, :, :ABSTAIN]
            model = cls(
                rules,
                (counts @ p_good + 1) / (counts.sum() + 2),
                smoothed / smoothed.sum(axis=2, keepdims=True),
            )
            log_odds = model._prior_log_odds() + np.take_along_axis(
                model._evidence(), votes, axis=1
            ).sum(axis=0)
            prev_p_good, p_good = p_good, np.exp(-np.logaddexp(0, -log_odds))
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        joint = (
            self.likelihoods
            * np.array([1 - self.good_share, self.good_share])[:, None, None]
        )
        correct = joint[BAD, :, BAD] + joint[GOOD, :, GOOD]
        incorrect = joint[BAD, :, GOOD] + joint[GOOD, :, BAD]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    def probability(self) -> Column:
        """Return the posterior probability that a row is good."""
        log_ratios = (
            lit(evidence.tolist())[rule.vote()]
            for rule, evidence in zip(self.rules, self._evidence())
        )
        return 1 / (1 + exp(-sum(log_ratios, lit(self._prior_log_odds()))))

    def _prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def _evidence(self) -> np.ndarray:
        return np.c_[
            np.log(self.likelihoods[GOOD] / self.likelihoods[BAD]),
            np.zeros(len(self.rules)),
        ]


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, keep_from: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, text statistics, `base_failed`, `objections` (the rules that vote it bad),
    `quality` (the posterior probability) and `kept` (passes the hard filter and has `quality >= keep_from`).

    Texts are read once, and the model is fitted to those that pass the hard filter. Null and empty texts fail it.
    Duplicate rows and null ids are preserved and used in the fit. Empty input gives no rows. Other columns are ignored.
    """
    stats_df = materialize(
        with_struct_fields(
            docs.select("doc_id", "text"), compute_text_statistics(text_or_empty())
        ).drop("text")
    )
    model = LabelModel.fit(stats_df.filter(~expr(BASE_FAILED)), rules)
    failed_rules = array_compact(
        array(*(when(rule.vote() == BAD, rule.name) for rule in rules))
    )
    score_columns = {
        "base_failed": expr(BASE_FAILED),
        "objections": failed_rules,
        "quality": model.probability(),
    }
    return stats_df.withColumns(score_columns).withColumn(
        "kept", ~col("base_failed") & (col("quality") >= keep_from)
    )
