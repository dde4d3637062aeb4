"""Train a maximum-entropy language model on a full corpus and score texts with it.

Tokens are whitespace-delimited words with A-Z lowercased, plus one end token per text. Token counts stay in a
materialized table, which grows with the corpus. Only the most frequent words are sent to tasks. All others share a
single rare-word class, and their probabilities within that class come from a join with the counts table.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from webcorpus.llm.arrays import (
    to_list_array,
    to_struct_array,
    parent_indices,
    lookup_indices,
)
from webcorpus.llm.batches import (
    MEGABYTE,
    slice_record_batches,
    sliced_udf,
    sum_over_tasks,
)
from webcorpus.llm.frames import text_or_empty, with_struct_fields
from webcorpus.llm.maxent import CLASSES_PER_SOFTMAX, MaxEnt
from webcorpus.llm.words import NOT_SPACE, Words
from webcorpus.sources.scratch import materialize

SMOOTHING = 0.1

_SLICE_BYTES = 2 * MEGABYTE
# Words are never empty, so the empty string can represent the end token.
_END_TOKEN = b""


@dataclass(frozen=True)
class TrainingConfig:
    """Language model training settings.

    `features` are tuples of backward offsets from a token; the defaults are a bigram, a trigram and two skip bigrams.
    They are hashed into 2 ** `table_bits` rows. `frequent_words` limits the vocabulary for contexts and predictions.
    Each document is used once, in one of `phases` phases, by a task that processes about `tokens_per_task` tokens.
    Task updates are merged after each phase.
    """

    features: Sequence[Sequence[int]] = ((1,), (1, 2), (2,), (3,))
    table_bits: int = 18
    frequent_words: int = 1 << 17
    phases: int = 3
    tokens_per_task: int = 3_500_000


@dataclass(frozen=True)
class _Vocabulary:
    """The end token and frequent words in lexicographic order, with counts. Rare words share the ID `len(words)`."""

    words: pa.Array
    counts: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the token IDs, their per-text offsets, and each text's list of rare words."""
        words = Words.of(texts, NOT_SPACE)
        token_ids = lookup_indices(words.strings(), self.words, missing=len(self.words))
        rare_indices = np.flatnonzero(token_ids == len(self.words))
        rare_words = to_list_array(
            words.strings().take(rare_indices).cast(pa.binary()),
            np.searchsorted(rare_indices, words.bounds),
        )
        return (
            np.insert(token_ids, words.bounds[1:], 0),
            words.bounds + np.arange(len(words.bounds)),
            rare_words,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: materialized `counts` (word, count), total and distinct token counts, vocabulary and weights."""

    counts: DataFrame
    tokens: int
    distinct: int
    vocabulary: _Vocabulary
    maxent: MaxEnt

    @classmethod
    def train(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on the full `text` of every row. Null text is treated as empty, and rows are not deduplicated.

        The weights depend slightly on partitioning. With empty input, every token is unknown and has
        probability 1.
        """
        texts = docs.select(text_or_empty().alias("text"))
        partial_counts = texts.mapInArrow(_count_tokens, "word binary, count bigint")
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        num_tokens, num_distinct, vocabulary = _summarize_counts(
            counts, config.frequent_words
        )
        rare_mass = (
            num_tokens
            - vocabulary.counts.sum()
            + SMOOTHING * (max(num_distinct - len(vocabulary.words), 0) + 1)
        )
        smoothed_counts = np.append(vocabulary.counts + SMOOTHING, rare_mass)

        maxent = MaxEnt.untrained(smoothed_counts, config.features, config.table_bits)
        num_tasks = num_tokens // (config.phases * config.tokens_per_task) + 1
        for phase in range(config.phases):
            phase_texts = docs.filter(
                pmod(xxhash64("doc_id"), lit(config.phases)) == phase
            ).select(text_or_empty())
            train_fn = partial(_train_partition, vocabulary, maxent)
            shape = (len(maxent.visits), CLASSES_PER_SOFTMAX + 1)
            maxent = maxent.updated(
                sum_over_tasks(
                    phase_texts.coalesce(num_tasks), train_fn, shape, compact=True
                )
            )
        return cls(counts, num_tokens, num_distinct, vocabulary, maxent)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row, including duplicates and rows with a null ID.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (log10 probability under the
        smoothed unigram model), `score` (log10 probability under this model) and `perplexity`.

        Both models treat all unknown words as one token with count 0. A null or empty text contains only the end token.
        Other columns are ignored.
        """
        schema = "n_tokens bigint, n_known bigint, log_counts double, lift double, rare array<binary>"
        score_udf = sliced_udf(
            partial(_compute_partial_scores, self.vocabulary, self.maxent),
            schema,
            _SLICE_BYTES,
        )
        partial_scores = with_struct_fields(
            docs.select("doc_id", "text"), score_udf(text_or_empty())
        ).drop("text")
        indexed_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_word_stats = (
            indexed_scores.select("row", explode("rare").alias("word"))
            .join(self.counts, "word", "left")
            .groupBy("row")
            .agg(
                count("count").alias("known"),
                F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("logs"),
            )
        )
        log_total = float(np.log10(self.tokens + SMOOTHING * (self.distinct + 1)))
        base_score = (
            col("log_counts") + zeroifnull("logs") - col("n_tokens") * log_total
        )
        return indexed_scores.join(rare_word_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("known")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("lift")).alias("score"),
            F.pow(10.0, -(base_score + col("lift")) / col("n_tokens")).alias(
                "perplexity"
            ),
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (texts,) in slice_record_batches(batches, 2 * _SLICE_BYTES):
        words, counts = Words.of(texts, NOT_SPACE).strings().value_counts().flatten()
        yield pa.record_batch({"word": words.cast(pa.binary()), "count": counts})
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(texts)]})


def _summarize_counts(
    counts: DataFrame, max_words: int
) -> tuple[int, int, _Vocabulary]:
    """Return the total and distinct token counts and the vocabulary. A histogram prunes rare words before sorting."""
    histogram = counts.groupBy(length(F.bin("count"))).agg(
        F.min("count"), F.sum("count"), count("*")
    )
    num_tokens, num_distinct, min_count = 0, 0, 0
    for _, bin_min, bin_tokens, words in sorted(histogram.collect(), reverse=True):
        min_count = bin_min if num_distinct <= max_words else min_count
        num_tokens = num_tokens + bin_tokens
        num_distinct = num_distinct + words
    is_word = length("word") > 0
    frequent = counts.filter((col("count") >= min_count) | ~is_word).orderBy(
        is_word, desc("count"), "word"
    )
    table = (
        frequent.limit(max_words + 1).toArrow()
        if num_tokens
        else pa.table({"word": [_END_TOKEN], "count": [0]})
    )
    words, word_counts = table.sort_by("word").columns
    return (
        num_tokens,
        num_distinct,
        _Vocabulary(
            words.combine_chunks().cast(pa.large_binary()), word_counts.to_numpy()
        ),
    )


def _train_partition(
    vocabulary: _Vocabulary, maxent: MaxEnt, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    return maxent.update_from(
        vocabulary.encode(texts)[:2]
        for (texts,) in slice_record_batches(batches, _SLICE_BYTES)
    )


def _compute_partial_scores(
    vocabulary: _Vocabulary, maxent: MaxEnt, texts: pa.Array
) -> pa.Array:
    """Compute the score components that do not depend on rare-word counts."""
    tokens, offsets, rare_words = vocabulary.encode(texts)
    text_indices = parent_indices(offsets)
    return to_struct_array(
        n_tokens=np.diff(offsets),
        n_known=np.bincount(
            text_indices[np.append(vocabulary.counts > 0, False)[tokens]],
            minlength=len(texts),
        ),
        log_counts=np.bincount(
            text_indices, np.append(np.log10(vocabulary.counts + SMOOTHING), 0)[tokens]
        ),
        lift=maxent.lifts(tokens, offsets),
        rare=rare_words,
    )
