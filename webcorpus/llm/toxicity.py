"""Toxicity scoring with a factorization machine over hashed terms.

Terms are words and word prefixes, which act as stems and generalize to unseen suffixes. Each term has a linear weight
and latent factors for pairwise interactions, so the model can learn that an insult is toxic alongside a group mention
even if neither is toxic alone. A term's feature value is the square root of its relative frequency, which normalizes
for text length. Terms significantly associated with one label are scaled up by their log count ratio.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from webcorpus.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    flatten_lists,
    mix64,
    parent_indices,
    concat_ranges,
)
from webcorpus.llm.batches import (
    MEGABYTE,
    fit_by_averaging,
    slice_record_batches,
    sliced_udf,
)
from webcorpus.llm.factorization import (
    SparseRows,
    train_epoch,
    init_weights,
    predict_proba,
)
from webcorpus.llm.frames import text_or_empty, with_struct_fields
from webcorpus.llm.words import ALPHANUMERIC, Words
from webcorpus.operators.frames import broadcast_if_small
from webcorpus.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7
PASSAGE_WORDS = 500

_TERM_BITS = 22
_STEM_BYTES = (4, 5, 6, 7)
# The G statistic that about 1 in 2,000 terms reaches by chance, and the initial linear weight of terms that reach it.
_SIGNIFICANCE_THRESHOLD = 12.0
_INITIAL_WEIGHT = 2.0
_DEDUP_SHINGLE_WORDS = 5
# Approximate minimum number of examples that a task processes per pass.
_MIN_EXAMPLES = 16_000


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    Larger label sets are downsampled to about `max_labels` by a hash of doc_id. The vocabulary combines the top
    `telling_terms` by G statistic with the top `frequent_terms` by frequency, which may matter only in interactions.
    Tasks of about `examples_per_task` examples train in parallel for `passes` rounds, with weights averaged after each.
    """

    max_labels: int = 400_000
    telling_terms: int = 4096
    frequent_terms: int = 1024
    factors: int = 8
    passes: int = 3
    examples_per_task: int = 10_000


@dataclass(frozen=True)
class _Vocabulary:
    """The model's term hashes and the scale factor applied to each term's feature value."""

    hashes: np.ndarray
    scales: np.ndarray

    def rows(self, words: Words) -> SparseRows:
        key_arrays = []
        for text_indices, hashes in _hash_terms(words):
            features = self._features[hashes]
            in_vocab = np.flatnonzero(features >= 0)
            key_arrays.append(text_indices[in_vocab] << _TERM_BITS | features[in_vocab])
        keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
        text_indices = keys >> _TERM_BITS
        features = keys & ((1 << _TERM_BITS) - 1)
        values = (
            np.sqrt(counts / words.counts[text_indices]) * self.scales[features]
        ).astype(np.float32)
        return SparseRows(
            features,
            values,
            np.searchsorted(text_indices, np.arange(len(words.bounds))),
        )

    @cached_property
    def _features(self) -> np.ndarray:
        features = np.full(1 << _TERM_BITS, -1, np.int32)
        features[self.hashes] = np.arange(len(self.hashes))
        return features


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier whose size is determined by its `Training` hyperparameters."""

    terms: _Vocabulary
    weights: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, config: Training = Training()
    ) -> "ToxicityModel":
        """Train on the documents in `labels` (`doc_id`, `toxic` as 0 or 1), using only their text as input.

        Null labels and ids are ignored, and conflicting labels resolve to 1. Exact and most near duplicates count once,
        so incidental words in a heavily duplicated text do not appear predictive. Without labels, every score is 0.5.
        """
        examples = _build_training_examples(docs, labels, config.max_labels)
        num_examples, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
        terms, polarities = _select_terms(examples, config)
        vectorize = sliced_udf(
            partial(_vectorize, terms), "features array<int>, values array<float>"
        )
        vectors = materialize(
            with_struct_fields(examples, vectorize("text")).drop("text")
        )
        weights = init_weights(
            _INITIAL_WEIGHT * polarities,
            np.log((num_toxic + 1) / (num_examples - num_toxic + 1)),
            config.factors,
        )
        num_tasks = num_examples // config.examples_per_task + 1
        repeats = _MIN_EXAMPLES * num_tasks // max(num_examples, 64) + 1
        return cls(
            terms,
            fit_by_averaging(
                vectors.coalesce(num_tasks),
                weights,
                _train_partition,
                config.passes,
                repeats,
            ),
        )

    def score(self, text: Column) -> Column:
        """Return the probability that each full text is toxic. A null or empty text gets the model's prior.

        A text of `PASSAGE_WORDS` words or more gets its maximum passage score, so benign content elsewhere cannot dilute it.
        """
        return sliced_udf(partial(_score, self.terms, self.weights), "double")(text)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add or replace the `score` and `predicted` (1 or 0) columns. Every row is retained and scored independently."""
    scored = with_struct_fields(
        docs, struct(model.score(text_or_empty()).alias("score"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the rows that `with_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(model.score(text_or_empty()) < threshold)


def _hash_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of term occurrences, first for whole words, then for each prefix length."""
    text_indices = words.owners
    prefixes = words.beginnings()
    lengths = words.lengths
    yield text_indices, (words.hashes() >> 64 - _TERM_BITS).view(np.int64)
    for size in _STEM_BYTES:
        long_words = np.flatnonzero(lengths >= size)
        text_indices = text_indices[long_words]
        prefixes = prefixes[long_words]
        lengths = lengths[long_words]
        yield text_indices, (
            mix64(prefixes & np.uint64((1 << 8 * size) - 1)) >> 64 - _TERM_BITS
        ).view(np.int64)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample, deduplicate and materialize labeled examples as `text` and `toxic` columns."""
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    is_sampled = (
        pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1))) < max_labels
    )
    sampled = (
        valid_labels.filter(is_sampled)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast_if_small(materialize(sampled)), "doc_id"
    )
    keyed = texts.withColumn(
        "family", sliced_udf(_compute_minhash_key, "bigint")("text")
    )
    return materialize(
        keyed.groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .select("text", "toxic")
    )


def _compute_minhash_key(texts: pa.Array) -> pa.Array:
    """Combine two MinHash values into one key that near duplicates are likely to share."""
    shingles, offsets = Words.of(texts, ALPHANUMERIC).shingles(_DEDUP_SHINGLE_WORDS)
    min_hashes = np.minimum.reduceat(shingles, offsets[:-1])
    max_hashes = np.maximum.reduceat(shingles, offsets[:-1])
    return pa.array((mix64(min_hashes) + max_hashes).view(np.int64))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in toxic and clean texts, per batch slice."""
    for texts, labels in slice_record_batches(batches, 2 * MEGABYTE):
        key_arrays = [
            hashes << 32 | text_indices
            for text_indices, hashes in _hash_terms(Words.of(texts, ALPHANUMERIC))
        ]
        keys, _ = np.unique(np.concatenate(key_arrays), return_counts=True)
        terms, counts = np.unique(keys >> 32, return_counts=True)
        is_toxic = labels.to_numpy(zero_copy_only=False)[keys & 0xFFFFFFFF]
        toxic_counts = np.add.reduceat(
            is_toxic, np.cumsum(counts) - counts, dtype=np.int64
        )
        yield pa.record_batch(
            {"term": terms, "toxic": toxic_counts, "clean": counts - toxic_counts}
        )


def _select_terms(
    examples: DataFrame, config: Training
) -> tuple[_Vocabulary, np.ndarray]:
    """Return the vocabulary and each term's polarity: 1 for toxic, -1 for clean, 0 if not significant."""
    partial_counts = examples.mapInArrow(
        _count_terms, "term bigint, toxic bigint, clean bigint"
    )
    counts = materialize(
        partial_counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    total_toxic, total_clean = (
        (total or 0) + 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_share = total_toxic / (total_toxic + total_clean)
    toxic = col("toxic")
    clean = col("clean")

    def g_component(observed: Column, expected_share: float) -> Column:
        return (
            2
            * observed
            * log(greatest(observed, lit(1)) / ((toxic + clean) * expected_share))
        )

    term_stats = counts.select(
        "term",
        (toxic + clean).alias("texts"),
        (g_component(toxic, toxic_share) + g_component(clean, 1 - toxic_share)).alias(
            "evidence"
        ),
        log((toxic / toxic_share + 1) / (clean / (1 - toxic_share) + 1)).alias("ratio"),
    )
    discriminative = term_stats.orderBy(desc("evidence"), "term").limit(
        config.telling_terms
    )
    frequent = term_stats.orderBy(desc("texts"), "term").limit(config.frequent_terms)
    selected = discriminative.union(frequent).distinct().toArrow().sort_by("term")
    log_ratios = selected["ratio"].to_numpy() * (
        selected["evidence"].to_numpy() >= _SIGNIFICANCE_THRESHOLD
    )
    return _Vocabulary(selected["term"].to_numpy(), 1 + np.abs(log_ratios)), np.sign(
        log_ratios
    )


def _vectorize(terms: _Vocabulary, texts: pa.Array) -> pa.Array:
    rows = terms.rows(Words.of(texts, ALPHANUMERIC))
    features = to_list_array(rows.features.astype(np.int32), rows.bounds)
    return to_struct_array(
        features=features, values=to_list_array(rows.values, rows.bounds)
    )


def _train_partition(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    def decode_batch(batch: pa.RecordBatch) -> tuple[SparseRows, np.ndarray]:
        (features, offsets), (values, _) = flatten_lists(
            batch["features"]
        ), flatten_lists(batch["values"])
        return SparseRows(features.astype(np.int64), values, offsets), batch[
            "toxic"
        ].to_numpy(zero_copy_only=False)

    return train_epoch(weights, map(decode_batch, batches))


def _score(terms: _Vocabulary, weights: np.ndarray, texts: pa.Array) -> pa.Array:
    """Score texts, splitting long ones into even passages in two ways so a span broken by one is usually intact in the other."""
    words = Words.of(texts, ALPHANUMERIC)

    def max_passage_score(passage_counts: np.ndarray) -> np.ndarray:
        offsets = sizes_to_offsets(passage_counts)
        text_indices = parent_indices(offsets)
        passage_indices = concat_ranges(np.zeros_like(passage_counts), passage_counts)
        starts = (
            words.bounds[text_indices]
            + passage_indices
            * words.counts[text_indices]
            // passage_counts[text_indices]
        )
        rows = terms.rows(replace(words, bounds=np.append(starts, words.bounds[-1])))
        return np.maximum.reduceat(predict_proba(weights, rows), offsets[:-1])

    passage_counts = words.counts // PASSAGE_WORDS + 1
    return pa.array(
        np.maximum(
            max_passage_score(passage_counts),
            max_passage_score(passage_counts + (passage_counts > 1)),
        )
    )
