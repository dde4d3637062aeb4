"""Bucketing by rare shingles, so that every pair of similar bags shares a bucket (prefix filtering; Xiao et al., 2008).

Shingles are ordered globally, rarest first. The overlap of two bags is bounded by the suffix starting at their first
shared shingle. Bags of sizes a and b are similar if their overlap reaches t / (1 + t) * (a + b), so a bag only needs
buckets for shingles whose suffix size is at least t * a. Widely quoted passages sort too late to be in this prefix.

Any ordering gives exact results. A fixed-size frequency sketch identifies the definitely unique shingles and the very
frequent ones, and orders the latter. Only the remaining shingles are shuffled for counting.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline

from webcorpus.llm.arrays import to_list_array, to_struct_array, sizes_to_offsets
from webcorpus.llm.bag_minhash import Bags
from webcorpus.llm.batches import slice_record_batches, sliced_udf, sum_over_tasks
from webcorpus.operators.frames import lookup_join
from webcorpus.sources.scratch import materialize

TALLY_CELLS = 1 << 21

_TEXTS_PER_TASK = 50_000
_CANDIDATE_SHINGLES_SCHEMA = "array<struct<bucket: bigint, size: bigint, weight: bigint, frequent: boolean, frequent_left: bigint>>"


def assign_rare_shingle_buckets(
    texts: DataFrame, threshold: float, width: int, frequent_from: int
) -> DataFrame:
    """Return one row per bag and `bucket`, with the bag `size` and the suffix size `left`, given materialized rows of
    `doc_id`, `class_id` and `text`. Shingles that occur in only one cluster are skipped.
    """
    coalesced_df = texts.select("text").coalesce(texts.count() // _TEXTS_PER_TASK + 1)
    tally = sum_over_tasks(
        coalesced_df, partial(_count_document_frequencies, width), (TALLY_CELLS,)
    )
    candidates_udf = sliced_udf(
        partial(
            _list_candidate_shingles,
            width,
            threshold,
            tally,
            2 * np.median(tally) + frequent_from,
        ),
        _CANDIDATE_SHINGLES_SCHEMA,
    )
    shingles_df = materialize(
        texts.select("doc_id", "class_id", inline(candidates_udf("text")))
    )

    rare_df = shingles_df.filter("NOT frequent")
    is_cross_cluster = (F.min("class_id") < F.max("class_id")).alias("spread")
    shared_df = (
        rare_df.groupBy("bucket")
        .agg(count("*").alias("holders"), is_cross_cluster)
        .filter("spread")
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        desc("holders"), "bucket"
    )
    suffix_size = col("frequent_left") + F.sum("weight").over(frequency_window)
    columns = ["bucket", "doc_id", "class_id", "size"]
    rare_buckets_df = lookup_join(rare_df, shared_df, ["bucket"], "inner").select(
        *columns, suffix_size.alias("left")
    )
    return rare_buckets_df.union(
        shingles_df.filter("frequent").select(*columns, "frequent_left")
    )


def _hash_to_bins(bags: Bags, num_bins: int) -> np.ndarray:
    return (bags.shingles % np.uint64(num_bins)).view(np.int64)


def _count_document_frequencies(
    width: int, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Sum the document frequencies of the shingles in each hash bin."""
    tally = np.zeros(TALLY_CELLS)
    for (texts,) in slice_record_batches(batches):
        np.add.at(tally, _hash_to_bins(Bags.of(texts, width), len(tally)), 1.0)
    return tally


def _list_candidate_shingles(
    width: int,
    threshold: float,
    tally: np.ndarray,
    frequent_from: float,
    texts: pa.Array,
) -> pa.Array:
    """Return the shingles that may need a bucket, each with the total weight of the frequent shingles in its suffix."""
    bags = Bags.of(texts, width)
    doc_freqs = tally[_hash_to_bins(bags, len(tally))]
    order = np.lexsort((bags.shingles, -doc_freqs, bags.owners))
    text_indices = bags.owners[order]
    weights = bags.weights[order]
    doc_freqs = doc_freqs[order]
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    is_frequent = doc_freqs > frequent_from
    cumulative_weights = sizes_to_offsets(weights * is_frequent)
    frequent_left = cumulative_weights[1:] - cumulative_weights[offsets[text_indices]]
    max_suffix_sizes = np.where(
        is_frequent,
        frequent_left,
        np.bincount(text_indices, weights * (doc_freqs > 1))[text_indices],
    )
    fields = {
        "size": bags.sizes[text_indices],
        "weight": weights,
        "frequent": is_frequent,
        "frequent_left": frequent_left,
    }
    candidate_indices = np.flatnonzero(
        (doc_freqs > 1) & (max_suffix_sizes + 1 > threshold * fields["size"])
    )
    shingles = to_struct_array(bucket=bags.shingles[order].view(np.int64), **fields)
    return to_list_array(
        shingles.take(candidate_indices), np.searchsorted(candidate_indices, offsets)
    )
