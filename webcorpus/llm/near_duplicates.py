"""Cluster near-duplicate documents using BagMinHash LSH bands and exact weighted Jaccard similarity.

1. A single scan computes each document's digest and LSH buckets. Exact duplicates collapse into one document.
2. Each bucket compares one member, its pivot, with the others. This resolves a near-duplicate group in linear time.
3. A bucket stays active while its members span multiple clusters, with new pivots chosen in each iteration. Only
   members of different clusters are compared, and the pivot is then removed, so no edge between clusters is missed.
4. Documents that only share a passage would keep an oversized bucket active. Its members are rebucketed by their
   rarest shingles, which loses no matches and separates pairs that cannot reach the threshold.

Buckets are only aggregated and joined, never collected into a single task, and nothing is capped.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sha2,
    shiftleft,
    struct,
    unhex,
    when,
    xxhash64,
)

from webcorpus.llm.arrays import to_list_array, to_struct_array, mix64
from webcorpus.llm.bag_minhash import Bags
from webcorpus.llm.batches import sliced_udf
from webcorpus.llm.components import connected_components
from webcorpus.llm.frames import text_or_empty, with_struct_fields
from webcorpus.llm.rare_shingles import assign_rare_shingle_buckets
from webcorpus.operators.frames import broadcast_if_small, lookup_join
from webcorpus.sources.scratch import materialize

_PIVOT_GROWTH_FACTOR = 16
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near duplicates if their multisets of `shingle_words`-word shingles reach weighted Jaccard `threshold`.

    Texts are compared if their signatures match in any of `bands` bands of `band_size` components. With the defaults,
    the false negative rate at the threshold is 3 in a million. A bucket with more than `crowd` members is oversized.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    crowd: int = 32


def weighted_jaccard(
    text: Column, other: Column, shingle_words: int = SimilarityConfig.shingle_words
) -> Column:
    """Return the weighted Jaccard similarity of two texts' shingles: sum(min counts) / sum(max counts)."""

    def compute_similarities(texts: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(
            Bags.of(texts, shingle_words).similarities(Bags.of(others, shingle_words))
        )

    return sliced_udf(compute_similarities, "double")(text, other)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest doc_id in its connected component of near duplicates.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts form one cluster. Rows sharing a
    doc_id are one document, linked to the near duplicates of any of its texts. Rows with a null doc_id are never
    compared and get a null class_id. Other columns are ignored.
    """
    sketches, roots = _build_clusters(docs, similarity)
    return _with_cluster_ids(sketches.select("doc_id"), roots)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per `cluster_near_duplicates` cluster: the smallest by doc_id, then by text.

    All rows with a null doc_id are kept.
    """
    sketches, roots = _build_clusters(docs, similarity)
    dropped_ids = roots.select(col("node").alias("doc_id"))
    repeated_ids = (
        sketches.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    ids_to_deduplicate = materialize(
        repeated_ids.join(dropped_ids, "doc_id", "left_anti")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_by_ids(dropped_ids.union(ids_to_deduplicate), "left_anti")
    if ids_to_deduplicate.isEmpty():
        return unique_docs
    min_text_row = min_by(struct("*"), text_or_empty()).alias("row")
    return unique_docs.union(
        filter_by_ids(ids_to_deduplicate, "left_semi")
        .groupBy("doc_id")
        .agg(min_text_row)
        .select("row.*")
    )


def _build_clusters(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return a materialized sketch of each row and the `connected_components` of the duplicate graph."""
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sketch_udf = sliced_udf(
        partial(_compute_sketches, similarity), "size bigint, buckets array<bigint>"
    )
    hashed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    sketches = materialize(
        with_struct_fields(hashed_texts, sketch_udf("text")).drop("text")
    )

    keyed_sketches = sketches.filter(col("doc_id").isNotNull())
    digest_groups = keyed_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("root"), F.max("doc_id").alias("last")
    )
    exact_duplicates = lookup_join(
        keyed_sketches, digest_groups.filter("root < last"), ["digest"], "inner"
    ).filter("doc_id > root")
    roots = materialize(exact_duplicates.select(col("doc_id").alias("node"), "root"))

    members = materialize(_get_initial_candidates(keyed_sketches, similarity))
    candidate_texts = materialize(
        _get_member_texts(
            materialize(members.select("doc_id").distinct()), texts
        ).distinct()
    )
    for iteration in count():
        edges = materialize(
            _verify_candidate_pairs(
                members,
                (
                    _get_member_texts(members, candidate_texts)
                    if iteration
                    else candidate_texts
                ),
                similarity,
            )
        )
        roots = connected_components(roots.union(edges))
        remaining = _with_cluster_ids(
            members.filter("NOT pivot").select("bucket", "doc_id", "size", "reach"),
            roots,
        )
        members = materialize(
            _get_next_candidates(
                remaining, _PIVOT_GROWTH_FACTOR**iteration - 1, similarity
            )
        )
        max_bucket_size = members.agg(F.max("members")).first()[0]
        if max_bucket_size is None:
            return sketches, roots
        if iteration == 0 and max_bucket_size > similarity.crowd:
            members = materialize(
                _get_next_candidates(
                    _rebucket_by_rare_shingles(members, candidate_texts, similarity),
                    0,
                    similarity,
                )
            )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    bags = Bags.of(texts, similarity.shingle_words)
    bands = bags.signatures(similarity.bands * similarity.band_size).reshape(
        -1, similarity.band_size
    )
    buckets = mix64(np.arange(len(bands)) % similarity.bands)
    for components in bands.view(np.uint64).T:
        buckets = mix64(buckets + components)
    offsets = similarity.bands * np.arange(len(texts) + 1)
    return to_struct_array(
        size=bags.sizes, buckets=to_list_array(buckets.view(np.int64), offsets)
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )


def _with_cluster_ids(df: DataFrame, roots: DataFrame) -> DataFrame:
    root_lookup = broadcast_if_small(roots.withColumnRenamed("node", "doc_id"))
    return (
        df.join(root_lookup, "doc_id", "left")
        .withColumn("class_id", coalesce("root", "doc_id"))
        .drop("root")
    )


def _get_initial_candidates(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets with multiple texts. `reach` is the largest bag size that a member can match."""
    unique_sketches = sketches.groupBy("digest", "size", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    members = unique_sketches.select(
        explode("buckets").alias("bucket"), "doc_id", "size"
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return lookup_join(
        members, bucket_stats.filter("first < last"), ["bucket"], "inner"
    ).select(
        *members.columns,
        (col("size") / similarity.threshold + _ROUNDING_TOLERANCE).alias("reach"),
        col("doc_id").alias("class_id"),
        (col("doc_id") == col("first")).alias("pivot"),
    )


def _get_next_candidates(
    members: DataFrame, num_pivots: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets that are still active, with pivots flagged.

    A bucket is resolved once all members outside its largest cluster have been pivots. Small buckets use them all at
    once. Oversized buckets sample about `num_pivots` of them, plus the most representative member, as a heuristic for
    connecting the rest.
    """
    pivot_score = shiftleft(floor(col("reach") / col("size") * 4096), 32) + F.hash(
        "doc_id"
    )
    cluster_stats = members.groupBy("bucket", "class_id").agg(
        F.count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.max(pivot_score).alias("top"),
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.sum("n").alias("members"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.max(struct("n", "class_id"))["class_id"].alias("largest_class"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("widest_reach"),
        F.max("top").alias("top"),
    )
    outside_largest = col("class_id") != col("largest_class")
    is_sampled = (
        pmod(xxhash64("doc_id", lit(num_pivots)), col("outsiders")) < num_pivots
    )
    is_pivot = when(col("members") <= similarity.crowd, outside_largest).otherwise(
        (pivot_score == col("top")) | outside_largest & is_sampled
    )
    return (
        lookup_join(members, bucket_stats.filter("outsiders > 0"), ["bucket"], "inner")
        .filter("reach >= least_size AND size <= widest_reach")
        .select(
            "bucket",
            "doc_id",
            "size",
            "reach",
            "class_id",
            "members",
            is_pivot.alias("pivot"),
        )
    )


def _rebucket_by_rare_shingles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split oversized buckets with `assign_rare_shingle_buckets`, bounding `reach` by the remaining shingle count."""
    is_oversized = col("members") > similarity.crowd
    threshold = similarity.threshold
    docs_to_rebucket = materialize(
        members.filter(is_oversized).select("doc_id", "class_id").distinct()
    )
    member_texts = materialize(
        texts.join(broadcast_if_small(docs_to_rebucket), "doc_id")
    )
    rebucketed = assign_rare_shingle_buckets(
        member_texts, threshold, similarity.shingle_words, similarity.crowd
    )
    bounded = rebucketed.withColumn(
        "reach", col("left") * (1 + 1 / threshold) - col("size") + _ROUNDING_TOLERANCE
    )
    columns = ["bucket", "doc_id", "size", "reach", "class_id"]
    return (
        members.filter(~is_oversized)
        .select(columns)
        .union(bounded.filter(f"reach >= size * {threshold}").select(columns))
    )


def _verify_candidate_pairs(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each pivot with the members of other clusters in its buckets, and return the matching pairs."""
    pivots = members.filter("pivot").select(
        "bucket",
        *(
            col(name).alias(f"pivot_{name}")
            for name in ("doc_id", "class_id", "size", "reach")
        ),
    )
    pairs = (
        members.join(pivots, "bucket")
        .filter(
            "class_id != pivot_class_id AND size <= pivot_reach AND pivot_size <= reach"
        )
        .groupBy(
            least("doc_id", "pivot_doc_id").alias("low"),
            greatest("doc_id", "pivot_doc_id").alias("high"),
        )
        .agg(F.min("pivot_doc_id").alias("pivot_id"))
        .selectExpr("pivot_id", "if(pivot_id = low, high, low) AS doc_id")
    )
    # Join the pivot text last so it is not shuffled once per pair, and so a skewed pivot key is split according to
    # the byte size of its candidates' texts.
    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("pivot_id", "pivot_text"), "pivot_id"
    )
    jaccard = weighted_jaccard(col("text"), col("pivot_text"), similarity.shingle_words)
    return text_pairs.filter(jaccard >= similarity.threshold).select(
        "doc_id", "pivot_id"
    )
