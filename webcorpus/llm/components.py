"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from webcorpus.operators.frames import lookup_join
from webcorpus.sources.scratch import materialize

_STARS_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root `node` to `root`, its component's minimum id, given materialized edges (two id columns).

    Each task contracts its edges into star graphs. Pointer jumping, repartitioning by node and contraction then repeat
    until the stars are disjoint. A large component is never shuffled to a single task by its root, and no task buffers
    much more than `links_per_task` edges at a time.
    """
    num_partitions = edges.count() // links_per_task + 1
    contract = partial(_contract_batches, links_per_task)
    stars = materialize(
        edges.coalesce(num_partitions).mapInArrow(contract, _STARS_SCHEMA)
    )
    while not _are_disjoint(stars):
        parents = stars.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("parent")
        )
        shortcuts = lookup_join(stars, parents, ["root"]).select(
            "node", coalesce("parent", "root")
        )
        stars = materialize(
            shortcuts.repartition(num_partitions, "node")
            .sortWithinPartitions("node")
            .mapInArrow(contract, _STARS_SCHEMA)
        )
    return stars


def _are_disjoint(stars: DataFrame) -> bool:
    """Return whether every node id and root id maps to exactly one root."""
    ids = stars.select(explode(array("node", "root")).alias("id"), "root")
    return (
        ids.groupBy("id")
        .agg((F.min("root") < F.max("root")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )


def _contract_batches(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(
            np.array([column.to_numpy() for column in batch.columns], np.int64)
        )
        if sum(chunk.shape[1] for chunk in buffer) >= 2 * limit:
            yield _contract_to_stars(np.hstack(buffer))
            # Carry over the last edge in case the next batch has more edges for the same node.
            buffer = [buffer[-1][:, -1:]]
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
        nodes != nodes[roots]
    )
