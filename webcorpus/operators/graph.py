"""Iterative graph algorithms on edge tables with `source` and `target` columns.

State is checkpointed to shared storage between iterations. This truncates lineage, limits recomputation after an
executor failure to one step, and gives Spark accurate sizes for choosing between a broadcast and a shuffle join.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide, when

from webcorpus.operators.frames import lookup_join, union_by_name
from webcorpus.sources.scratch import ScratchTable, materialize

_LAYERS_PER_TABLE = 8
_STEPS_PER_CHECK = 5


def compute_hop_distances(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable `node` with its minimum `hops`, using breadth-first search with no depth limit.

    `start_nodes` must have a `node` column. Any other columns identify independent searches that run together.

    Web graphs have a few wide BFS layers and a long tail of small ones. Every few layers, a single search therefore
    prunes edges into visited nodes and removes those nodes from the working set, so that later iterations read only
    the unexplored part of the graph.
    """
    edges = materialize(
        edges.select("source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    )
    search_keys = [name for name in start_nodes.columns if name != "node"]
    initial_frontier = start_nodes.select(
        *search_keys, "node", lit(0).alias("hops")
    ).distinct()
    visited = ScratchTable(initial_frontier.sparkSession, initial_frontier.schema)
    settled_batches = []
    frontier = visited.add(initial_frontier)
    while not frontier.isEmpty():
        neighbors = frontier.join(edges, col("node") == col("source")).select(
            *search_keys, col("target").alias("node"), (col("hops") + 1).alias("hops")
        )
        visited_nodes = visited.read()
        if len(visited.pieces) == _LAYERS_PER_TABLE:
            visited = ScratchTable(
                initial_frontier.sparkSession, initial_frontier.schema
            )
            if search_keys:
                visited.add(visited_nodes)
            else:
                settled_batches.append(visited_nodes)
                edges = materialize(
                    edges.join(visited_nodes, col("target") == col("node"), "left_anti")
                )
        frontier = visited.add(
            neighbors.distinct().join(
                visited_nodes, [*search_keys, "node"], "left_anti"
            )
        )
    return union_by_name(*settled_batches, visited.read())


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute `in_degree` and `out_degree` per `node` from distinct edges. Self-loops add the node but no degree."""
    increment = (col("source") != col("target")).cast("bigint")
    endpoints = array(
        struct(
            col("source").alias("node"),
            lit(0).alias("entering"),
            increment.alias("leaving"),
        ),
        struct(
            col("target").alias("node"),
            increment.alias("entering"),
            lit(0).alias("leaving"),
        ),
    )
    return (
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg(F.sum("entering").alias("in_degree"), F.sum("leaving").alias("out_degree"))
    )


def _build_weighted_edges(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Assign each edge its `share` of the source node's weight and add a zero-weight self-loop to every node.

    The self-loops preserve every node and its previous weight in the output of each iteration.
    """
    source = col("node").alias("source")
    shares = nodes.select(source, try_divide(lit(damping), "out_degree").alias("share"))
    self_loops = nodes.select(
        source, col("node").alias("target"), lit(0.0).alias("share")
    )
    return union_by_name(
        edges.filter(col("source") != col("target")).join(shares, "source"), self_loops
    )


def _propagate_weights(weights: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    """Run one iteration, returning each node's new `weight` (1 plus incoming contributions) and its `previous` one."""
    weight = col("weight")
    is_self_loop = col("source") == col("target")
    return (
        lookup_join(
            weighted_edges,
            weights.select(col("node").alias("source"), weight),
            ["source"],
            "inner",
        )
        .groupBy(col("target").alias("node"))
        .agg(
            (1 + F.sum(weight * col("share"))).alias("weight"),
            F.max(when(is_self_loop, weight)).alias("previous"),
        )
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Extend `compute_degrees` with a PageRank `score`, within a relative error of `tolerance` for every node.

    PageRank is proportional to the solution w of `w = 1 + damping * (sum of incoming contributions)`, so dangling
    nodes need no global term. At each convergence check, contributions are rescaled so that an iteration loses as
    much weight as it adds, which removes the slowest-decaying error component.

    Convergence criterion: if an iteration changes no weight by more than `d * (1 + w / path_length_bound)`, where
    `path_length_bound` bounds the mean length of the paths contributing to a node, then every weight is within a
    relative error of 2d of the solution.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    edges = materialize(edges.select("source", "target").distinct())
    nodes = materialize(compute_degrees(edges))
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", lit(0.0))
    weighted_edges = materialize(_build_weighted_edges(edges, nodes, damping))

    weight = col("weight")
    previous = col("previous")
    inflow = weight - 1
    delta = F.abs(weight - previous)
    path_length_bound = (math.log(node_count) + 1 / (1 - damping)) / (1 - damping)
    metrics = [
        F.sum(weight),
        F.sum(previous - inflow),
        2 * F.max(delta / (1 + weight / path_length_bound)),
        F.sum(delta),
    ]
    weights = nodes.withColumn("weight", lit(1.0))
    min_residual = math.inf
    while True:
        for _ in range(_STEPS_PER_CHECK):
            weights = _propagate_weights(weights, weighted_edges)
        weights = materialize(weights)
        total_weight, lost_weight, error_bound, residual = weights.agg(*metrics).first()
        # Normalizing by the total weight, which has the same relative error, can double the error.
        if error_bound <= tolerance / (2 + tolerance):
            return nodes.join(
                weights.select("node", (weight / total_weight).alias("score")), "node"
            )
        # Unscaled iterations always converge, so rescale only while the residual keeps pace with them.
        if residual < min_residual * damping:
            weights = weights.withColumn(
                "weight", 1 + inflow * (node_count / lost_weight)
            )
            min_residual = residual
