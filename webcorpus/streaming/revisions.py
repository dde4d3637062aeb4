"""Incremental updates to the monitor tables, recomputed from the earliest event date in each micro-batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from webcorpus.functions.times import add_seconds, date_of, period_index, period_start
from webcorpus.operators import heartbeats, metrics
from webcorpus.operators.frames import lookup_join, union_by_name
from webcorpus.sources.outputs import collect_partition_values
from webcorpus.sources.versioned import VersionedTable
from webcorpus.streaming.state import (
    DatePartitionedTable,
    RecomputeScope,
    collect_dates_since,
)

# Sentinel partition for open heartbeat gaps. They grow as fleet-wide event time advances, so every batch rewrites it.
_OPEN_END_DATE = "9999-12-31"


def _start_of_period(ts: Column | str) -> Column:
    return period_start(period_index(ts, metrics.METRIC_PERIOD), metrics.METRIC_PERIOD)


def update_node_lifetimes(
    scope: RecomputeScope, events: DataFrame, table: VersionedTable
) -> DatePartitionedTable:
    """Merge the batch into the node lifecycle table, which is partitioned by the date of each node's last change."""
    nodes = DatePartitionedTable(
        table, date_of(greatest("seen_at", "tainted_at", "down_at"))
    )
    updates = metrics.get_node_lifecycles(events)
    dates = []
    if table.exists():
        (existing,) = nodes.stored(collect_dates_since(scope.clusters, "born_at"))
        matched = existing.join(updates, ["cluster_name", "node"], "left_semi")
        dates = collect_partition_values(
            union_by_name(
                matched, metrics.combine_node_lives(union_by_name(matched, updates))
            ),
            nodes.date_of_row,
        )
    nodes.merge(updates, metrics.combine_node_lives, dates, scope.batch)
    return nodes


def update_cluster_metrics(
    scope: RecomputeScope,
    counts: DataFrame,
    nodes: DatePartitionedTable,
    table: VersionedTable,
) -> DatePartitionedTable:
    """Add `counts` to the cluster metrics, using each cluster's last unaffected period as the gauge baseline."""
    metrics_table = DatePartitionedTable(table, date_of("period_start"))
    period_seconds = metrics.METRIC_PERIOD
    if not table.exists():
        metrics_table.replace(
            metrics.compute_cluster_metrics(
                counts, metrics.compute_node_deltas(*nodes.stored())
            ),
            [],
            scope.batch,
        )
        return metrics_table
    baseline_period = _start_of_period("ts_before")
    stale_from = coalesce(add_seconds(baseline_period, period_seconds), "revised_from")
    start = col("period_start")
    (existing,), (lifecycles,) = metrics_table.stored(scope.dates), nodes.stored(
        scope.dates
    )
    prior_metrics = scope.own(existing).filter(
        (start == baseline_period) | (start >= col("revised_from"))
    )
    node_deltas = scope.own(metrics.compute_node_deltas(lifecycles)).filter(
        period_start("period", period_seconds) >= col("revised_from")
    )
    recomputed = metrics.compute_cluster_metrics(
        counts,
        metrics.metrics_to_deltas(prior_metrics, start == baseline_period),
        node_deltas,
    )
    updates = (
        scope.own(recomputed).filter(start >= stale_from).select(*recomputed.columns)
    )
    scope.revise(
        metrics_table,
        start >= stale_from,
        updates,
        collect_dates_since(scope.clusters, stale_from),
    )
    return metrics_table


def recompute_tainted_episodes(
    scope: RecomputeScope,
    gauges: DatePartitionedTable,
    table: VersionedTable,
    alarm: metrics.Alarm,
) -> None:
    """Recompute tainted episodes from the start of the earliest episode that overlaps the recompute range."""
    episodes = DatePartitionedTable(table, date_of(metrics.last_period_of_episode()))
    if not table.exists():
        episodes.replace(
            metrics.find_tainted_episodes(*gauges.stored(), alarm), [], scope.batch
        )
        return
    baseline_period = _start_of_period(coalesce("ts_before", "revised_from"))
    is_stale = metrics.last_period_of_episode() >= baseline_period
    overlapping = scope.own(*episodes.stored(scope.dates)).filter(is_stale)
    candidate_starts = union_by_name(
        overlapping, scope.clusters.withColumn("started_at", baseline_period)
    )
    recompute_starts = candidate_starts.groupBy("cluster_name", "last_seen_at").agg(
        F.min("started_at").alias("restart")
    )
    cluster_metrics = lookup_join(
        *gauges.stored(collect_dates_since(recompute_starts, "restart")),
        recompute_starts,
        ["cluster_name"],
        "inner"
    )
    recomputed = metrics.find_tainted_episodes(
        cluster_metrics.filter("period_start >= restart"), alarm
    )
    scope.revise(episodes, is_stale, recomputed, scope.dates)


def recompute_heartbeat_gaps(
    scope: RecomputeScope,
    events: DataFrame,
    heartbeats_table: VersionedTable,
    table: VersionedTable,
    limit_seconds: int,
    shutdown_window: int,
) -> None:
    """Recompute the heartbeat gaps that end in the recompute range, and the trailing gap of every known cluster."""
    summaries = DatePartitionedTable(
        heartbeats_table, date_of(period_start("period", limit_seconds))
    )
    updates = heartbeats.summarize_heartbeats(events, limit_seconds)
    summaries.merge(
        updates, heartbeats.combine_beat_summaries, scope.batch_dates, scope.batch
    )
    dates = collect_dates_since(scope.clusters, "revised_from")
    closed_gaps = heartbeats.find_closed_gaps(
        scope.own(*summaries.stored(dates)).filter("first_ts >= revised_from"),
        limit_seconds,
    )
    gaps_table = DatePartitionedTable(
        table, coalesce(date_of("resumed_at"), date_of(lit(_OPEN_END_DATE)))
    )
    is_stale = col("resumed_at").isNull() | (col("resumed_at") >= col("revised_from"))
    gaps = union_by_name(
        closed_gaps,
        heartbeats.find_trailing_gaps(scope.days, limit_seconds, shutdown_window),
    )
    scope.revise(gaps_table, is_stale, gaps, [*dates, _OPEN_END_DATE])
