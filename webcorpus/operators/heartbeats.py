"""Detect gaps in the monitor's heartbeats.

Events are pre-aggregated per cluster and time bucket before any per-cluster window is applied, so window partition
size depends on the cluster's lifetime rather than its event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    lag,
    lit,
    when,
)

from webcorpus.functions.basics import coalesce_false, coalesce_zero
from webcorpus.functions.times import MINUTE, period_index, seconds_between
from webcorpus.operators.events import is_heartbeat

HEARTBEAT_TIMEOUT = 10 * MINUTE

_SLOT_SECONDS = 10


def _timeline_window(*extra_order_cols: Column) -> WindowSpec:
    return Window.partitionBy("cluster_name").orderBy("period", *extra_order_cols)


def _aggregate_heartbeat_slots(events: DataFrame, period_seconds: int) -> DataFrame:
    """Compute the heartbeat count, first and last heartbeat, and longest gap per cluster, period and slot.

    Non-heartbeat events are aggregated into one row per cluster and period, with a null slot.
    """
    slot_keys = ["cluster_name", "period", "slot"]
    heartbeat_ts = when(is_heartbeat(), col("ts"))
    time_cols = {
        "period": period_index("ts", period_seconds),
        "slot": period_index(heartbeat_ts, _SLOT_SECONDS),
        "beat": heartbeat_ts,
    }
    return (
        events.withColumns(time_cols)
        .groupBy(*slot_keys, "beat")
        .agg(count_distinct(when(is_heartbeat(), col("event_id"))).alias("beats"))
        .withColumn(
            "gap",
            seconds_between(
                lag("beat").over(Window.partitionBy(*slot_keys).orderBy("beat")), "beat"
            ),
        )
        .groupBy(*slot_keys)
        .agg(
            F.sum("beats").alias("beats"),
            F.min("beat").alias("first_beat"),
            F.max("beat").alias("last_beat"),
            F.max("gap").alias("gap"),
        )
    )


def compute_heartbeat_reliability(
    events: DataFrame, period_seconds: int = HEARTBEAT_TIMEOUT
) -> DataFrame:
    """Compute each cluster's heartbeat count, missed periods, longest run of missed periods and longest gap."""
    period = col("period")
    has_heartbeat = col("beats") > 0
    cluster_window = _timeline_window(asc_nulls_last("slot"))
    preceding_window = cluster_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_heartbeat_period = coalesce(
        F.max(when(has_heartbeat, period)).over(preceding_window),
        F.min(period).over(cluster_window) - 1,
    )
    gap = greatest(
        "gap", seconds_between(F.max("last_beat").over(preceding_window), "first_beat")
    )
    total_periods = F.max(period) - F.min(period) + 1
    periods_since_heartbeat = col("periods_on")
    return (
        _aggregate_heartbeat_slots(events, period_seconds)
        .withColumns({"periods_on": period - prev_heartbeat_period, "gap": gap})
        .groupBy("cluster_name")
        .agg(
            F.sum("beats").alias("heartbeats"),
            total_periods.alias("periods"),
            (
                total_periods - count_if(has_heartbeat & (periods_since_heartbeat > 0))
            ).alias("missed_periods"),
            F.max(periods_since_heartbeat - has_heartbeat.cast("int")).alias(
                "longest_missed_run"
            ),
            when(F.sum("beats") > 1, coalesce_zero(F.max("gap"))).alias(
                "longest_gap_s"
            ),
        )
    )


def combine_beat_summaries(
    summaries: DataFrame, per: Sequence[str] = ("cluster_name", "period")
) -> DataFrame:
    """Merge partial `summarize_heartbeats` results into one row per cluster and period, or per cluster."""
    return summaries.groupBy(*per).agg(
        *(F.min(name).alias(name) for name in ("first_ts", "first_beat")),
        *(F.max(name).alias(name) for name in ("last_ts", "last_beat", "last_down")),
    )


def summarize_heartbeats(
    events: DataFrame, timeout_seconds: int = HEARTBEAT_TIMEOUT
) -> DataFrame:
    """Return the first and last event and heartbeat times, and the last `node_down` time, per cluster and period.

    Periods are `timeout_seconds` long. A gap exceeding the timeout cannot fit within a single period, so these
    summaries are sufficient for `find_closed_gaps`.
    """
    ts = col("ts")
    heartbeat_ts = when(is_heartbeat(), col("ts"))
    time_cols = {
        "first_ts": ts,
        "last_ts": ts,
        "first_beat": heartbeat_ts,
        "last_beat": heartbeat_ts,
    }
    time_cols["last_down"] = when(col("kind") == "node_down", ts)
    return combine_beat_summaries(
        events.withColumns({"period": period_index(ts, timeout_seconds), **time_cols})
    )


def find_closed_gaps(
    summaries: DataFrame, timeout_seconds: int = HEARTBEAT_TIMEOUT
) -> DataFrame:
    """Find gaps exceeding the timeout between a heartbeat (or a cluster's first event) and the next heartbeat.

    If the summaries omit a cluster's earlier history, `mark_before` holds the last heartbeat (or the first event)
    from that history.
    """
    preceding_window = _timeline_window().rowsBetween(Window.unboundedPreceding, -1)
    gap_start = coalesce(
        F.max("last_beat").over(preceding_window),
        "mark_before",
        F.min("first_ts").over(_timeline_window()),
    )
    gaps = summaries.select(
        "cluster_name",
        gap_start.alias("silent_from"),
        col("first_beat").alias("resumed_at"),
    )
    return _filter_long_gaps(gaps, col("resumed_at"), lit(False), timeout_seconds)


def find_trailing_gaps(
    summaries: DataFrame,
    timeout_seconds: int = HEARTBEAT_TIMEOUT,
    shutdown_grace_seconds: int = 0,
) -> DataFrame:
    """Find gaps exceeding the timeout after each cluster's last heartbeat, or its first event if it has no heartbeat.

    A gap ends at the latest event across all clusters. If a cluster's last event is within `shutdown_grace_seconds`
    after a `node_down`, the cluster is flagged as `shut_down` and its gap ends at that last event instead.
    """
    max_event_ts = summaries.agg(F.max("last_ts").cast("string")).first()[0]
    is_shut_down = coalesce_false(
        seconds_between("last_down", "last_ts") <= shutdown_grace_seconds
    )
    gap_end = when(is_shut_down, col("last_ts")).otherwise(
        lit(max_event_ts).cast("timestamp_ntz")
    )
    gap_bounds = {
        "silent_from": coalesce("last_beat", "first_ts"),
        "resumed_at": lit(None).cast("timestamp_ntz"),
    }
    clusters = combine_beat_summaries(summaries, ["cluster_name"])
    return _filter_long_gaps(
        clusters.withColumns(gap_bounds), gap_end, is_shut_down, timeout_seconds
    )


def _filter_long_gaps(
    gaps: DataFrame, gap_end: Column, is_shut_down: Column, timeout_seconds: int
) -> DataFrame:
    duration = seconds_between("silent_from", gap_end).alias("silent_s")
    gaps_with_duration = gaps.select(
        "cluster_name",
        "silent_from",
        "resumed_at",
        duration,
        is_shut_down.alias("shut_down"),
    )
    return gaps_with_duration.filter(col("silent_s") > timeout_seconds)
