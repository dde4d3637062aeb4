"""Compute the monitor's five-minute cluster metrics and evaluate alarms on them.

Events are pre-aggregated into two summaries: counts per cluster and period, and node lifecycles. Summaries from
different batches can be merged, so batch and streaming jobs share these operators. Windows run only over a cluster's
periods, so partition size depends on the time range rather than the event volume.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    format_string,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from webcorpus.functions.basics import coalesce_false, coalesce_zero
from webcorpus.functions.times import (
    DAY,
    MINUTE,
    add_seconds,
    period_index,
    period_start,
)
from webcorpus.operators.events import has_node, is_detection, is_exit, is_heartbeat
from webcorpus.operators.frames import lookup_join, union_by_name

METRIC_PERIOD = 5 * MINUTE
COUNTERS = ("heartbeats", "pods_processed", "ip_abuse")
CUMULATIVE_GAUGES = ("nodes", "nodes_tainted")
GAUGES = (*CUMULATIVE_GAUGES, "tainted_pct")
COMPARISONS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}


@dataclass(frozen=True)
class Alarm:
    """A threshold alarm on one metric. Within an alarm period, counters are summed and gauges use their last value."""

    name: str
    metric: str
    comparison: str
    threshold: float
    period_seconds: int

    def __post_init__(self) -> None:
        if self.metric not in COUNTERS + GAUGES or self.comparison not in COMPARISONS:
            raise ValueError(
                f"alarm {self.name}: cannot evaluate {self.metric} {self.comparison} {self.threshold}"
            )
        if self.period_seconds <= 0 or self.period_seconds % METRIC_PERIOD:
            raise ValueError(
                f"alarm {self.name}: the period must be a multiple of {METRIC_PERIOD} seconds"
            )

    def breached_by(self, value: Column) -> Column:
        """Return whether a metric value breaches the threshold. Nulls are treated as not breaching."""
        return coalesce_false(COMPARISONS[self.comparison](value, self.threshold))


# The monitor's standard alarms.
MONITOR_DOWN = Alarm("monitor-down", "heartbeats", "<", 1, 10 * MINUTE)
HIGH_ABUSE_RATE = Alarm("high-ip-abuse-rate", "ip_abuse", ">", 10, 10 * MINUTE)
TOO_MANY_TAINTED = Alarm("too-many-tainted-nodes", "tainted_pct", ">", 50, 5 * MINUTE)
ALARMS = (MONITOR_DOWN, HIGH_ABUSE_RATE, TOO_MANY_TAINTED)


def count_events_per_period(events: DataFrame) -> DataFrame:
    """Compute the counters for each cluster and period that has events. `events` must already be deduplicated."""
    return events.groupBy(
        "cluster_name", period_index("ts", METRIC_PERIOD).alias("period")
    ).agg(
        count_if(is_heartbeat()).alias("heartbeats"),
        count_if(is_exit()).alias("pods_processed"),
        count_if(is_detection()).alias("ip_abuse"),
    )


def metrics_to_deltas(metrics: DataFrame, is_baseline: Column) -> DataFrame:
    """Convert `compute_cluster_metrics` rows to deltas for recomputation. Only baseline rows keep gauge values."""
    baseline_gauges = (
        when(is_baseline, col(name)).alias(name) for name in CUMULATIVE_GAUGES
    )
    return metrics.select(
        "cluster_name",
        period_index("period_start", METRIC_PERIOD).alias("period"),
        *COUNTERS,
        *baseline_gauges,
    )


def combine_node_lives(lives: DataFrame) -> DataFrame:
    """Merge partial `get_node_lifecycles` results into one row per node."""
    min_timestamps = (
        F.min(name).alias(name) for name in ("seen_at", "tainted_at", "down_at")
    )
    return lives.groupBy("cluster_name", "node").agg(*min_timestamps)


def get_node_lifecycles(events: DataFrame) -> DataFrame:
    """Return when each node of each cluster was first seen, first flagged for abuse and first reported down."""
    ts = col("ts")
    node_events = events.filter(has_node()).select(
        "cluster_name",
        "node",
        ts.alias("seen_at"),
        when(is_detection(), ts).alias("tainted_at"),
        when(col("kind") == "node_down", ts).alias("down_at"),
    )
    return combine_node_lives(node_events)


def compute_node_deltas(lives: DataFrame) -> DataFrame:
    """Convert each node lifecycle into up to three deltas to the cluster's active and tainted node counts."""
    was_tainted = coalesce_false(
        col("tainted_at") <= coalesce("down_at", "tainted_at")
    ).cast("int")

    def build_delta(time_col: str, node_delta: int, tainted_delta: Column) -> Column:
        return struct(
            col(time_col).alias("at"),
            lit(node_delta).alias("nodes"),
            tainted_delta.alias("nodes_tainted"),
        )

    deltas = [
        build_delta("seen_at", 1, lit(0)),
        build_delta("tainted_at", 0, was_tainted),
        build_delta("down_at", -1, -was_tainted),
    ]
    return (
        lives.select("cluster_name", inline(array(*deltas)))
        .filter(col("at").isNotNull())
        .select(
            "cluster_name",
            period_index("at", METRIC_PERIOD).alias("period"),
            "nodes",
            "nodes_tainted",
        )
    )


def _cluster_window(time_col: str, *extra_partition_cols: str) -> WindowSpec:
    return Window.partitionBy("cluster_name", *extra_partition_cols).orderBy(time_col)


def compute_cluster_metrics(*deltas: DataFrame) -> DataFrame:
    """Compute counters and gauges for every period from a cluster's first delta to its last, including empty periods.

    Deltas come from `count_events_per_period` and `compute_node_deltas` and are summed per period. Gaps are split into
    one-day chunks and repartitioned before being filled, so an outlier timestamp does not cause task skew.
    """
    cluster_window = _cluster_window("period")
    periods_per_day = DAY // METRIC_PERIOD
    cumulative_window = cluster_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fill_end = coalesce(lead("period").over(cluster_window) - 1, col("period"))
    is_source_period = col("covered") == col("period")
    # Set the partition count explicitly: the chunks are tiny until filled, so AQE would otherwise coalesce them.
    num_partitions = deltas[0].sparkSession.sparkContext.defaultParallelism
    return (
        union_by_name(*deltas)
        .groupBy("cluster_name", "period")
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in COUNTERS + CUMULATIVE_GAUGES
            )
        )
        .withColumns(
            {
                "until": fill_end,
                **{
                    name: F.sum(name).over(cumulative_window)
                    for name in CUMULATIVE_GAUGES
                },
            }
        )
        .withColumn(
            "day_start", explode(sequence("period", "until", lit(periods_per_day)))
        )
        .repartition(
            num_partitions, "cluster_name", floor(col("day_start") / periods_per_day)
        )
        .withColumn("day_end", least("until", col("day_start") + periods_per_day - 1))
        .withColumn("covered", explode(sequence("day_start", "day_end")))
        .select(
            "cluster_name",
            period_start("covered", METRIC_PERIOD).alias("period_start"),
            *(
                when(is_source_period, col(name)).otherwise(0).alias(name)
                for name in COUNTERS
            ),
            *CUMULATIVE_GAUGES,
            try_divide(100 * col("nodes_tainted"), "nodes").alias("tainted_pct"),
        )
    )


def evaluate_alarms(metrics: DataFrame, alarms: Sequence[Alarm] = ALARMS) -> DataFrame:
    """Return one row per cluster, alarm and breaching period. `is_new` marks the first of consecutive breaches."""
    datapoints = [
        struct(
            lit(alarm.name).alias("alarm"),
            lit(alarm.metric in COUNTERS).alias("summed"),
            period_index("period_start", alarm.period_seconds).alias("period"),
            col(alarm.metric).cast("double").alias("reading"),
        )
        for alarm in alarms
    ]
    metric_value = when(col("summed"), F.sum("reading")).otherwise(
        max_by("reading", "period_start")
    )
    breach_start = coalesce(
        *(
            when(
                (col("alarm") == alarm.name) & alarm.breached_by(col("metric_value")),
                period_start("period", alarm.period_seconds),
            )
            for alarm in alarms
        )
    )
    is_consecutive = coalesce_false(
        lag("period").over(_cluster_window("period", "alarm")) == col("period") - 1
    )
    return (
        metrics.select("cluster_name", "period_start", inline(array(*datapoints)))
        .groupBy("cluster_name", "alarm", "summed", "period")
        .agg(metric_value.alias("metric_value"))
        .withColumn("period_start", breach_start)
        .filter(col("period_start").isNotNull())
        .select(
            "cluster_name",
            "alarm",
            "period_start",
            "metric_value",
            (~is_consecutive).alias("is_new"),
        )
    )


def build_alarm_notifications(breaches: DataFrame) -> DataFrame:
    """Build an admin notification for each new breach from `evaluate_alarms`."""
    message = format_string(
        "Alarm %s on cluster %s: the metric is %s",
        "alarm",
        "cluster_name",
        "metric_value",
    )
    return (
        breaches.filter("is_new")
        .drop("is_new")
        .withColumns({"recipient": lit("admin"), "message": message})
    )


def find_tainted_episodes(
    metrics: DataFrame, alarm: Alarm = TOO_MANY_TAINTED
) -> DataFrame:
    """Group consecutive periods with too many tainted nodes into episodes. `cleared_at` is null for ongoing ones."""
    episode_id = period_index("period_start", METRIC_PERIOD) - row_number().over(
        _cluster_window("period_start")
    )
    breaching_periods = metrics.filter(
        alarm.breached_by(col("tainted_pct"))
    ).withColumn("run", episode_id)
    episodes = breaching_periods.groupBy("cluster_name", "run").agg(
        F.min("period_start").alias("started_at"),
        count("*").alias("periods"),
        F.max("tainted_pct").alias("peak_pct"),
    )
    latest_periods = metrics.groupBy("cluster_name").agg(
        F.max("period_start").alias("last_period")
    )
    last_breaching_period = last_period_of_episode()
    cleared_at = when(
        last_breaching_period < col("last_period"),
        add_seconds(last_breaching_period, METRIC_PERIOD),
    )
    return (
        lookup_join(episodes, latest_periods, ["cluster_name"])
        .withColumn("cleared_at", cleared_at)
        .drop("run", "last_period")
    )


def last_period_of_episode() -> Column:
    """Return the start time of the last period of an episode from `find_tainted_episodes`."""
    return add_seconds("started_at", (col("periods") - 1) * METRIC_PERIOD)


def find_abuse_bursts(
    detections: DataFrame, alarm: Alarm = HIGH_ABUSE_RATE
) -> DataFrame:
    """Find periods in which a cluster's already deduplicated detections breach the alarm, with affected node counts."""
    start = period_start(period_index("ts", alarm.period_seconds), alarm.period_seconds)
    return (
        detections.groupBy("cluster_name", start.alias("period_start"))
        .agg(count("*").alias("detections"), count_distinct("node").alias("nodes"))
        .filter(alarm.breached_by(col("detections")))
    )
