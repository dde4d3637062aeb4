"""Streaming jobs for the exit-code monitor.

Each job maintains a result table and returns it when the stream ends. Incrementally updated tables use event time and
accept arbitrarily late events, so their contents do not depend on arrival order, batch boundaries or restarts. Taint
orders trigger downstream actions, so they are append-only.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from webcorpus.functions.times import (
    DAY,
    MINUTE,
    add_seconds,
    date_of,
    period_index,
    period_start,
)
from webcorpus.operators import heartbeats, metrics
from webcorpus.operators.events import has_node, is_detection, is_exit
from webcorpus.operators.frames import union_by_name
from webcorpus.session import in_background
from webcorpus.sources.logs import EVENT_DATE, EventLog
from webcorpus.sources.outputs import Outputs, repartition_for_write
from webcorpus.sources.scratch import cached
from webcorpus.sources.tables import stream_table
from webcorpus.sources.versioned import Batch, create_empty_dataframe
from webcorpus.streaming.revisions import (
    recompute_tainted_episodes,
    update_cluster_metrics,
    update_node_lifetimes,
    recompute_heartbeat_gaps,
)
from webcorpus.streaming.runner import (
    BatchHandler,
    TriggerConfig,
    append_to_folder,
    for_each_batch,
)
from webcorpus.streaming.state import RecomputeScope

ALLOWED_LATENESS = 10 * MINUTE

_NODE_SALT_BUCKETS = 256


def _stream_monitor_events(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return stream_table(spark, data_dir, "monitor_events", pace.files_per_batch)


def _run_stream_to_table(
    table_name: str,
    stream: DataFrame,
    handler: BatchHandler,
    outputs: Outputs,
    pace: TriggerConfig,
) -> DataFrame:
    """Run the stream and return its result table, creating an empty one if no input file has ever arrived."""

    def process_cached_batch(events: DataFrame, batch: Batch) -> None:
        with cached(events):
            handler(events, batch)

    for_each_batch(table_name, stream, process_cached_batch, outputs, pace)
    if not outputs.table(table_name).exists():
        handler(
            create_empty_dataframe(outputs.spark, stream.schema), Batch("no input", 0)
        )
    return outputs.read(table_name).drop(EVENT_DATE)


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate the at-least-once event stream so that downstream readers can count rows directly.

    Duplicates are detected no matter how late they arrive. Appends to `event_log`, keeping all columns.
    """
    outputs = Outputs(spark, output)
    log = EventLog(outputs.table("event_log"))
    deduplicated = _run_stream_to_table(
        "event_log",
        _stream_monitor_events(spark, data_dir, pace),
        log.add,
        outputs,
        pace,
    )
    return deduplicated.select(
        "event_id", "execution_id", "cluster_name", "kind", "ts", "node", "exit_code"
    )


def exit_code_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the five-minute cluster metrics used by dashboards and alarms.

    Produces one row per cluster and period, including idle periods, with counts of heartbeats, pods, abuse detections,
    and present and tainted nodes. Maintains `metrics` and `nodes`, which has one row per node with its taint time.
    """
    outputs = Outputs(spark, output)
    log = EventLog(outputs.table("metric_log"))
    nodes_table = outputs.table("nodes")
    metrics_table = outputs.table("metrics")
    daily_table = outputs.table("metric_days")

    def process_batch(events: DataFrame, batch: Batch) -> None:
        with in_background(events.sparkSession, [partial(log.add, events, batch)]):
            scope = RecomputeScope(events, batch, daily_table)
            lifecycles = update_node_lifetimes(scope, events, nodes_table)
        update_cluster_metrics(
            scope,
            metrics.count_events_per_period(log.table.read_last_write()),
            lifecycles,
            metrics_table,
        )

    stream = _stream_monitor_events(spark, data_dir, pace).select(
        "event_id", "cluster_name", "kind", "ts", "node", "exit_code"
    )
    return _run_stream_to_table("metrics", stream, process_batch, outputs, pace)


def stream_exit_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    allowance_seconds: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Count pods by cluster, five-minute period and exit code while the crawl runs.

    Events that arrive more than `allowance_seconds` after their event time are counted in `late_pods` rather than
    dropped, which makes source lag visible. Maintains `exit_counts`.
    """
    outputs = Outputs(spark, output)
    log = EventLog(outputs.table("exit_log"))
    table = outputs.table("exit_counts")
    is_late = col("received_at") > add_seconds("ts", allowance_seconds)
    period = period_start(
        period_index("ts", metrics.METRIC_PERIOD), metrics.METRIC_PERIOD
    )

    def process_batch(exits: DataFrame, batch: Batch) -> None:
        log.add(exits, batch)
        new_counts = log.table.read_last_write().withColumns(
            {
                "period_start": period,
                "pods": (~is_late).cast("bigint"),
                "late_pods": is_late.cast("bigint"),
            }
        )
        existing_counts = (
            [table.read(log.table.last_written_partitions())] if table.exists() else []
        )
        counts = (
            union_by_name(new_counts, *existing_counts)
            .groupBy("cluster_name", "period_start", "exit_code", EVENT_DATE)
            .agg(F.sum("pods").alias("pods"), F.sum("late_pods").alias("late_pods"))
        )
        table.replace_partitions(
            repartition_for_write(counts, [EVENT_DATE]), [EVENT_DATE], batch=batch
        )

    stream = _stream_monitor_events(spark, data_dir, pace).filter(is_exit())
    stream = stream.select("event_id", "cluster_name", "ts", "received_at", "exit_code")
    return _run_stream_to_table("exit_counts", stream, process_batch, outputs, pace)


def stream_abuse_alarm(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    alarm: metrics.Alarm = metrics.HIGH_ABUSE_RATE,
) -> DataFrame:
    """Raise an alarm when a cluster has a burst of abuse detections, so that its crawl can be throttled.

    Maintains `abuse_alarms`, with one row per cluster and breaching period. Late events update the counts.
    """
    if DAY % alarm.period_seconds:
        raise ValueError("the alarm's period must divide a day")
    outputs = Outputs(spark, output)
    log = EventLog(outputs.table("detection_log"))
    table = outputs.table("abuse_alarms")

    def process_batch(detections: DataFrame, batch: Batch) -> None:
        log.add(detections, batch)
        bursts = metrics.find_abuse_bursts(
            log.table.read(log.table.last_written_partitions()), alarm
        )
        partitioned = repartition_for_write(
            bursts.withColumn(EVENT_DATE, date_of("period_start")), [EVENT_DATE]
        )
        table.replace_partitions(
            partitioned, [EVENT_DATE], log.table.last_written_partitions(), batch=batch
        )

    stream = (
        _stream_monitor_events(spark, data_dir, pace)
        .filter(is_detection())
        .select("event_id", "cluster_name", "ts", "node")
    )
    return _run_stream_to_table("abuse_alarms", stream, process_batch, outputs, pace)


def _track_heartbeat_gaps(
    table_name: str,
    stream: DataFrame,
    outputs: Outputs,
    pace: TriggerConfig,
    limit_seconds: int,
    shutdown_window: int,
) -> DataFrame:
    if DAY % limit_seconds:
        raise ValueError("the limit must divide a day")
    daily_table, heartbeats_table, table = (
        outputs.table(name)
        for name in (f"{table_name}_days", f"{table_name}_beats", table_name)
    )

    def process_batch(events: DataFrame, batch: Batch) -> None:
        recompute_heartbeat_gaps(
            RecomputeScope(events, batch, daily_table),
            events,
            heartbeats_table,
            table,
            limit_seconds,
            shutdown_window,
        )

    return _run_stream_to_table(
        table_name,
        stream.select("cluster_name", "kind", "ts"),
        process_batch,
        outputs,
        pace,
    )


def stream_monitor_down(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    limit_seconds: int = heartbeats.HEARTBEAT_TIMEOUT,
) -> DataFrame:
    """Track heartbeat gaps longer than `limit_seconds` for each cluster's monitor.

    A gap is detected as soon as any cluster has an event past the heartbeat deadline; a late heartbeat splits or
    removes it. A cluster whose last event is a `node_down` is treated as shut down, and its last gap ends at that
    event. Maintains `silences`, where `resumed_at` is null until a heartbeat closes the gap.
    """
    events = _stream_monitor_events(spark, data_dir, pace)
    return _track_heartbeat_gaps(
        "silences", events, Outputs(spark, output), pace, limit_seconds, 0
    ).drop("shut_down")


def stream_tainted_alarm(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    alarm: metrics.Alarm = metrics.TOO_MANY_TAINTED,
) -> DataFrame:
    """Track episodes in which a cluster's tainted node ratio breaches the threshold, nearly stalling its crawl.

    Maintains `episodes`, with each episode's start, duration and peak. `cleared_at` is null for open episodes.
    """
    outputs = Outputs(spark, output)
    daily_table, nodes_table, gauges_table, table = map(
        outputs.table, ("episode_days", "episode_nodes", "episode_gauges", "episodes")
    )

    def process_batch(events: DataFrame, batch: Batch) -> None:
        scope = RecomputeScope(events, batch, daily_table)
        # Only the gauges are needed. The counters are set to 0, so events do not need deduplication.
        periods = metrics.count_events_per_period(events).withColumns(
            dict.fromkeys(metrics.COUNTERS, lit(0))
        )
        gauges = update_cluster_metrics(
            scope,
            periods,
            update_node_lifetimes(scope, events, nodes_table),
            gauges_table,
        )
        recompute_tainted_episodes(scope, gauges, table, alarm)

    stream = _stream_monitor_events(spark, data_dir, pace).select(
        "cluster_name", "kind", "ts", "node", "exit_code"
    )
    return _run_stream_to_table("episodes", stream, process_batch, outputs, pace)


def stream_node_taints(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Emit one taint order per node, in the first batch that flags it for abuse, so no new pods are scheduled on it.

    Appends to the Parquet folder `taint_orders`. There is no watermark, because evicting a node's state would allow a
    duplicate order. Streaming `dropDuplicates` has no map-side aggregation, so a salted first pass reduces key skew.
    """
    orders = (
        _stream_monitor_events(spark, data_dir, pace)
        .filter(is_detection() & has_node())
        .select("cluster_name", "node", "event_id", "ts", "ip")
        .withColumn("salt", spark_partition_id() % _NODE_SALT_BUCKETS)
        .dropDuplicates(["cluster_name", "node", "salt"])
        .drop("salt")
        .dropDuplicates(["cluster_name", "node"])
    )
    return append_to_folder("taint_orders", orders, Outputs(spark, output), pace)


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    limit_seconds: int = heartbeats.HEARTBEAT_TIMEOUT,
) -> DataFrame:
    """Maintain on-call alerts for monitors with missing heartbeats.

    Returns one row per alert from `silence_alerts`, either `firing` or `resolved`. Late events are always processed: a
    heartbeat resolves its alert, or retracts it if there was no gap. A cluster with no heartbeats is reported from its
    first event. Unlike `stream_monitor_down`, this excludes the final gap of a cluster that shut down, meaning it lost
    a node within `limit_seconds` before its last event. Event time is also capped at arrival time, so clock skew in one
    cluster can neither trigger fleet-wide alerts nor mask a gap.
    """
    events = _stream_monitor_events(spark, data_dir, pace).withColumn(
        "ts", least("ts", "received_at")
    )
    gaps = _track_heartbeat_gaps(
        "silence_alerts",
        events,
        Outputs(spark, output),
        pace,
        limit_seconds,
        limit_seconds,
    )
    state = when(col("resumed_at").isNull(), "firing").otherwise("resolved")
    return gaps.filter(~col("shut_down")).select(
        "cluster_name", "silent_from", "resumed_at", state.alias("state")
    )
