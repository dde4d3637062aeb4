"""Batch jobs that analyze the monitor event history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from webcorpus.functions.times import week_of
from webcorpus.operators import abuse, events, heartbeats, metrics, pacing
from webcorpus.sources.logs import EventLog
from webcorpus.sources.outputs import Outputs, collect_partition_values
from webcorpus.sources.scratch import materialize
from webcorpus.sources.tables import read_table
from webcorpus.sources.versioned import Batch


def _read_monitor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_events")


def pods_by_exit_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cluster's terminated pods by exit code to show the most common causes of crawler failure.

    Returns one row per cluster and exit code, with its share of pods, description and recommended action.
    """
    return events.count_exit_codes(_read_monitor_events(spark, data_dir))


def tainted_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List nodes tainted for abuse, to verify that the taint prevents new pods from being scheduled.

    Returns one row per cluster and node, with its first detection and the pods that terminated on it afterwards.
    """
    return events.build_tainted_node_report(_read_monitor_events(spark, data_dir))


def heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reliability of each cluster's monitor, since abuse goes undetected while it is down.

    Returns one row per cluster, with the ten-minute periods that had no heartbeat, the longest streak of missed
    periods and the maximum gap between heartbeats.
    """
    return heartbeats.compute_heartbeat_reliability(
        _read_monitor_events(spark, data_dir)
    )


def monitor_daily_history(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute daily dashboard metrics: clusters, pods, abuse count and trend, and newly tainted nodes.

    Returns one row for each of the last `days` dates up to the latest event. Dates without events are zero-filled.
    """
    return events.compute_daily_history(_read_monitor_events(spark, data_dir), days)


def recent_cluster_events(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """List each cluster's most recent events for incident triage.

    Returns the latest `limit` events per cluster by event time, ranked by `recency` starting at 1.
    """
    return events.get_latest_events(_read_monitor_events(spark, data_dir), limit)


def node_cost_and_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute node-hour costs per execution and cluster, including the portion incurred after nodes were tainted.

    A node's lifetime is assumed to span its first to last event. Nodes with no reported price contribute zero cost
    and are counted in `unpriced_nodes`.
    """
    return events.compute_node_costs(_read_monitor_events(spark, data_dir))


def crawler_performance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute crawler pod metrics for comparing runs and regions.

    Returns one row per execution and cluster with pod count, success rate, node count, and the mean, exact median,
    95th percentile and maximum run time. Writes `crawler_metrics`.
    """
    return Outputs(spark, output).publish(
        "crawler_metrics",
        events.compute_pod_performance(_read_monitor_events(spark, data_dir)),
    )


def cluster_resize_advice(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Recommend a larger size tier for clusters whose pod out-of-memory rate exceeds `tolerance`.

    Returns one row per execution and cluster, with the `tier` it ran with, the `advised_tier` for the next resize,
    and human-readable `advice`.
    """
    return events.recommend_instance_tiers(
        _read_monitor_events(spark, data_dir),
        read_table(spark, data_dir, "crawl_executions"),
        tolerance,
    )


def monitor_alarms(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    alarms: Sequence[metrics.Alarm] = metrics.ALARMS,
) -> DataFrame:
    """Evaluate alarms against the event history to review an incident or backtest thresholds.

    Returns one row per cluster, alarm and breaching period; periods without events are also evaluated. Writes
    `breaches`, and `admin_notices` for the first breach in each consecutive sequence.
    """
    outputs = Outputs(spark, output)
    history = _read_monitor_events(spark, data_dir)
    counts = metrics.count_events_per_period(
        events.deduplicate_events(history, "cluster_name", "ts", "kind", "exit_code")
    )
    cluster_metrics = metrics.compute_cluster_metrics(
        counts, metrics.compute_node_deltas(metrics.get_node_lifecycles(history))
    )
    breaches = outputs.publish(
        "breaches", metrics.evaluate_alarms(cluster_metrics, alarms)
    )
    outputs.publish("admin_notices", metrics.build_alarm_notifications(breaches))
    return breaches


def blocked_ip_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert IP addresses flagged for abuse into the blocklist so that the crawler can avoid them.

    Returns one row per IP with its first and last detection. Detections are merged into `blocked_ips` in one batch per
    arrival week. `blocked_ip_log` records every loaded event, so later runs count each new event exactly once, even
    if it arrives late.
    """
    outputs = Outputs(spark, output)
    table = outputs.table("blocked_ips")
    log = EventLog(outputs.table("blocked_ip_log"))
    columns = [
        "event_id",
        "ts",
        "received_at",
        "kind",
        "exit_code",
        "ip",
        "cluster_name",
        "node",
    ]
    detections = materialize(
        log.unseen(
            abuse.get_ip_detections(_read_monitor_events(spark, data_dir)).select(
                *columns
            )
        )
    )

    def get_last_batch_id() -> int:
        return log.table.last_batch("loads") or 0

    def merge_last_batch() -> None:
        existing = [table.read()] if table.exists() else []
        table.replace(
            abuse.blocked_ips(log.table.read_last_write(), *existing),
            batch=Batch("loads", get_last_batch_id()),
        )

    # A previous run may have stopped after logging a batch but before merging it.
    if get_last_batch_id():
        merge_last_batch()
    for week_start in collect_partition_values(detections, week_of("received_at")):
        log.append(
            detections.filter(week_of("received_at") == week_start),
            Batch("loads", get_last_batch_id() + 1),
        )
        merge_last_batch()
    blocked = table.read() if table.exists() else abuse.blocked_ips(detections)
    return blocked.select(
        "ip", "first_seen", "last_seen", "detections", "last_cluster", "last_node"
    )


def abuse_source_domains(
    spark: SparkSession, data_dir: str, lookback_seconds: int = abuse.LOOKBACK_SECONDS
) -> DataFrame:
    """Attribute abuse detections to the domains that likely triggered them.

    Returns one row per domain that an IP fetched within `lookback_seconds` before being flagged, with the associated
    detections, IPs and refused requests.
    """
    return abuse.attribute_abuse_to_domains(
        read_table(spark, data_dir, "page_fetches"),
        _read_monitor_events(spark, data_dir),
        lookback_seconds,
    )


def adaptive_rate_limits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance: float = 0.02,
) -> DataFrame:
    """Recommend a per-IP rate limit for each domain, based on the request rates at which failures began.

    A failure is a refused fetch or one followed shortly by an abuse detection; `tolerance` is the acceptable failure
    rate. Returns one row per domain with the `advice`, per-minute limit and crawl delay. Writes `rate_limits`.
    """
    limits = pacing.rate_limits(
        read_table(spark, data_dir, "page_fetches"),
        _read_monitor_events(spark, data_dir),
        tolerance,
    )
    return Outputs(spark, output).publish("rate_limits", limits)
