"""IP abuse analysis: blocked IPs and attribution of detections to domains.

Fetches and detections for an IP are never joined pairwise. Time is bucketed (`slot`) by the lookback duration, so a
fetch can only match detections in its own bucket or the next, and a few aggregates per IP and bucket are sufficient.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
)

from webcorpus.functions.basics import coalesce_false, coalesce_zero
from webcorpus.functions.times import MINUTE, add_seconds, period_index
from webcorpus.operators.events import deduplicate_events, is_detection
from webcorpus.operators.fetches import is_refused
from webcorpus.operators.frames import lookup_join, union_by_name
from webcorpus.operators.ordered import SlicedGroups
from webcorpus.sources.scratch import materialize

LOOKBACK_SECONDS = 10 * MINUTE


def get_ip_detections(events: DataFrame) -> DataFrame:
    """Return the detection events with a non-null IP."""
    return events.filter(is_detection() & col("ip").isNotNull())


def blocked_ips(events: DataFrame, *previous_results: DataFrame) -> DataFrame:
    """Return each flagged IP's first detection time, detection count, and latest detection with its cluster and node.

    `previous_results` are outputs of this function for other events, and are merged into the result.
    """
    detections = deduplicate_events(
        get_ip_detections(events), "ip", "ts", "cluster_name", "node"
    ).select(
        "ip",
        col("ts").alias("first_seen"),
        lit(1).alias("detections"),
        col("ts").alias("last_seen"),
        col("event_id").alias("last_event_id"),
        col("cluster_name").alias("last_cluster"),
        col("node").alias("last_node"),
    )
    latest = F.max(
        struct("last_seen", "last_event_id", "last_cluster", "last_node")
    ).alias("last")
    return (
        union_by_name(detections, *previous_results)
        .groupBy("ip")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("detections").alias("detections"),
            latest,
        )
        .select("ip", "first_seen", "detections", "last.*")
    )


def drop_blocked_fetches(fetches: DataFrame, events: DataFrame) -> DataFrame:
    """Drop the fetches made from an IP at or after its first detection."""
    blocklist = (
        get_ip_detections(events).groupBy("ip").agg(F.min("ts").alias("blocked_at"))
    )
    is_blocked = coalesce_false(col("fetched_at") >= col("blocked_at"))
    return (
        lookup_join(fetches, blocklist, ["ip"])
        .filter(~is_blocked)
        .select(*fetches.columns)
    )


def _replicate_to_adjacent_bucket(df: DataFrame, bucket_offset: int) -> DataFrame:
    """Replicate each row to the adjacent time bucket. `is_own` is true for the original and false for the replica."""
    return df.withColumn("is_own", explode(lit([True, False]))).withColumn(
        "slot", when(col("is_own"), col("slot")).otherwise(col("slot") + bucket_offset)
    )


def flag_suspect_fetches(
    fetches: DataFrame, events: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Deduplicate fetches with a known domain and add `refused` and `suspect` (IP flagged within `lookback_seconds` after)."""
    is_own = col("is_own")
    ts = col("ts")
    fetched_at = col("fetched_at")
    detection_bounds = (
        _replicate_to_adjacent_bucket(
            get_ip_detections(events).withColumn(
                "slot", period_index(ts, lookback_seconds)
            ),
            -1,
        )
        .groupBy("ip", "slot")
        .agg(
            F.max(when(is_own, ts)).alias("last_in_slot"),
            F.min(when(~is_own, ts)).alias("first_in_next"),
        )
    )
    deduped = (
        fetches.filter(col("domain").isNotNull())
        .select("fetch_id", "domain", "ip", fetched_at, is_refused().alias("refused"))
        .distinct()
        .withColumn("slot", period_index(fetched_at, lookback_seconds))
    )
    is_suspect = (col("last_in_slot") >= fetched_at) | (
        col("first_in_next") <= add_seconds(fetched_at, lookback_seconds)
    )
    return lookup_join(deduped, detection_bounds, ["ip", "slot"]).select(
        *deduped.columns, coalesce_false(is_suspect).alias("suspect")
    )


def _count_detections_per_domain(
    suspect_fetches: DataFrame, events: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Count, per domain, the distinct detections whose lookback window contains one of its fetches.

    Fetches from the previous bucket cover a prefix of each bucket, and the bucket's own fetches cover a suffix.
    Sorting both interval boundaries together with the bucket's detections gives each count from a running total.
    """
    is_own = col("is_own")
    fetched_at = col("fetched_at")
    marker = col("mark")
    # On timestamp ties, the markers sort as "covered from", "detection", "reached", so both boundaries are inclusive.
    boundaries = (
        _replicate_to_adjacent_bucket(suspect_fetches, 1)
        .groupBy("domain", "ip", "slot")
        .agg(
            F.min(when(is_own, fetched_at)).alias("covered from"),
            add_seconds(F.max(when(~is_own, fetched_at)), lookback_seconds).alias(
                "reached"
            ),
        )
        .unpivot(["domain", "ip", "slot"], ["covered from", "reached"], "mark", "ts")
        .dropna(subset="ts")
    )
    detections = (
        get_ip_detections(events)
        .groupBy("ip", period_index("ts", lookback_seconds).alias("slot"), "ts")
        .agg(lit("detection").alias("mark"), count_distinct("event_id").alias("events"))
    )
    timeline = SlicedGroups.of(
        union_by_name(boundaries, detections), ["ip", "slot"], ["ts", "mark", "domain"]
    )
    running_total = col("events_so_far")
    total = col("events_total")
    return (
        timeline.with_totals(events=coalesce_zero("events"))
        .rows()
        .filter(marker != "detection")
        .groupBy("domain", "ip", "slot")
        .agg(
            least(
                F.sum(
                    when(marker == "reached", running_total).otherwise(
                        total - running_total
                    )
                ),
                F.max(total),
            ).alias("detections")
        )
        .groupBy("domain")
        .agg(F.sum("detections").alias("detections"))
    )


def attribute_abuse_to_domains(
    fetches: DataFrame, events: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Return the domains fetched from an IP shortly before it was flagged, with detection, IP and fetch counts."""
    suspect_fetches = materialize(
        flag_suspect_fetches(fetches, events, lookback_seconds).filter("suspect")
    )
    suspect_counts = suspect_fetches.groupBy("domain").agg(
        count_distinct("ip").alias("ips"),
        count("*").alias("fetches"),
        count_if("refused").alias("refused"),
    )
    totals = fetches.groupBy("domain").agg(
        count_distinct("fetch_id").alias("all_fetches")
    )
    return (
        _count_detections_per_domain(suspect_fetches, events, lookback_seconds)
        .join(suspect_counts, "domain")
        .join(totals, "domain")
    )
