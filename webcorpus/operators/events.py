"""Reports on the exit-code monitor's events (`monitor_events`).

Events are delivered at least once, and rows with the same `event_id` are identical. Counts deduplicate after column
pruning; min and max aggregations need no deduplication.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    when,
)

from webcorpus.functions.basics import null_if_nan, coalesce_zero
from webcorpus.functions.times import HOUR, date_of, seconds_between
from webcorpus.operators.frames import lookup_join, union_by_name
from webcorpus.operators.ordered import (
    SlicedGroups,
    exact_quantile,
    get_top_n_per_group,
)
from webcorpus.operators.requests import get_active_tiers, next_larger_tier

SUCCESS = 0
IP_ABUSE = 2
OOM_KILLED = 137

# Maps each crawler pod exit code to its meaning and recommended action.
EXIT_CODES = {
    0: ("Success", "None"),
    1: ("General failure", "Log error"),
    2: ("IP abuse detected", "Taint node"),
    137: ("OOM killed", "Investigate memory"),
}


def is_exit(exit_code: int | None = None) -> Column:
    """Match pod exit events, optionally restricted to the given exit code."""
    is_exit_event = col("kind") == "exit"
    return (
        is_exit_event
        if exit_code is None
        else is_exit_event & (col("exit_code") == exit_code)
    )


def is_detection() -> Column:
    """Match pod exits caused by an IP abuse detection."""
    return is_exit(IP_ABUSE)


def is_heartbeat() -> Column:
    """Match monitor heartbeat events."""
    return col("kind") == "heartbeat"


def has_node() -> Column:
    """Match events with a non-null `node`."""
    return col("node").isNotNull()


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `event_id` and the given columns, then drop duplicates."""
    return events.select("event_id", *columns).distinct()


def with_exit_meaning(df: DataFrame) -> DataFrame:
    """Add the `meaning` and recommended `action` for each `exit_code`."""

    def lookup_field(index: int) -> Column:
        return coalesce(
            *(
                when(col("exit_code") == code, fields[index])
                for code, fields in EXIT_CODES.items()
            )
        )

    return df.withColumns(
        {
            "meaning": coalesce(lookup_field(0), lit("unknown")),
            "action": lookup_field(1),
        }
    )


def count_exit_codes(events: DataFrame) -> DataFrame:
    """Count pods per cluster and exit code, with each code's share of the cluster total."""
    counts = (
        deduplicate_events(events.filter(is_exit()), "cluster_name", "exit_code")
        .groupBy("cluster_name", "exit_code")
        .agg(count("*").alias("pods"))
    )
    share = col("pods") / F.sum("pods").over(Window.partitionBy("cluster_name"))
    return with_exit_meaning(counts.withColumn("share", share))


def get_node_taints(events: DataFrame) -> DataFrame:
    """Return the time and IP of the first abuse detection per cluster and node, which taints the node permanently."""
    return (
        events.filter(is_detection() & has_node())
        .groupBy("cluster_name", "node")
        .agg(
            F.min("ts").alias("tainted_at"),
            min_by("ip", struct("ts", "event_id")).alias("ip"),
        )
    )


def build_tainted_node_report(events: DataFrame) -> DataFrame:
    """Extend `get_node_taints` with each node's detection count and the number of pod exits after it was tainted."""
    exits = deduplicate_events(
        events.filter(is_exit() & has_node()), "cluster_name", "node", "ts", "exit_code"
    )
    return (
        lookup_join(exits, get_node_taints(events), ["cluster_name", "node"], "inner")
        .groupBy("cluster_name", "node", "tainted_at", "ip")
        .agg(
            count_if(col("exit_code") == IP_ABUSE).alias("detections"),
            count_if(col("ts") > col("tainted_at")).alias("pods_after"),
        )
    )


def get_latest_events(events: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` events per cluster, ranked by `recency` starting at 1."""
    unique_events = deduplicate_events(
        events, "cluster_name", "ts", "kind", "node", "exit_code"
    )
    latest = get_top_n_per_group(
        unique_events,
        ["cluster_name"],
        [desc("ts"), desc("event_id")],
        limit,
        "recency",
    )
    return latest.select(
        "cluster_name", "recency", "event_id", "ts", "kind", "node", "exit_code"
    )


def compute_daily_history(events: DataFrame, days: int) -> DataFrame:
    """Compute fleet-wide metrics for the last `days` dates up to the latest event, including dates with no events."""
    count_conditions = {
        "pods": is_exit(),
        "succeeded": is_exit(SUCCESS),
        "ip_abuse": is_detection(),
        "oom_killed": is_exit(OOM_KILLED),
    }
    cluster_counts = (
        deduplicate_events(
            events, date_of("ts").alias("day"), "cluster_name", "kind", "exit_code"
        )
        .groupBy("day", "cluster_name")
        .agg(
            lit(1).alias("clusters"),
            *(count_if(cond).alias(name) for name, cond in count_conditions.items()),
        )
    )
    taints = get_node_taints(events).select(
        date_of("tainted_at").alias("day"), lit(1).alias("nodes_tainted")
    )
    metric_cols = ["clusters", *count_conditions, "nodes_tainted"]
    # The latest `days` + 1 dates with events cover the reporting period and the day before it.
    recent_metrics = (
        union_by_name(cluster_counts, taints)
        .groupBy("day")
        .agg(
            struct(*(F.sum(name).alias(name) for name in metric_cols)).alias("figures")
        )
        .orderBy(desc("day"))
        .limit(days + 1)
        .agg(
            F.max("day").alias("last"),
            map_from_entries(collect_list(struct("day", "figures"))).alias("by_day"),
        )
    )
    current_day, previous_day = (
        col("by_day")[date_sub("event_date", offset)] for offset in (0, 1)
    )
    return recent_metrics.withColumn(
        "event_date", explode(sequence(date_sub("last", days - 1), "last"))
    ).select(
        "event_date",
        *(coalesce_zero(current_day[name]).alias(name) for name in metric_cols),
        (
            coalesce_zero(current_day["ip_abuse"])
            - coalesce_zero(previous_day["ip_abuse"])
        ).alias("abuse_change"),
    )


def compute_pod_performance(events: DataFrame) -> DataFrame:
    """Compute pod and node counts, success rate and exact pod duration statistics per execution and cluster."""
    keys = ["execution_id", "cluster_name"]
    duration = col("seconds")
    exits = deduplicate_events(
        events.filter(is_exit()),
        *keys,
        "node",
        "exit_code",
        null_if_nan("duration_s").alias("seconds"),
    )
    ranked = SlicedGroups.of(exits, keys, [duration, "event_id"]).with_totals(
        timed=duration.isNotNull().cast("int")
    )
    return (
        ranked.rows()
        .groupBy(*keys)
        .agg(
            count("*").alias("pods"),
            (count_if(col("exit_code") == SUCCESS) / count("*")).alias("success_rate"),
            count_distinct("node").alias("nodes"),
            avg(duration).alias("mean_s"),
            exact_quantile(duration, 0.5, "timed").alias("median_s"),
            exact_quantile(duration, 0.95, "timed").alias("p95_s"),
            F.max(duration).alias("max_s"),
        )
    )


def recommend_instance_tiers(
    events: DataFrame, executions: DataFrame, oom_threshold: float
) -> DataFrame:
    """Compute the pod OOM rate and recommend an instance tier per execution and cluster.

    Above `oom_threshold`, recommend the next larger tier if one exists. The recommended tier is null if the current
    tier is unknown.
    """
    oom_count = count_if(col("exit_code") == OOM_KILLED)
    oom_rates = (
        deduplicate_events(
            events.filter(is_exit()), "execution_id", "cluster_name", "exit_code"
        )
        .groupBy("execution_id", "cluster_name")
        .agg(count("*").alias("pods"), oom_count.alias("oom_killed"))
        .withColumn("oom_share", col("oom_killed") / col("pods"))
    )
    tier = col("tier")
    exceeds_threshold = col("oom_share") > oom_threshold
    advice = (
        when(~exceeds_threshold, "keep")
        .when(tier.isNull(), "tier unknown")
        .when(next_larger_tier(tier) == tier, "already at the largest tier")
        .otherwise("grow")
    )
    advice_cols = {
        "advised_tier": when(exceeds_threshold, next_larger_tier(tier)).otherwise(tier),
        "advice": advice,
    }
    return lookup_join(
        oom_rates, get_active_tiers(executions), ["execution_id"]
    ).withColumns(advice_cols)


def compute_node_costs(events: DataFrame) -> DataFrame:
    """Compute node hours and cost per execution and cluster, both in total and after nodes were tainted."""
    node_usage = (
        events.filter(has_node())
        .groupBy("execution_id", "cluster_name", "node")
        .agg(
            (seconds_between(F.min("ts"), F.max("ts")) / HOUR).alias("hours"),
            coalesce_zero(
                seconds_between(F.min(when(is_detection(), col("ts"))), F.max("ts"))
                / HOUR
            ).alias("wasted"),
            F.max(null_if_nan("hourly_price")).alias("price"),
        )
    )
    return node_usage.groupBy("execution_id", "cluster_name").agg(
        count("*").alias("nodes"),
        count_if(col("price").isNull()).alias("unpriced_nodes"),
        F.sum("hours").alias("node_hours"),
        F.sum("wasted").alias("wasted_hours"),
        F.sum(col("hours") * coalesce_zero("price")).alias("cost"),
        F.sum(col("wasted") * coalesce_zero("price")).alias("wasted_cost"),
    )
