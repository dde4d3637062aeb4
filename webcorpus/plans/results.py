"""Jobs that deduplicate, filter and store raw crawl results."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    length,
    lit,
)

from webcorpus.functions.basics import content_digest, coalesce_zero
from webcorpus.operators import abuse, fetches
from webcorpus.operators.frames import (
    broadcast_if_small,
    get_latest_per_key,
    create_literal_df,
    union_by_name,
)
from webcorpus.session import run_concurrently
from webcorpus.sources.dataset import (
    ENVIRONMENTS,
    ResultStore,
    estimate_domain_group_count,
)
from webcorpus.sources.outputs import Outputs
from webcorpus.sources.row_places import row_position, filter_by_position
from webcorpus.sources.schemas import SCHEMAS
from webcorpus.sources.tables import read_table, get_table_size_bytes, get_table_path
from webcorpus.sources.versioned import VersionedTable

DEDUP_METRICS = "dedup_columns string, rows_in bigint, rows_out bigint, rows_dropped bigint, kept_duration_ms bigint"


def deduplicate_results(
    spark: SparkSession, input_path: str, output_path: str, dedup_columns: Sequence[str]
) -> dict:
    """Keep the latest fetch for each combination of `dedup_columns`, publish those rows, and return metrics.

    The input is Parquet crawl results or an earlier output of this function. Bodies are compared by SHA-256 hash and
    never shuffled. Metrics are computed from the files, so they remain exact when tasks are retried.
    """
    input_table = VersionedTable(spark, input_path)
    results = (
        input_table.read()
        if input_table.exists()
        else spark.read.schema(SCHEMAS["page_fetches"]).parquet(input_path)
    )
    if not dedup_columns or not set(dedup_columns) <= set(results.columns):
        raise ValueError(
            f"dedup columns must be some of {results.columns}, not {list(dedup_columns)}"
        )
    output_table = VersionedTable(spark, output_path)
    keys = {
        f"key_{name}": content_digest(name) if name == "html" else col(name)
        for name in dedup_columns
    }
    projected = results.withColumns(keys).select(
        *keys, "fetched_at", "fetch_id", row_position().alias("place")
    )
    output_table.replace(
        filter_by_position(
            results,
            get_latest_per_key(projected, [*keys], ["fetched_at", "fetch_id", "place"]),
        )
    )
    rows_in = results.count()
    rows_out, kept_duration_ms = (
        output_table.read().agg(count("*"), coalesce_zero(F.sum("duration_ms"))).first()
    )
    return {
        "dedup_columns": ",".join(dedup_columns),
        "rows_in": rows_in,
        "rows_out": rows_out,
        "rows_dropped": rows_in - rows_out,
        "kept_duration_ms": kept_duration_ms,
    }


def crawl_dedup_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    column_sets: Sequence[Sequence[str]] = (("url",), ("domain", "html")),
) -> DataFrame:
    """Deduplicate the results on each column set to compare how many rows each deduplication key drops.

    Returns one row of `deduplicate_results` metrics per set. Writes each deduplicated result as `by_<columns>`.
    """
    outputs = Outputs(spark, output)
    source = get_table_path(data_dir, "page_fetches")
    targets = {outputs.path("_".join(["by", *keys])): keys for keys in column_sets}
    actions = (
        partial(deduplicate_results, spark, source, target, keys)
        for target, keys in targets.items()
    )
    return create_literal_df(spark, run_concurrently(spark, actions), DEDUP_METRICS)


def content_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate pages with identical content, such as mirrors and error pages, to avoid redundant processing.

    Returns one row per content hash with its first fetch and duplication counts. Writes `content_groups` and
    `kept_fetches`, which retains all fetch columns.
    """
    outputs = Outputs(spark, output)
    results = read_table(spark, data_dir, "page_fetches")
    groups = outputs.publish("content_groups", fetches.content_groups(results))
    outputs.publish("kept_fetches", fetches.kept_fetches(results, groups))
    return groups


def blocked_ip_fetch_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop fetches made once their IP address was flagged, since they may contain block pages.

    Returns one row per remaining fetch.
    """
    results = (
        read_table(spark, data_dir, "page_fetches")
        .select("fetch_id", "url", "ip", "fetched_at")
        .distinct()
    )
    return abuse.drop_blocked_fetches(
        results, read_table(spark, data_dir, "monitor_events")
    )


def partitioned_results_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write fetches to `<env>/results` in the `output` dataset, partitioned for selective reads by date or domain.

    Incoming dates overwrite their existing partitions. Returns one row per environment and date, with counts computed
    from the written files.
    """
    num_domain_groups = estimate_domain_group_count(
        get_table_size_bytes(spark, data_dir, "page_fetches")
    )
    store = ResultStore(spark, Outputs(spark, output).folder, num_domain_groups)
    executions = read_table(spark, data_dir, "crawl_executions")
    envs = broadcast_if_small(
        executions.filter(col("env").isin(*ENVIRONMENTS)).select("execution_id", "env")
    )
    results = read_table(spark, data_dir, "page_fetches")
    store.write(
        results.join(envs, "execution_id", "left").select(*results.columns, "env")
    )
    columns = [
        "crawl_date",
        "domain",
        length("html").alias("chars"),
        input_file_name().alias("file"),
    ]
    return (
        union_by_name(
            *(
                store.read(env).select(lit(env).alias("env"), *columns)
                for env in store.tables
            )
        )
        .groupBy("env", "crawl_date")
        .agg(
            count("*").alias("fetches"),
            count_distinct("domain").alias("domains"),
            coalesce_zero(F.sum("chars")).alias("html_chars"),
            count_distinct("file").alias("files"),
        )
    )


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 fetch latency per domain to identify sites that slow down the crawler.

    Returns one row per domain. Each estimate is an observed value with a rank error of at most 0.1% of the fetch count.
    """
    return fetches.compute_fetch_latency(read_table(spark, data_dir, "page_fetches"))
