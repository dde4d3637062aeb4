"""Tests that physical plans scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql.functions import expr, lit

from tests.support.plans import create_large_scale_session, get_physical_plan
from tests.support.rows import make_fetch
from tests.support.tables import create_df
from webcorpus.jobs import all_jobs
from webcorpus.operators.frames import lookup_join
from webcorpus.sources.dataset import ResultStore

PYTHON_DECODING_JOBS = re.compile(
    "sitemap_.*|spot_feed_.*|seed_prioritisation|seed_counts_by_domain|crawl_iteration|next_crawl_handoff"
    "|stale_page_detection|requested_crawl_run"
)
# To avoid shuffling page bodies, these jobs count one side of a join and broadcast it; see test_body_shuffles.py.
COUNT_BASED_BROADCAST_JOBS = re.compile(
    "(crawl_results|incremental|optimised_page|stream_page)_upsert|crawl_iteration|requested_crawl_run"
    "|crawl_dedup_metrics|partitioned_results_write"
)

# Runs on the "odd" dataset treat every table as too large to broadcast.
at_scale = pytest.mark.parametrize("data", ["odd"])


@at_scale
@pytest.mark.parametrize("job", all_jobs())
def test_jobs_avoid_cross_joins_and_unexpected_broadcasts_or_python_udfs(
    job_run, job, data
):
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoop|BatchEvalPython", job_run.plans
    )
    assert ("Broadcast" in job_run.plans) == bool(
        COUNT_BASED_BROADCAST_JOBS.fullmatch(job)
    )
    assert ("Arrow" in job_run.plans) == bool(PYTHON_DECODING_JOBS.fullmatch(job))


@at_scale
@pytest.mark.parametrize("job", all_jobs())
def test_only_partial_aggregates_are_shuffled_to_single_partition(job_run, job, data):
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", job_run.plans):
        assert "partial_" in child_node


@at_scale
@pytest.mark.parametrize(
    "job",
    [
        "url_keys",
        "robots_allowed_urls",
        "abuse_source_domains",
        "sitemap_seed_generation",
    ],
)
def test_html_column_is_pruned_when_unused(job_run, job, data):
    assert "html" not in "".join(re.findall("ReadSchema: .*", job_run.plans))


@at_scale
@pytest.mark.parametrize(
    ("job", "condition"),
    [
        ("crawl_results_upsert", "EqualTo(status,200)"),
        ("incremental_upsert", "GreaterThanOrEqual(fetch_id,"),
        ("sitemap_entry_extraction", "EqualTo(kind,sitemap)"),
        ("blocked_ip_fetch_filter", "EqualTo(exit_code,2)"),
        ("spot_feed_flatten", "EqualTo(kind,spot_feed)"),
    ],
)
def test_filters_are_pushed_down_to_scan(job_run, job, data, condition):
    assert condition in job_run.plans


@at_scale
@pytest.mark.parametrize(
    "job", ["crawl_results_upsert", "recent_cluster_events", "seed_prioritisation"]
)
def test_top_n_per_key_is_partially_computed_before_shuffle(job_run, job, data):
    assert re.search("partial_max_by|WindowGroupLimit .*Partial", job_run.plans)


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    session = create_large_scale_session(spark)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    skewed_df = session.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_single_domain_read_uses_partition_pruning(spark, outputs):
    store = ResultStore(spark, outputs.folder)
    store.write(
        create_df(spark, "page_fetches", [make_fetch(1)]).withColumn("env", lit("test"))
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*domain_group",
        get_physical_plan(store.read("test", domain="a.example")),
    )
