"""Operator tests for cases missing from the sample tables: skewed keys, long chains and synthetic patterns."""

import gzip
import tracemalloc
from datetime import date
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, row_number, spark_partition_id

from tests.brute_force import MODELS
from tests.support.compare import assert_same_rows
from tests.support.plans import create_large_scale_session
from tests.support.rows import make_event, make_fetch, make_response, stored
from tests.support.tables import Tables, at, create_df
from webcorpus.functions import decoders
from webcorpus.operators import graph, metrics, pacing, profile
from webcorpus.operators.fetches import exclude_listed_domains
from webcorpus.operators.ordered import SlicedGroups, get_top_n_per_group
from webcorpus.operators.robots import build_host_policies
from webcorpus.operators.zorder import cluster_by_zorder
from webcorpus.plans.page_table import url_change_model
from webcorpus.plans.urls import robots_allowed_urls


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about half the rows share a hot key and a quarter have a null key."""
    rng = Random(1)
    keys = (
        rng.choice(["hot", "hot", None, f"cold-{rng.randrange(40)}"])
        for _ in range(4000)
    )
    rows = [
        (key, row_id, rng.choice([None] * 300 + [row_id]))
        for row_id, key in enumerate(keys)
    ]
    return create_df(
        create_large_scale_session(spark), "key string, id int, rare int", rows
    )


def test_sliced_groups_split_hot_key_and_match_window_functions(skewed):
    groups = SlicedGroups.of(skewed, ["key"], ["id"])
    assert groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] < 1000
    ordered_window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "*",
        F.sum("id").over(ordered_window),
        F.sum("id").over(Window.partitionBy("key")),
        last("rare", ignorenulls=True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert_same_rows(
        groups.with_totals(ids="id").with_preceding(before=col("rare")).rows(),
        expected_df,
    )


@pytest.mark.parametrize("limit", [3, 1500, None])
def test_top_n_per_group_matches_row_number_for_small_and_large_limits(skewed, limit):
    ranked_df = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    )
    expected_df = ranked_df.where(col("place") <= (limit or 4000))
    assert_same_rows(
        get_top_n_per_group(skewed, ["key"], [desc("id")], limit, "place"), expected_df
    )


def test_zorder_spreads_identical_values_across_partitions(skewed):
    partition_sizes = (
        cluster_by_zorder(skewed, ["key", "rare"], "id", 16)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert len(partition_sizes) == 16
    assert max(size for _, size in partition_sizes) < 2 * 4000 / 16


def test_hop_distances_handle_long_chain_with_back_edges(spark):
    edges = [
        (node, target)
        for node in range(18)
        for target in (node + 1, node, node // 2, max(node - 1, 0), 0)
    ]
    distances_df = graph.compute_hop_distances(
        create_df(spark, "node int", [(0,), (0,)]),
        create_df(spark, "source int, target int", edges),
    )
    assert_same_rows(distances_df, [(node, node) for node in range(19)])


def test_hop_distances_are_independent_per_start_node_on_long_cycle(spark):
    edges_df = create_df(
        spark, "source int, target int", [(node, (node + 1) % 10) for node in range(10)]
    )
    distances_df = graph.compute_hop_distances(
        create_df(spark, "start int, node int", [(0, 0), (4, 4)]), edges_df
    )
    assert_same_rows(
        distances_df,
        [(start, node, (node - start) % 10) for start in (0, 4) for node in range(10)],
    )


def test_page_rank_converges_on_periodic_graph(spark):
    star_edges = [edge for leaf in range(1, 4) for edge in ((0, leaf), (leaf, 0))]
    ranks_df = graph.page_rank(
        create_df(spark, "source int, target int", star_edges), damping=0.7
    )
    hub_score = (0.3 / 4 + 0.7) / 1.7
    assert [
        row["score"] for row in ranks_df.orderBy("node").collect()
    ] == pytest.approx([hub_score, *[(1 - hub_score) / 3] * 3], 0.01)


def test_rate_limits_detect_known_throttling_threshold(spark):
    bursts = [
        (domain, size)
        for domain in ("strict", "lenient")
        for size in (3, 12, 40)
        for _ in range(3)
    ]
    fetches = [
        make_fetch(
            100 * hour + n,
            domain=domain,
            ip="10.0.0.1",
            fetched_at=at(hours=hour, seconds=n),
        )
        | {"status": 429 if domain == "strict" and n >= 20 else 200}
        for hour, (domain, size) in enumerate([*bursts, ("barely known", 2)])
        for n in range(size)
    ]
    limits_df = pacing.rate_limits(
        create_df(spark, "page_fetches", fetches),
        create_df(spark, "monitor_events", []),
        0.05,
    )
    assert_same_rows(
        limits_df.select("domain", "advice", "limit_per_minute"),
        [
            ("strict", "slow_down", 1.2),
            ("lenient", "speed_up", 8.0),
            ("barely known", "hold", 0.2),
        ],
    )


def test_rate_limits_throttle_only_domain_triggering_abuse_events_without_http_errors(
    spark,
):
    visits = (
        [("busy", hour) for hour in range(200)]
        + [("silent", hour) for hour in range(8)]
        + [("unlucky", 0)]
    )
    fetches = [
        make_fetch(n, domain=domain, ip="1.1", fetched_at=at(hours=hour))
        for n, (domain, hour) in enumerate(visits)
    ]
    abuse_events = [
        make_event(hour, "exit", 60 * hour + 5, exit_code=2, ip="1.1")
        for hour in range(8)
    ]
    limits_df = pacing.rate_limits(
        create_df(spark, "page_fetches", fetches),
        create_df(spark, "monitor_events", abuse_events),
        0.05,
    )
    expected = [("silent", "slow_down"), ("busy", "speed_up"), ("unlucky", "hold")]
    assert_same_rows(limits_df.select("domain", "advice"), expected)


@pytest.mark.parametrize(("flagged", "others"), [(1000, []), (250, ["calm", "quiet"])])
def test_rate_limits_throttle_domain_whose_dedicated_ip_is_flagged(
    spark, flagged, others
):
    visits = [
        (domain, hour) for domain in ["flagging", *others] for hour in range(1000)
    ]
    fetches = [
        make_fetch(n, domain=domain, ip=domain, fetched_at=at(hours=hour))
        for n, (domain, hour) in enumerate(visits)
    ]
    abuse_events = [
        make_event(hour, "exit", 60 * hour + 5, exit_code=2, ip="flagging")
        for hour in range(flagged)
    ]
    limits_df = pacing.rate_limits(
        create_df(spark, "page_fetches", fetches),
        create_df(spark, "monitor_events", abuse_events),
        0.02,
    )
    expected = {
        (domain, "slow_down" if domain == "flagging" else "speed_up")
        for domain, _ in visits
    }
    assert_same_rows(limits_df.select("domain", "advice"), expected)


def test_rate_limits_do_not_throttle_domain_flagged_only_alongside_another(spark):
    visits = [("bystander", hour) for hour in range(1000)] + [
        ("flagging", hour) for hour in range(400)
    ]
    fetches = [
        make_fetch(n, domain=domain, ip="1.1", fetched_at=at(hours=hour))
        for n, (domain, hour) in enumerate(visits)
    ]
    abuse_events = [
        make_event(hour, "exit", 60 * hour + 5, exit_code=2, ip="1.1")
        for hour in range(400)
    ]
    limits_df = pacing.rate_limits(
        create_df(spark, "page_fetches", fetches),
        create_df(spark, "monitor_events", abuse_events),
        0.02,
    )
    assert_same_rows(
        limits_df.select("domain", "advice"),
        [("flagging", "slow_down"), ("bystander", "speed_up")],
    )


def test_multi_year_gap_fill_is_balanced_across_partitions(spark):
    events_df = create_df(
        spark,
        "monitor_events",
        [make_event(1, "exit", -5 * 10**6), make_event(2, "exit", 0)],
    )
    metrics_df = metrics.compute_cluster_metrics(
        metrics.count_events_per_period(events_df),
        metrics.compute_node_deltas(metrics.get_node_lifecycles(events_df)),
    )
    partition_sizes = [
        row["count"]
        for row in metrics_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10**6 + 1
    assert max(partition_sizes) < 1.5 * 10**6 / spark.sparkContext.defaultParallelism


def test_large_sitemap_decoding_uses_bounded_memory_and_detects_malformed_closing_tag():
    entries = "".join(
        f"<url><loc>https://a.example/{n}</loc><note>{'x' * 900}</note></url>"
        for n in range(60_000)
    )
    compressed_bodies = [
        gzip.compress(f"<urlset>{entries}{end_tag}".encode(), 1)
        for end_tag in ("</urlset>", "</urlse>")
    ]
    batch = pa.record_batch(
        {"id": [1, 2], "body": pa.nulls(2, pa.string()), "body_gz": compressed_bodies}
    )
    tracemalloc.start()
    decoded = pa.Table.from_batches(decoders._decode_batches([batch]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(entries) / 3
    assert decoded["entry_no"].to_pylist() == [None, *range(1, 60_001), None]
    assert decoded["problem"].drop_null().to_pylist() == ["malformed XML"]


def test_change_model_does_not_train_on_data_after_cutoff(spark, inputs, outputs):
    """News pages change before the cutoff and docs pages after it, so a model without data leakage has an AUC of 0."""
    pages = [
        (f"https://a.example/{section}/{n}", section, n % 2)
        for section in ("news", "docs")
        for n in range(20)
    ]
    fetches = [
        make_fetch(
            fetch_id,
            key,
            fetched_at=at(days=9 * after_cutoff),
            html="new" if (section == "docs") == after_cutoff else "<p>page</p>",
        )
        for fetch_id, (key, section, after_cutoff) in enumerate(pages)
    ]
    data_dir = inputs(
        stored_pages=[stored(key) for key, _, _ in pages], page_fetches=fetches
    )
    url_change_model(spark, data_dir, outputs.folder, cutoff=date(2025, 3, 5))
    assert_same_rows(outputs.read("model_quality"), [(20, 10, 0.0)])


def test_auc_gives_ties_half_weight(spark):
    predictions_df = create_df(
        spark,
        "label boolean, score double",
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)],
    )
    assert_same_rows(
        profile.area_under_roc(predictions_df, "label", "score"), [(4, 2, 0.875)]
    )


def test_describe_matches_pandas_on_flattened_structs(spark):
    rows = [
        (
            "x",
            {"cores": n * n, "memory": {"gb": n / 3 if n % 4 else None}, "zones": [1]},
        )
        for n in range(10)
    ]
    schema = "name string, spec struct<cores: int, memory: struct<gb: double>, zones: array<int>>"
    flat_df = profile.flatten_structs(create_df(spark, schema, rows))
    assert flat_df.columns == ["name", "spec.cores", "spec.memory.gb", "spec.zones"]
    assert_same_rows(
        profile.describe(flat_df), flat_df.toPandas().describe().T.itertuples()
    )


def test_describe_returns_categorical_stats_without_numeric_columns(spark):
    df = create_df(
        spark, "flag boolean, note string", [(True, None), (False, None), (True, None)]
    )
    assert_same_rows(
        profile.describe(df), [("flag", 3, 2, "true", 2), ("note", 0, 0, None, 0)]
    )


def test_prefix_lookup_for_large_robots_file_matches_brute_force(spark, inputs):
    rng = Random(2)

    def make_path(alphabet: str, max_length: int) -> str:
        return "/" + "".join(rng.choices(alphabet, k=rng.randint(2, max_length)))

    rules = [
        f"{rng.choice(['Allow', 'Disallow'])}: {make_path('aabbéé//*$', 6)}"
        for _ in range(300)
    ]
    robots_file = make_response(
        1, "robots", "\n".join(["User-agent: *", "Disallow: *bbb$", *rules])
    )
    fetches = [
        make_fetch(fetch_id, "https://a.example" + make_path("abcé/", 7))
        for fetch_id in range(400)
    ]
    data_dir = inputs(site_fetches=[robots_file], page_fetches=fetches)
    assert (
        build_host_policies(create_df(spark, "site_fetches", [robots_file])).count()
        > 100
    )
    assert_same_rows(
        robots_allowed_urls(spark, data_dir),
        MODELS["robots_allowed_urls"](Tables(data_dir)),
    )


def test_flattens_deeply_nested_json(spark):
    documents_df = create_df(
        spark, "id int, body string", [(1, '{"a":' * 2000 + "7" + "}" * 2000)]
    )
    leaves_df = profile.explode_leaves(
        profile.parse_documents(documents_df, "id", "body")
    )
    assert_same_rows(
        leaves_df.select("path", "number_value"), [(".".join("a" * 2000), 7.0)]
    )


def test_blocklist_excludes_domains_and_subdomains(spark):
    domains_df = create_df(
        spark,
        "domain string",
        [("a.example",), ("www.a.example",), ("aa.example",), (None,)],
    )
    blocklist_df = create_df(
        spark, "domain string", [("A.example",), ("a.example",), (None,)]
    )
    assert_same_rows(
        exclude_listed_domains(domains_df, blocklist_df), [("aa.example",), (None,)]
    )
