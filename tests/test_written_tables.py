"""Tests for job side outputs: quarantine tables, partitioned outputs, seed files and reports.

The malformed documents in these tests are synthetic.
"""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, length, lit

from tests.support.compare import assert_same_rows
from tests.support.rows import (
    checkpoint,
    make_cloud_page,
    make_event,
    make_fetch,
    make_response,
    make_seed_list,
    sitemap,
    stored,
)
from tests.support.tables import at, create_df
from webcorpus.functions.urls import DomainPatterns
from webcorpus.operators.metrics import Alarm
from webcorpus.plans import (
    executions,
    fleet,
    monitoring,
    pages,
    profiling,
    results,
    seeds,
    sitemaps,
    storage,
    wordpress,
)
from webcorpus.sources.dataset import ResultStore
from webcorpus.sources.outputs import Outputs
from webcorpus.sources.raw_files import read_seed_lists
from webcorpus.sources.tables import (
    SchemaMismatchError,
    register_tables,
    get_table_path,
)


def folder(outputs: Outputs, table: str, partition: str):
    """Read one partition of a table directly as Parquet, as an external reader would."""
    return outputs.spark.read.parquet(*outputs.table(table).folders([partition]))


def read_csv_rows(outputs: Outputs, table: str, partition: str) -> list[dict]:
    files = [
        file
        for path in outputs.table(table).folders([partition])
        for file in Path(path).glob("*/*.csv")
    ]
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_seed_ingest_partitions_seeds_quarantines_invalid_lines_and_overwrites_output(
    spark, inputs, outputs
):
    lines = [
        "url,domain,hidden",
        "https://a.example/,,true",
        "https://b.example/,,",
        "nowhere,,",
        "",
        "a,b",
    ]
    data_dir = inputs(url_lists=make_seed_list(*lines))
    for _ in range(2):
        seeds.seed_list_ingest(spark, data_dir, outputs.folder)
    assert_same_rows(
        folder(outputs, "seeds", "hidden").select("url_key"), [["https://a.example/"]]
    )
    assert_same_rows(
        folder(outputs, "seeds", "visible").select("url_key"), [["https://b.example/"]]
    )
    assert_same_rows(
        outputs.read("rejected_lines").select("list_id", "line_no", "reason"),
        [
            (7, 4, "scheme is not http or https"),
            (7, 6, "not three well-formed CSV fields"),
        ],
    )


def test_generated_seed_files_round_trip_through_ingest(spark, inputs, outputs):
    special_chars_url = 'https://a.example/x,"y"\\'
    responses = [
        sitemap(
            1,
            special_chars_url,
            "https://b.example/1",
            "https://a.example/old",
            "https://c.test/",
            "no url",
        ),
        sitemap(2, "https://b.example/secret", hidden=True),
        make_response(3, "sitemap", "<urlset><url>"),
    ]
    data_dir = inputs(
        site_fetches=responses, stored_pages=[stored("https://a.example/old")]
    )
    seeds.sitemap_seed_generation(
        spark, data_dir, outputs.folder, DomainPatterns(include=["*"])
    )
    seeds_df = seeds.sitemap_seed_generation(spark, data_dir, outputs.folder)

    expected_visible = [
        (special_chars_url, "a.example", "false"),
        ("https://b.example/1", "b.example", "false"),
    ]
    assert_same_rows(read_csv_rows(outputs, "seed_lists", "visible"), expected_visible)
    assert_same_rows(
        read_csv_rows(outputs, "seed_lists", "hidden"),
        [("https://b.example/secret", "b.example", "true")],
    )
    assert_same_rows(
        outputs.read("unreadable_sitemaps").select("response_id", "reason"),
        [(3, "malformed XML")],
    )
    assert_same_rows(
        outputs.read("invalid_urls").select("response_id", "entry_no", "loc"),
        [(1, 5, "no url")],
    )

    seed_lists_df = read_seed_lists(
        spark, outputs.table("seed_lists").folders(), execution_id=2
    )
    columns = ["url_key", "domain", "hidden"]
    assert_same_rows(
        seeds.ingest_seed_lists(seed_lists_df, outputs).select(*columns),
        seeds_df.select(*columns),
    )


def test_sitemap_extraction_partitions_entries_and_quarantines_unreadable_sitemaps(
    spark, inputs, outputs
):
    responses = [
        sitemap(1, "open"),
        sitemap(2, "secret", hidden=True),
        make_response(3, "sitemap", None, body_gz=b"not gzip"),
        make_response(4, "sitemap", "<html/>"),
        make_response(5, "sitemap", None),
    ]
    sitemaps.sitemap_entry_extraction(
        spark, inputs(site_fetches=responses), outputs.folder
    )
    assert_same_rows(
        folder(outputs, "sitemap_entries", "hidden").select("loc"), [["secret"]]
    )
    assert_same_rows(
        outputs.read("unreadable_sitemaps").select("response_id", "reason"),
        [(3, "not gzip-compressed UTF-8"), (4, "not a sitemap"), (5, "no body")],
    )


def test_robots_extraction_deduplicates_sitemap_urls(spark, inputs, outputs):
    responses = [
        make_response(response_id, "robots", "Sitemap: https://a.example/map.xml")
        for response_id in (1, 2)
    ]
    sitemaps.robots_rule_extraction(
        spark, inputs(site_fetches=responses), outputs.folder
    )
    assert_same_rows(
        outputs.read("announced_sitemaps"), [("a.example", "https://a.example/map.xml")]
    )


def test_post_ingest_partitions_posts_and_quarantines_invalid_records(
    spark, inputs, outputs
):
    responses = [
        make_response(1, "api", '[{"id": 1}, {"link": "no id"}]', hidden=True),
        make_response(2, "api", '[{"id": 2}]'),
        make_response(3, "api", '[{"id": 3'),
    ]
    wordpress.wordpress_post_ingest(
        spark, inputs(site_fetches=responses * 2), outputs.folder
    )
    assert_same_rows(folder(outputs, "posts", "hidden").select("post_id"), [[1]])
    assert_same_rows(folder(outputs, "posts", "visible").select("post_id"), [[2]])
    assert_same_rows(
        outputs.read("rejected_posts").select("response_id", "element_no", "reason"),
        [(1, 2, "no integer id"), (3, None, "not a JSON array")],
    )


def test_post_ingest_handles_oversized_strings_and_deep_nesting(spark, inputs, outputs):
    oversized_json = json.dumps(
        [{"id": 1, "content": {"rendered": "x" * 20_000_001}}, {"id": 2}]
    )
    nested_json = '[{"id": 3, "meta": ' + "[" * 50_000 + "]" * 50_000 + "}]"
    responses = [
        make_response(1, "api", oversized_json),
        make_response(2, "api", nested_json),
    ]
    posts_df = wordpress.wordpress_post_ingest(
        spark, inputs(site_fetches=responses), outputs.folder
    )
    assert_same_rows(
        posts_df.select("post_id", length("content")),
        [(1, 20_000_001), (2, None), (3, None)],
    )
    assert outputs.read("rejected_posts").count() == 0


def test_link_seeds_include_only_unfetched_or_retryable_urls(spark, inputs):
    statuses = [404, 403, 301, 200, 429, 503, None]
    page = make_fetch(
        0, html="".join(f'<a href="/{status}">' for status in [*statuses, "new"])
    )
    link_fetches = [
        make_fetch(n, f"https://a.example/{status}", status=status)
        for n, status in enumerate(statuses, 1)
    ]
    seeds_df = seeds.link_seed_generation(
        spark, inputs(page_fetches=[page, *link_fetches])
    )
    expected = [
        (f"https://a.example/{path}", path != "new") for path in (429, 503, None, "new")
    ]
    assert_same_rows(seeds_df.select("url_key", "is_retry"), expected)


def test_handoff_and_prioritised_seeds_are_written_in_rank_order(
    spark, tmp_path, inputs, outputs
):
    entries = "".join(
        f"<url><loc>https://a.example/{n}</loc><priority>0.{n}</priority></url>"
        for n in (1, 2, 3)
    )
    max_length_url = "https://a.example?" + "q" * 2030
    data_dir = inputs(
        url_lists=make_seed_list(
            "header",
            '"https://a.example/z,""é""",,',
            f"{max_length_url},,",
            "https://www.b.example/,,",
        ),
        site_fetches=[make_response(1, "sitemap", f"<urlset>{entries}</urlset>")],
        page_fetches=[make_fetch(1, html='<a href="/0">')],
    )
    (tmp_path / "blocked.txt").write_text("b.example\n")
    handoff_df = seeds.next_crawl_handoff(
        spark, data_dir, outputs.folder, block_list=str(tmp_path / "blocked.txt")
    )
    seeds.seed_prioritisation(spark, data_dir, outputs.folder, budget=2)
    expected = [
        max_length_url,
        *(f"https://a.example/{path}" for path in ('z,"é"', 3, 2, 1, 0)),
    ]
    assert [
        row["url"] for row in read_csv_rows(outputs, "handoff_lists", "visible")
    ] == expected
    assert [
        row["url"] for row in read_csv_rows(outputs, "prioritised_lists", "visible")
    ] == expected[2:4]
    assert handoff_df.count() == len(expected)


def test_api_targets_are_written_as_seed_lists(spark, inputs, outputs):
    data_dir = inputs(
        page_fetches=[
            make_fetch(1, "http://a.example:81/", html="/wp-json", hidden=True)
        ]
    )
    wordpress.wordpress_api_targets(
        spark, data_dir, outputs.folder, endpoints=["media"]
    )
    expected = [("http://a.example/wp-json/wp/v2/media", "a.example", "true")]
    assert_same_rows(read_csv_rows(outputs, "api_seed_lists", "hidden"), expected)


def test_json_ld_is_stored_intact_and_malformed_blocks_are_quarantined(
    spark, inputs, outputs
):
    item = {"@type": "Product", "offers": [{"price": 1.5}]}
    html = "".join(
        f'<script type="application/ld+json">{block}</script>'
        for block in ("{oops", json.dumps(item))
    )
    pages.page_json_ld(
        spark, inputs(page_fetches=[make_fetch(1, html=html)]), outputs.folder
    )
    assert json.loads(outputs.read("json_ld_items").first()["item_json"]) == item
    assert_same_rows(outputs.read("malformed_json_ld"), [(1, 1, "{oops")])


def test_deduplication_preserves_all_columns_and_is_idempotent(spark, inputs, outputs):
    rows = [
        make_fetch(1),
        make_fetch(2, duration_ms=5),
        make_fetch(3, fetched_at=at(days=-1)),
        make_fetch(4, None),
        make_fetch(5, None),
    ]
    source_path = get_table_path(inputs(page_fetches=rows), "page_fetches")
    metrics = results.deduplicate_results(
        spark, source_path, outputs.path("once"), ["url"]
    )
    assert metrics == {
        "dedup_columns": "url",
        "rows_in": 5,
        "rows_out": 2,
        "rows_dropped": 3,
        "kept_duration_ms": 5,
    }
    assert_same_rows(
        outputs.read("once"), create_df(spark, "page_fetches", [rows[1], rows[4]])
    )
    assert (
        results.deduplicate_results(
            spark, outputs.path("once"), outputs.path("twice"), ["url"]
        )["rows_dropped"]
        == 0
    )


@pytest.mark.parametrize("columns", [[], ["url", "colour"]])
def test_deduplication_rejects_invalid_columns_before_writing(
    spark, inputs, outputs, columns
):
    with pytest.raises(ValueError, match="dedup columns"):
        results.deduplicate_results(
            spark, get_table_path(inputs(), "page_fetches"), outputs.folder, columns
        )
    assert not Path(outputs.folder).exists()


def test_content_deduplication_keeps_first_fetch_with_all_columns(
    spark, inputs, outputs
):
    rows = [
        make_fetch(1, ip="10.0.0.1"),
        make_fetch(2, html="other"),
        make_fetch(3, "https://b.example/"),
    ]
    results.content_duplicates(spark, inputs(page_fetches=rows * 2), outputs.folder)
    assert_same_rows(
        outputs.read("kept_fetches"), create_df(spark, "page_fetches", rows[:2])
    )


def test_result_store_overwrites_and_reads_date_partitions_independently(
    spark, outputs
):
    store = ResultStore(spark, outputs.folder, domain_groups=4)
    rows = [
        make_fetch(
            fetch_id,
            domain=f"{fetch_id % 8}.example",
            fetched_at=at(days=fetch_id // 8),
        )
        for fetch_id in range(16)
    ]
    store.write(
        create_df(spark, "page_fetches", rows).withColumn(
            "env", explode(lit(["update", "test"]))
        )
    )
    first_day_files = set(store.read("update", date(2025, 3, 3)).inputFiles())
    assert len(first_day_files) > 1
    assert all(
        "/update/results/" in file and "crawl_date=2025-03-03" in file
        for file in first_day_files
    )

    reopened_store = ResultStore(spark, outputs.folder)
    second_day_df = create_df(
        spark,
        "page_fetches",
        [make_fetch(99, domain="3.example", fetched_at=at(days=1))],
    )
    reopened_store.write(second_day_df.withColumn("env", lit("update")))
    assert reopened_store.read("test").count() == 16
    assert (
        set(reopened_store.read("update", date(2025, 3, 3)).inputFiles())
        == first_day_files
    )
    assert_same_rows(
        reopened_store.read("update", date(2025, 3, 4)).select("fetch_id"), [[99]]
    )
    assert_same_rows(
        reopened_store.read("update", domain="3.example").select("fetch_id"),
        [[3], [99]],
    )


def test_notifications_and_requests_are_partitioned(spark, inputs, outputs):
    request = {
        "started_at": at(),
        "input_json": '{"notifications_enabled": true}',
        "settings_json": "{}",
    }
    data_dir = inputs(
        crawl_executions=[
            {"execution_id": 1, "clusters_env": " ", **request},
            {"execution_id": 2, **request},
        ],
        stage_checkpoints=[
            checkpoint(1, "a", "RUNNING"),
            checkpoint(2, "a", "SUCCEEDED"),
            checkpoint(3, "b", "FAILED"),
        ],
    )
    for job in (
        executions.stage_notices,
        executions.execution_request_validation,
        executions.execution_resume_points,
    ):
        job(spark, data_dir, outputs.folder)
    assert_same_rows(folder(outputs, "notices", "user").select("stage"), [["a"]])
    assert_same_rows(folder(outputs, "notices", "admin").select("stage"), [["b"]])
    assert_same_rows(
        folder(outputs, "requests", "accepted").select("execution_id"), [[1]]
    )
    assert_same_rows(
        folder(outputs, "requests", "rejected").select("problem"), [["no_cluster_list"]]
    )
    assert_same_rows(
        outputs.read("latest_checkpoints").select("checkpoint_id"), [[2], [3]]
    )


def test_alarms_apply_configured_thresholds_and_notify_once_per_new_breach(
    spark, inputs, outputs
):
    events = [
        make_event(event_id, "exit", minute)
        for event_id, minute in enumerate([0, 14, 15, 29, 30, 45, 46])
    ]
    alarm = Alarm("busy", "pods_processed", ">=", 2, 900)
    breaches_df = monitoring.monitor_alarms(
        spark, inputs(monitor_events=events), outputs.folder, [alarm]
    )
    expected = [(at(), True), (at(minutes=15), False), (at(minutes=45), True)]
    assert_same_rows(breaches_df.select("period_start", "is_new"), expected)
    notifications_df = outputs.read("admin_notices").select("period_start", "recipient")
    assert_same_rows(notifications_df, [(at(), "admin"), (at(minutes=45), "admin")])


@pytest.mark.parametrize(
    "definition",
    [("colour", ">", 1, 300), ("nodes", "!=", 1, 300), ("nodes", ">", 1, 90)],
)
def test_invalid_alarm_definitions_are_rejected(definition):
    with pytest.raises(ValueError, match="alarm odd"):
        Alarm("odd", *definition)


def test_cleanup_reports_totals_remaining_objects_and_confirmations(
    spark, inputs, outputs
):
    listing_rows = [("a/1", "before", 5), ("a/2", "before", 7), ("b/1", "before", 1)]
    listing_rows += [("a/2", "after", 7), ("a/3", "after", 2)]
    data_dir = inputs(
        crawl_executions=[
            {
                "execution_id": 1,
                "input_json": '{"s3_deletion_config": {"folders": ["a/", "b/"]}}',
            }
        ],
        stage_checkpoints=[checkpoint(0, "schedule_s3_deletion", "SUCCEEDED")],
        object_listings=[
            dict(zip(("object_key", "phase", "size_bytes"), row), execution_id=1)
            for row in listing_rows
        ],
    )
    storage.storage_cleanup_plan(spark, data_dir, outputs.folder)
    storage.storage_cleanup_check(spark, data_dir, outputs.folder)
    assert_same_rows(
        outputs.read("deletion_totals"),
        [(1, "a/", at(days=1), 2, 12), (1, "b/", at(days=1), 1, 1)],
    )
    assert_same_rows(
        outputs.read("remaining_objects"),
        [(1, "a/", "a/2", 7, True), (1, "a/", "a/3", 2, False)],
    )
    assert_same_rows(outputs.read("confirmations"), [(1, 2, 3, 1, 1, 9, "not_clean")])


def test_unreadable_listings_and_feeds_are_reported(spark, inputs, outputs):
    interface = {
        "NetworkInterfaceId": "e1",
        "TagSet": [{"Key": "karpenter.sh/discovery", "Value": "north"}],
    }
    data_dir = inputs(
        crawl_executions=[
            {
                "execution_id": 1,
                "settings_json": '{"clusters": {"n": {"name": "north"}}}',
            }
        ],
        stage_checkpoints=[checkpoint(0, "cluster_destroy", "SUCCEEDED")],
        cloud_pages=[
            make_cloud_page(
                1, "interfaces", json.dumps({"NetworkInterfaces": [interface]})
            ),
            make_cloud_page(2, "instances", '{"Reserv'),
            make_cloud_page(3, "instances", '{"Error": "Throttled"}'),
            make_cloud_page(4, "spot_feed", "[1]"),
        ],
        cluster_probes=[
            {"probe_id": probe_id, "pods": {"exit_code": exit_code, "stdout": stdout}}
            for probe_id, (exit_code, stdout) in enumerate(
                [(0, "{}"), (0, "{"), (1, "{}"), (None, None)]
            )
        ],
    )
    for job in (
        fleet.termination_check,
        fleet.pod_dump_exit_codes,
        profiling.spot_feed_profile,
    ):
        job(spark, data_dir, outputs.folder)
    assert_same_rows(outputs.read("orphan_counts"), [(1, "interface", 1)])
    assert_same_rows(outputs.read("unreadable_feeds"), [[4]])
    expected_reasons = [(2, "not a JSON object"), (3, "error: Throttled")]
    assert_same_rows(
        outputs.read("unreadable_pages").select("dump_id", "reason"), expected_reasons
    )
    expected_reasons = [
        (1, "not a JSON object"),
        (2, "command failed"),
        (3, "no answer"),
    ]
    assert_same_rows(
        outputs.read("unreadable_listings").select("probe_id", "reason"),
        expected_reasons,
    )


def test_tables_registered_in_database_are_visible_to_other_sessions(spark, inputs):
    data_dir = inputs(page_fetches=[make_fetch(1)])
    spark.sql("CREATE DATABASE crawl")
    for _ in range(2):
        register_tables(spark, data_dir, ["page_fetches"], "crawl")
    assert_same_rows(
        spark.newSession().sql("SELECT fetch_id FROM crawl.page_fetches"), [[1]]
    )


def test_schema_mismatch_prevents_registering_any_table(spark, inputs):
    session, data_dir = spark.newSession(), inputs()
    mismatched_df = create_df(
        spark, "runbook_id int, file_path string, markdown string", [(1, "a.md", "")]
    )
    mismatched_df.write.parquet(get_table_path(data_dir, "runbooks"), mode="overwrite")
    with pytest.raises(SchemaMismatchError, match="runbook_id"):
        register_tables(session, data_dir, ["page_fetches", "runbooks"])
    assert not session.catalog.tableExists("page_fetches")
