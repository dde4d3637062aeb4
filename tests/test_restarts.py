"""Stateful batch jobs are idempotent and produce the same tables when restarted after a failure."""

import json

import pytest

from tests.support.compare import assert_same_rows
from tests.support.faults import stopped_before_creating, expect_failure_before_commit
from tests.support.rows import make_event, make_fetch, make_seed_list, sitemap, stored
from tests.support.tables import at, create_df, write_tables
from webcorpus.plans.iteration import crawl_iteration
from webcorpus.plans.monitoring import blocked_ip_upsert
from webcorpus.plans.page_table import (
    crawl_results_upsert,
    incremental_upsert,
    open_page_store,
    optimised_page_upsert,
)
from webcorpus.plans.requested import requested_crawl_run
from webcorpus.plans.urls import approx_urls_per_domain
from webcorpus.sources.checkpoints import CheckpointLog
from webcorpus.sources.page_store import PageStore
from webcorpus.sources.versioned import Batch

SITE = "https://a.example"
EXPECTED_SUMMARY = [("a.example", 2, 1, 4, 1, 1, 1)]


@pytest.fixture
def crawl(inputs) -> str:
    lines = ["url,domain,hidden", f"{SITE}/new,,", f"{SITE}/gone,,", "rejected"]
    return inputs(
        url_lists=make_seed_list(*lines),
        stored_pages=[stored(f"{SITE}/{name}") for name in ("same", "edited", "idle")],
        page_fetches=[
            make_fetch(1, f"{SITE}/same"),
            make_fetch(2, f"{SITE}/edited", html="second"),
            make_fetch(3, f"{SITE}/edited", html="third", fetched_at=at(weeks=1)),
            make_fetch(4, f"{SITE}/new", fetched_at=at(weeks=2)),
            make_fetch(5, f"{SITE}/gone", status=404),
            make_fetch(6, f"{SITE}/slow", status=None),
            make_fetch(7, ""),
        ],
        site_fetches=[sitemap(1, f"{SITE}/new", f"{SITE}/next")],
    )


def test_upsert_writes_reports_and_is_idempotent(spark, crawl, outputs):
    with expect_failure_before_commit("pages", 1):
        crawl_results_upsert(spark, crawl, outputs.folder)
    assert not outputs.table("pages").exists()

    first_run_df = crawl_results_upsert(spark, crawl, outputs.folder)
    assert_same_rows(
        outputs.read("merge_counts"),
        [("insert", 1), ("update", 1), ("unchanged", 1), ("keep", 1)],
    )
    expected_reasons = [(5, "status 404"), (6, "timeout"), (7, "missing URL")]
    assert_same_rows(
        outputs.read("unusable_fetches").select("fetch_id", "reason"), expected_reasons
    )
    assert_same_rows(
        outputs.read("pages").filter("op = 'update'").select("html"), [["third"]]
    )

    assert_same_rows(crawl_results_upsert(spark, crawl, outputs.folder), first_run_df)
    assert outputs.table("pages").version.number == 1


def test_upsert_reports_merge_counts_after_post_commit_failure(
    spark, crawl, inputs, outputs
):
    with expect_failure_before_commit("merge_counts", 1):
        crawl_results_upsert(spark, crawl, outputs.folder)
    merged_df = crawl_results_upsert(
        spark, inputs(page_fetches=[make_fetch(1, f"{SITE}/same")]), outputs.folder
    )
    assert_same_rows(
        merged_df.select("fetch_id", "op"),
        [(0, "keep"), (1, "unchanged"), (3, "update"), (4, "insert")],
    )
    assert_same_rows(
        outputs.read("merge_counts"),
        [("insert", 1), ("update", 1), ("unchanged", 1), ("keep", 1)],
    )
    assert outputs.table("pages").version.number == 1

    merged_df = crawl_results_upsert(
        spark,
        inputs(page_fetches=[make_fetch(9, f"{SITE}/more")]),
        outputs.folder,
        optimize=True,
    )
    assert_same_rows(
        merged_df.groupBy("op").count(), [("insert", 1), ("unchanged", 3), ("keep", 1)]
    )
    assert outputs.table("pages").version.number == 2


def test_pending_batches_are_readable_immediately_and_merged_into_tiles_together(
    spark, inputs, outputs
):
    data_dir = inputs(stored_pages=[stored(f"{SITE}/idle")])

    def add_batch(batch_id: int, *fetches: dict) -> PageStore:
        store = open_page_store(spark, data_dir, outputs)
        store.add(
            create_df(spark, "page_fetches", fetches),
            Batch("stream", batch_id),
            max_waiting=3,
        )
        return store

    initial_tiles = set(add_batch(0, make_fetch(5)).table.folders())
    add_batch(1, make_fetch(7), make_fetch(8, "https://b.example/"))
    for _ in range(2):
        store = add_batch(2, make_fetch(6))
    assert (store.waiting_batches(), initial_tiles - set(store.table.folders())) == (
        2,
        set(),
    )
    assert_same_rows(store.read().select("fetch_id"), [[0], [7], [8]])
    assert_same_rows(store.read_host("a.example").select("fetch_id"), [[0], [7]])

    add_batch(3, make_fetch(9, fetched_at=at(days=-1)))
    assert_same_rows(outputs.read("pages").select("fetch_id"), [[0], [7], [8]])
    add_batch(4, make_fetch(10)).merge(
        create_df(spark, "page_fetches", [make_fetch(11, "https://b.example/")])
    )
    assert_same_rows(outputs.read("pages").select("fetch_id"), [[0], [10], [11]])


def test_optimised_upsert_skips_replayed_batches_and_applies_new_ones(
    spark, crawl, inputs, outputs
):
    with expect_failure_before_commit("pages", 2):
        optimised_page_upsert(spark, crawl, outputs.folder)
    for _ in range(2):
        pages_df = optimised_page_upsert(spark, crawl, outputs.folder)
        assert_same_rows(pages_df.groupBy("table_version").count(), [(1, 4), (2, 4)])
        assert outputs.table("pages").version.number == 2
    pages_df = optimised_page_upsert(
        spark,
        inputs(page_fetches=[make_fetch(9, fetched_at=at(weeks=9))]),
        outputs.folder,
    )
    assert_same_rows(pages_df.groupBy("table_version").count(), [(1, 4), (2, 5)])


def test_incremental_upsert_resumes_at_first_missing_week(spark, crawl, outputs):
    with expect_failure_before_commit("pages", 2):
        incremental_upsert(spark, crawl, outputs.folder)
    assert_same_rows(outputs.read("pages").select("fetch_id"), [[0], [1], [2]])
    for _ in range(2):
        pages_df = incremental_upsert(spark, crawl, outputs.folder)
        assert_same_rows(
            pages_df.select("fetch_id", "changes"), [(0, 0), (1, 0), (3, 2), (4, 1)]
        )
        assert outputs.table("pages").version.number == 3


def test_incremental_upsert_reprocesses_week_with_late_data(spark, inputs, outputs):
    incremental_upsert(spark, inputs(page_fetches=[make_fetch(1)]), outputs.folder)
    pages_df = incremental_upsert(
        spark, inputs(page_fetches=[make_fetch(2, f"{SITE}/late")]), outputs.folder
    )
    assert_same_rows(pages_df.select("fetch_id", "changes"), [(1, 1), (2, 1)])


def test_incremental_upsert_merges_smaller_second_batch_and_counts_week_once(
    spark, tmp_path, outputs
):
    first_dir = write_tables(
        tmp_path / "first",
        page_fetches=[
            make_fetch(fetch_id, f"{SITE}/{fetch_id}") for fetch_id in (1, 2, 3)
        ],
    )
    second_dir = write_tables(
        tmp_path / "second",
        page_fetches=[
            make_fetch(4, f"{SITE}/4"),
            make_fetch(5, f"{SITE}/1", html="new"),
        ],
    )
    for data_dir in (first_dir, second_dir, first_dir, second_dir):
        pages_df = incremental_upsert(spark, data_dir, outputs.folder)
    assert_same_rows(
        pages_df.select("fetch_id", "changes"), [(2, 1), (3, 1), (4, 1), (5, 1)]
    )
    assert outputs.table("pages").version.number == 2


def test_blocked_ip_upsert_includes_late_arriving_detections(spark, inputs, outputs):
    def make_detection(event_id: int, minutes: int) -> dict:
        return make_event(
            event_id, "exit", minutes, exit_code=2, ip=f"10.0.0.{event_id}"
        )

    blocked_ip_upsert(
        spark, inputs(monitor_events=[make_detection(1, 5)]), outputs.folder
    )
    late_events = [
        make_detection(1, 5),
        make_detection(2, 5),
        make_detection(3, 4),
        make_detection(4, -20_000),
    ]
    blocked_df = blocked_ip_upsert(
        spark, inputs(monitor_events=late_events), outputs.folder
    )
    assert_same_rows(
        blocked_df.select("ip", "detections"),
        [(f"10.0.0.{event_id}", 1) for event_id in (1, 2, 3, 4)],
    )


def test_blocked_ip_upsert_counts_replayed_detections_once(spark, inputs, outputs):
    detections = [
        make_event(n, "exit", -n, exit_code=2, ip="10.0.0.1", received_at=at(weeks=n))
        for n in range(3)
    ]
    data_dir = inputs(monitor_events=detections * 2)
    with expect_failure_before_commit("blocked_ips", 2):
        blocked_ip_upsert(spark, data_dir, outputs.folder)
    for _ in range(2):
        blocked_df = blocked_ip_upsert(spark, data_dir, outputs.folder)
        assert_same_rows(
            blocked_df, [("10.0.0.1", at(minutes=-2), at(), 3, "north", None)]
        )

    same_week_detection = detections[2] | {
        "event_id": 3,
        "received_at": at(weeks=2, microseconds=1),
    }
    blocked_df = blocked_ip_upsert(
        spark,
        inputs(monitor_events=[detections[2], same_week_detection]),
        outputs.folder,
    )
    assert_same_rows(blocked_df.select("detections"), [[4]])


def test_url_sketches_persist_without_their_source_data(spark, tmp_path, outputs):
    monday_dir = write_tables(
        tmp_path / "monday", page_fetches=[make_fetch(1), make_fetch(2, f"{SITE}/once")]
    )
    tuesday_dir = write_tables(
        tmp_path / "tuesday",
        page_fetches=[make_fetch(1), make_fetch(3, fetched_at=at(days=1))],
    )
    approx_urls_per_domain(spark, monday_dir, outputs.folder)
    assert_same_rows(
        approx_urls_per_domain(spark, tuesday_dir, outputs.folder),
        [("a.example", 2, 2)],
    )


def test_iteration_recovers_from_failure_in_every_stage(spark, crawl, outputs):
    faults = [
        expect_failure_before_commit("seeds", 1),
        expect_failure_before_commit("pages", 1),
        # Fail after the pages are committed but before the stage's success is checkpointed.
        stopped_before_creating("checkpoints/000008.json"),
        expect_failure_before_commit("update/seed", 1),
    ]
    for fault in faults:
        with fault:
            crawl_iteration(spark, crawl, outputs.folder)
    for _ in range(2):
        assert_same_rows(
            crawl_iteration(spark, crawl, outputs.folder), EXPECTED_SUMMARY
        )

    for table in ("iterations/1/seeds", "pages", "seed"):
        assert outputs.table(f"update/{table}").version.number == 1
    assert_same_rows(outputs.read("update/seed").select("url"), [[f"{SITE}/next"]])
    assert outputs.read("update/iterations/1/rejected_lines").count() == 1
    checkpoints_df = CheckpointLog(
        spark, outputs.path("update/iterations/1/checkpoints"), 1
    ).read()
    assert_same_rows(
        checkpoints_df.groupBy("status").count(),
        [("RUNNING", 7), ("FAILED", 3), ("SUCCEEDED", 3)],
    )


def test_iterations_respect_stage_flags_and_carry_over_state(
    spark, crawl, inputs, outputs
):
    merge_only_flags = {"ingest_seeds": False, "generate_seeds": False}
    first_summary_df = crawl_iteration(
        spark, crawl, outputs.folder, "test", merge_only_flags
    )
    assert_same_rows(first_summary_df, [("a.example", 0, 0, 4, 1, 1, 0)])
    assert not outputs.table("test/seed").exists()

    inputs(page_fetches=[make_fetch(8, f"{SITE}/next")])
    second_summary_df = crawl_iteration(
        spark, crawl, outputs.folder, "test", iteration=2
    )
    assert_same_rows(second_summary_df, [("a.example", 2, 1, 5, 1, 0, 0)])


@pytest.mark.parametrize(
    "options", [{"env": "production"}, {"switches": {"deploy": True}}]
)
def test_iteration_rejects_unknown_environments_and_stages(
    spark, crawl, outputs, options
):
    with pytest.raises(ValueError, match="production|deploy"):
        crawl_iteration(spark, crawl, outputs.folder, **options)


def test_requested_run_resumes_and_processes_new_executions(spark, inputs, outputs):
    def make_execution(execution_id: int, env: str = "update") -> dict:
        stages = dict.fromkeys(
            ["crawl_sitemap_non_hidden", "delta_upsert", "generate_sitemap_seeds"], True
        )
        request = {
            "input_json": json.dumps({"stages": stages}),
            "settings_json": "{}",
            "clusters_env": " ",
        }
        return {
            "execution_id": execution_id,
            "started_at": at(hours=execution_id),
            "env": env,
            **request,
        }

    sitemaps = [
        sitemap(n, f"{SITE}/", f"{SITE}/late", execution_id=n) for n in (1, 2, 3)
    ]
    data_dir = inputs(
        crawl_executions=[
            make_execution(1),
            make_execution(2),
            make_execution(8, "staging"),
        ],
        page_fetches=[
            make_fetch(5),
            make_fetch(6, f"{SITE}/late", execution_id=2),
            make_fetch(4, execution_id=3, html="a tie"),
        ],
        site_fetches=[*sitemaps, sitemap(9, f"{SITE}/secret", hidden=True)],
    )
    # The second failure occurs after the pages are merged but before the stage's success is checkpointed.
    for table, version in (("update/pages", 1), ("update/checkpoints", 5)):
        with expect_failure_before_commit(table, version):
            requested_crawl_run(spark, data_dir, outputs.folder)
    inputs(crawl_executions=[make_execution(3)])
    for _ in range(2):
        stage_pivot = (
            requested_crawl_run(spark, data_dir, outputs.folder)
            .groupBy("execution_id")
            .pivot("stage")
        )
        assert_same_rows(
            stage_pivot.sum("rows_out"), [(1, 2, 1, 1), (2, 2, 1, 0), (3, 2, 1, 0)]
        )
    assert_same_rows(outputs.read("update/pages").select("fetch_id"), [[4], [6]])
    assert (
        outputs.table("update/sitemap_entries").version.number,
        outputs.read("test/pages").count(),
    ) == (2, 0)
    assert (
        outputs.read("update/checkpoints")
        .filter("status = 'FAILED' AND stage = 'delta_upsert'")
        .count()
        == 2
    )
    assert_same_rows(
        outputs.read("refused_requests"), [(8, "staging", "unknown_environment")]
    )
