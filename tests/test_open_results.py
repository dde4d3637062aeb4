"""Tolerance and invariant tests for jobs that produce estimates, predictions or file layouts."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from statistics import mean

import numpy as np
import pytest

from tests.brute_force import MODELS
from tests.brute_force.pages import links
from tests.brute_force.summaries import usable_fetches
from tests.brute_force.text import known, url_host, url_key
from tests.support.compare import assert_same_rows
from tests.support.tables import group_rows
from webcorpus.jobs import all_jobs, equivalent_sql
from webcorpus.plans.page_table import crawl_results_upsert

COVERED_JOBS = []


def parametrize_job(job: str):
    """Parametrize a test to run `job` on each dataset, and record the job as covered."""
    COVERED_JOBS.append(job)
    return pytest.mark.parametrize(
        ("job", "data"), [(job, data) for data in ("sample", "odd", "empty")]
    )


def test_all_jobs_have_result_tests():
    jobs_with_sql = {name for name, job in all_jobs().items() if equivalent_sql(job)}
    assert jobs_with_sql | set(MODELS) | set(COVERED_JOBS) == set(all_jobs())


def assert_clustered(rows):
    """Assert that rows span at least 16 balanced files with narrow domain and time ranges. Skipped below 500 rows."""
    if len(rows) < 500:
        return
    files = group_rows(rows, lambda row: row["file_no"]).values()
    assert len(files) >= 16
    assert max(map(len, files)) <= 3 * mean(map(len, files))
    for column in ("domain", "fetched_at"):
        values = known(row[column] for row in rows)
        ranges = [
            (min(file_values), max(file_values))
            for file_rows in files
            if (file_values := known(row[column] for row in file_rows))
        ]
        assert (
            mean(mean(low < value < high for value in values) for low, high in ranges)
            <= 0.6
        )


@parametrize_job("page_store_zorder")
def test_zorder_preserves_rows_and_clusters_by_domain_and_time(job_run, job, data):
    columns = ("url_key", "domain", "fetched_at")
    stored_pages = job_run.tables["stored_pages"]
    assert_same_rows(
        *(
            [[row[name] for name in columns] for row in rows]
            for rows in (job_run.rows, stored_pages)
        )
    )
    assert_clustered(job_run.rows)


@parametrize_job("optimised_page_upsert")
def test_each_upsert_batch_produces_merged_zordered_table(job_run, job, data):
    merged_sql = f"SELECT url_key, fetch_id, domain, fetched_at, html_chars FROM ({equivalent_sql(crawl_results_upsert)})"
    first_batch_sql = "(FROM page_fetches WHERE fetched_at < '2025-03-28')"
    for version, sql in enumerate(
        [merged_sql.replace("page_fetches", first_batch_sql), merged_sql], 1
    ):
        rows = [row for row in job_run.rows if row["table_version"] == version]
        assert_same_rows(
            [list(row.values())[1:-1] for row in rows],
            job_run.tables.query(sql).to_pylist(),
        )
        assert_clustered(rows)


@parametrize_job("partitioned_results_write")
def test_partitioned_results_contain_each_fetch_once(job_run, job, data):
    env_by_execution = {
        row["execution_id"]: row["env"] for row in job_run.tables["crawl_executions"]
    }

    def get_partition_key(fetch):
        env = env_by_execution.get(fetch["execution_id"])
        return env if env in ("update", "test") else "unknown", fetch[
            "fetched_at"
        ].date()

    expected = [
        (
            *key,
            len(rows),
            len(set(known(row["domain"] for row in rows))),
            sum(len(row["html"] or "") for row in rows),
        )
        for key, rows in group_rows(
            job_run.tables.once("page_fetches"), get_partition_key
        ).items()
    ]
    assert_same_rows([list(row.values())[:-1] for row in job_run.rows], expected)
    assert all(row["files"] >= 1 for row in job_run.rows)


@parametrize_job("stream_node_taints")
def test_each_flagged_node_gets_one_taint_matching_an_abuse_detection(
    job_run, job, data
):
    detections = {
        tuple(event[name] for name in job_run.columns)
        for event in job_run.tables["monitor_events"]
        if (event["kind"], event["exit_code"]) == ("exit", 2)
        and event["node"] is not None
    }
    taints = [tuple(row.values()) for row in job_run.rows]
    assert set(taints) <= detections
    assert sorted(taint[:2] for taint in taints) == sorted(
        {detection[:2] for detection in detections}
    )


@parametrize_job("host_link_rank")
def test_link_rank_is_within_one_percent_of_exact_solution(job_run, job, data):
    edges = {
        (url_host(source), url_host(target))
        for source, target, _ in links(job_run.tables)
    }
    hosts = sorted({host for edge in edges for host in edge})
    rows = sorted(job_run.rows, key=lambda row: row["host"])
    assert [row["host"] for row in rows] == hosts
    if not hosts:
        return
    adjacency = np.array(
        [
            [source != target and (source, target) in edges for source in hosts]
            for target in hosts
        ]
    )
    out_degree = adjacency.sum(axis=0)
    num_hosts = len(hosts)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / num_hosts
    )
    exact_scores = np.linalg.solve(
        np.eye(num_hosts) - 0.85 * transition_matrix,
        np.full(num_hosts, 0.15 / num_hosts),
    )
    assert [(row["in_hosts"], row["out_hosts"]) for row in rows] == list(
        zip(adjacency.sum(axis=1), out_degree)
    )
    assert [row["score"] for row in rows] == pytest.approx(exact_scores, rel=0.01)


@parametrize_job("approx_urls_per_domain")
def test_approx_distinct_url_counts_are_within_tolerance(job_run, job, data):
    fetches_by_host = group_rows(
        job_run.tables["page_fetches"], lambda row: url_host(row["url"])
    )
    assert sorted(row["host"] for row in job_run.rows) == sorted(known(fetches_by_host))
    for row in job_run.rows:
        fetches = fetches_by_host[row["host"]]
        assert row["days"] == len({fetch["fetched_at"].date() for fetch in fetches})
        assert row["approx_urls"] == pytest.approx(
            len({url_key(fetch["url"]) for fetch in fetches}), rel=0.05, abs=1
        )


@parametrize_job("approx_fetch_latency")
def test_latency_percentiles_are_within_one_percent_rank_error(job_run, job, data):
    timed_fetches = (
        row
        for row in job_run.tables.once("page_fetches")
        if None not in (row["domain"], row["duration_ms"])
    )
    fetches_by_domain = group_rows(timed_fetches, lambda row: row["domain"])
    assert sorted(row["domain"] for row in job_run.rows) == sorted(fetches_by_domain)
    for row in job_run.rows:
        durations = sorted(
            fetch["duration_ms"] for fetch in fetches_by_domain[row["domain"]]
        )
        assert row["n"] == len(durations)
        for quantile, estimate in (
            (0.5, row["p50_ms"]),
            (0.95, row["p95_ms"]),
            (0.99, row["p99_ms"]),
        ):
            assert estimate in durations
            assert bisect_right(durations, estimate) >= (quantile - 0.01) * len(
                durations
            )
            assert bisect_left(durations, estimate) <= (quantile + 0.01) * len(
                durations
            )


def change_examples(tables):
    """Yield `(url_key, changed, is_training)` for each stored page that was refetched."""
    fetches_by_key = usable_fetches(tables)
    for page in (row for row in tables["stored_pages"] if row["html"] is not None):
        fetches_with_body = (
            fetch
            for fetch in fetches_by_key.get(page["url_key"], [])
            if fetch["html"] is not None
        )
        if fetch := next(
            (
                fetch
                for fetch in fetches_with_body
                if fetch["fetched_at"] > page["fetched_at"]
            ),
            None,
        ):
            yield page["url_key"], fetch["html"] != page["html"], fetch[
                "fetched_at"
            ] < datetime(2025, 3, 28)


def area_under_curve(predictions):
    positive_scores, negative_scores = (
        [score for label, score in predictions if label is target]
        for target in (True, False)
    )
    return mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )


@parametrize_job("url_change_model")
def test_change_model_holdout_auc_is_within_tolerance_of_section_baseline(
    job_run, job, data
):
    def get_section(key):
        return key.partition("?")[0].split("/")[3]

    examples = list(change_examples(job_run.tables))
    training, holdout = (
        [example[:2] for example in examples if example[2] is is_training]
        for is_training in (True, False)
    )
    assert_same_rows(
        [(row["url_key"], row["changed"]) for row in job_run.rows], holdout
    )
    assert all(0 <= row["score"] <= 1 for row in job_run.rows)
    if data == "sample":
        training_by_section = group_rows(
            training, lambda example: get_section(example[0])
        )
        baseline = [
            (
                label,
                mean(e[1] for e in training_by_section.get(get_section(key), training)),
            )
            for key, label in holdout
        ]
        predictions = [(row["changed"], row["score"]) for row in job_run.rows]
        assert area_under_curve(predictions) >= area_under_curve(baseline) - 0.05 > 0.5


@parametrize_job("adaptive_rate_limits")
def test_rate_limits_use_exact_counts_and_are_consistent_with_advice(
    job_run, job, data
):
    detections = (
        row
        for row in job_run.tables["monitor_events"]
        if (row["kind"], row["exit_code"]) == ("exit", 2)
    )
    detections_by_ip = group_rows(detections, lambda row: row["ip"])
    window = timedelta(minutes=10)
    valid_fetches = (
        row
        for row in job_run.tables.once("page_fetches")
        if None not in (row["domain"], row["ip"])
    )
    expected = []
    for domain, rows in group_rows(valid_fetches, lambda row: row["domain"]).items():
        detection_lags = [
            [
                event["ts"] - row["fetched_at"]
                for event in detections_by_ip.get(row["ip"], [])
            ]
            for row in rows
        ]
        pre_abuse_count = sum(
            any(timedelta() <= lag <= window for lag in fetch_lags)
            for fetch_lags in detection_lags
        )
        bursts = group_rows(
            rows, lambda row: (row["ip"], (row["fetched_at"] - datetime.min) // window)
        )
        refused_count = sum(row["status"] in (403, 429) for row in rows)
        expected.append(
            (
                domain,
                len(rows),
                refused_count,
                pre_abuse_count,
                max(map(len, bursts.values())) / 10,
            )
        )
    assert_same_rows([list(row.values())[:5] for row in job_run.rows], expected)
    for row in job_run.rows:
        direction = np.sign(row["limit_per_minute"] - row["peak_per_minute"])
        assert direction == {"slow_down": -1, "hold": 0, "speed_up": 1}[row["advice"]]
        assert math.isclose(row["delay_s"] * row["limit_per_minute"], 60)
