"""Streaming job results do not depend on arrival order, micro-batch boundaries or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from tests.support import odd_crawl, odd_fleet
from tests.support.compare import assert_same_rows
from tests.support.faults import (
    INJECTED_FAILURE_MESSAGE,
    fail_on_file_create,
    version_file_suffix,
)
from tests.support.rows import make_event, make_fetch
from tests.support.tables import Tables, at, create_df, generate_tables, write_tables
from webcorpus.jobs import equivalent_sql
from webcorpus.session import in_background, run_concurrently
from webcorpus.sources.logs import EventLog
from webcorpus.sources.versioned import Batch
from webcorpus.streaming import monitor
from webcorpus.streaming.pages import stream_page_upsert
from webcorpus.streaming.runner import TriggerConfig

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Jobs that update earlier results, keyed by the last table they write in each micro-batch.
UPDATING_JOBS = {
    "event_log": monitor.stream_event_dedup,
    "metrics": monitor.exit_code_monitor,
    "exit_counts": monitor.stream_exit_counts,
    "abuse_alarms": monitor.stream_abuse_alarm,
    "silences": monitor.stream_monitor_down,
    "silence_alerts": monitor.stream_silence_alerts,
    "episodes": monitor.stream_tainted_alarm,
    "pages": stream_page_upsert,
}


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory) -> tuple[Tables, dict]:
    """Return the input tables and each job's result after four out-of-order batches, a failure and a restart.

    The failure is injected once the second batch is committed to every table but the last, so the restart
    replays a partially committed batch.
    """
    data_dir = tmp_path_factory.mktemp("data")
    output_dir = tmp_path_factory.mktemp("output")
    tasks = [
        partial(job, spark, str(data_dir), str(output_dir), ONE_FILE_PER_BATCH)
        for job in UPDATING_JOBS.values()
    ]
    source_tables = generate_tables([odd_fleet.monitor_events, odd_crawl.page_fetches])

    def write_batch(select_rows, **extra_tables) -> None:
        write_tables(
            data_dir,
            **{name: select_rows(rows) for name, rows in source_tables.items()},
            **extra_tables,
        )

    write_batch(lambda rows: rows[::3], **generate_tables([odd_crawl.stored_pages]))
    write_batch(lambda rows: rows[1::3])
    with fail_on_file_create(
        *(version_file_suffix(table, 2) for table in UPDATING_JOBS)
    ), ThreadPoolExecutor() as pool:
        for future in [pool.submit(task) for task in tasks]:
            assert INJECTED_FAILURE_MESSAGE in str(future.exception())
    write_batch(lambda rows: rows[2::3] + rows[:50])
    write_batch(lambda rows: rows[:1])
    return Tables(str(data_dir)), dict(
        zip(UPDATING_JOBS.values(), run_concurrently(spark, tasks))
    )


@pytest.mark.parametrize("job", UPDATING_JOBS.values())
def test_out_of_order_stream_matches_batch_result_after_restart(interrupted, job):
    tables, results = interrupted
    assert_same_rows(results[job], tables.query(equivalent_sql(job)).to_pylist())


def test_node_taint_is_emitted_only_in_first_batch(spark, inputs, outputs):
    def process_events(*events):
        data_dir = inputs(monitor_events=events)
        return monitor.stream_node_taints(spark, data_dir, outputs.folder).select(
            "node", "event_id"
        )

    assert_same_rows(
        process_events(make_event(1, "exit", 0, exit_code=2, node="n1")), [("n1", 1)]
    )
    later_batch = [
        make_event(2, "exit", 2_000_000, exit_code=2, node="n1"),
        make_event(3, "exit", -9, exit_code=2, node="n2"),
    ]
    assert_same_rows(process_events(*later_batch * 2), [("n1", 1), ("n2", 3)])


def test_heartbeat_gap_is_reported_immediately_and_retracted_by_late_heartbeat(
    spark, inputs, outputs
):
    def process_events(*events):
        return monitor.stream_monitor_down(
            spark, inputs(monitor_events=events), outputs.folder
        )

    assert_same_rows(
        process_events(make_event(1, "heartbeat", 0), make_event(2, "exit", 15)),
        [("north", at(), None, 900.0)],
    )
    assert_same_rows(process_events(make_event(3, "heartbeat", 5)), [])


def test_heartbeat_gap_is_detected_from_event_time_of_other_clusters(
    spark, inputs, outputs
):
    def process_events(*events):
        return monitor.stream_monitor_down(
            spark, inputs(monitor_events=events), outputs.folder
        )

    assert_same_rows(
        process_events(
            make_event(1, "heartbeat", 0),
            make_event(2, "node_down", 0, cluster_name="ended"),
        ),
        [],
    )
    assert_same_rows(
        process_events(make_event(3, "heartbeat", 11, cluster_name="south")),
        [("north", at(), None, 660.0)],
    )


def test_alerts_handle_late_heartbeats_shutdowns_and_clock_skew(spark, inputs, outputs):
    def process_events(*events):
        return monitor.stream_silence_alerts(
            spark, inputs(monitor_events=events), outputs.folder
        )

    future_heartbeat = make_event(
        1, "heartbeat", 10**6, cluster_name="fast", received_at=at(minutes=5)
    )
    shutdown_events = [
        make_event(2, "node_down", 0, cluster_name="ended"),
        make_event(3, "heartbeat", 2, cluster_name="ended"),
    ]
    exit_without_heartbeat = make_event(5, "exit", 1, cluster_name="mute")
    assert_same_rows(
        process_events(
            make_event(4, "heartbeat", 0),
            exit_without_heartbeat,
            future_heartbeat,
            *shutdown_events,
        ),
        [],
    )

    no_heartbeat_alert = ("mute", at(minutes=1), None, "firing")
    skewed_cluster_alert = ("fast", at(minutes=5), None, "firing")
    assert_same_rows(
        process_events(make_event(6, "exit", 14)),
        [("north", at(), None, "firing"), no_heartbeat_alert],
    )
    recovery_events = [make_event(7, "heartbeat", 18), make_event(8, "node_down", 18)]
    assert_same_rows(
        process_events(*recovery_events),
        [
            ("north", at(), at(minutes=18), "resolved"),
            no_heartbeat_alert,
            skewed_cluster_alert,
        ],
    )
    assert_same_rows(
        process_events(make_event(9, "heartbeat", 9, received_at=at(hours=6))),
        [no_heartbeat_alert, skewed_cluster_alert],
    )


def test_old_date_partitions_are_rewritten_only_for_late_events(spark, inputs, outputs):
    def run_and_list_partitions(*events) -> set[str]:
        data_dir = inputs(monitor_events=events)
        jobs = [UPDATING_JOBS[table] for table in ("metrics", "silences", "episodes")]
        tasks = [partial(job, spark, data_dir, outputs.folder) for job in jobs]
        for job, result_df in zip(jobs, run_concurrently(spark, tasks)):
            assert_same_rows(
                result_df, Tables(data_dir).query(equivalent_sql(job)).to_pylist()
            )
        tables = (path.parent.name for path in Path(outputs.folder).glob("*/_versions"))
        return {folder for table in tables for folder in outputs.table(table).folders()}

    def make_daily_events(day: int) -> list[dict]:
        event_specs = [
            ("heartbeat", 0, None),
            ("exit", 20, 2),
            ("heartbeat", 30, None),
            ("node_down", 600, None),
        ]
        return [
            make_event(
                4 * day + index,
                kind,
                1440 * day + minute,
                exit_code=code,
                node=f"n{day}",
            )
            for index, (kind, minute, code) in enumerate(event_specs)
        ]

    partitions_before = run_and_list_partitions(
        *(event for day in range(30) for event in make_daily_events(day)),
        *make_daily_events(30)[:2],
    )
    partitions_after = run_and_list_partitions(*make_daily_events(32)[:3])
    assert {
        folder.rpartition("=")[2] for folder in partitions_before - partitions_after
    } <= {str(at(days=30).date()), "9999-12-31"}
    assert len(partitions_before & partitions_after) > 8 * 29
    late_taint = make_event(900, "exit", 28 * 1440 - 1, exit_code=2, node="n29")
    run_and_list_partitions(
        make_daily_events(30)[3], late_taint, make_event(901, "heartbeat", 42_000)
    )


def test_event_log_compacts_small_batches_without_losing_events(spark, outputs):
    log = EventLog(outputs.table("log"), max_writes_per_date=2)
    for batch_id in range(4):
        log.add(
            create_df(
                spark,
                "monitor_events",
                [make_event(0, "exit", 0), make_event(batch_id, "exit", 0)],
            ),
            Batch("w", batch_id),
        )
    assert_same_rows(log.table.read().select("event_id"), [[0], [1], [2], [3]])
    assert_same_rows(log.table.read_last_write().select("event_id"), [[3]])
    assert len(log.table.folders()) <= 3


def test_running_stream_ingests_new_files_until_stopped(spark, inputs, outputs):
    def wait_for_version(version: int) -> None:
        deadline = time.monotonic() + 120
        while (
            outputs.table("event_log").version.number < version
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    session = spark.newSession()
    data_dir = inputs(monitor_events=[make_event(1, "exit", 0)])
    job = partial(
        monitor.stream_event_dedup,
        session,
        data_dir,
        outputs.folder,
        TriggerConfig(every="200 milliseconds"),
    )
    with in_background(session, [job]) as (future,):
        wait_for_version(1)
        inputs(monitor_events=[make_event(1, "exit", 0), make_event(2, "exit", 1)])
        wait_for_version(2)
        for query in session.streams.active:
            query.processAllAvailable()
            query.stop()
    assert_same_rows(future.result().select("event_id"), [[1], [2]])


def test_unusable_fetches_are_quarantined_in_every_batch(spark, inputs, outputs):
    inputs(page_fetches=[make_fetch(1, status=404), make_fetch(2)])
    stream_page_upsert(
        spark,
        inputs(page_fetches=[make_fetch(3, None)] * 2),
        outputs.folder,
        ONE_FILE_PER_BATCH,
    )
    assert_same_rows(
        outputs.read("unusable_log").select("fetch_id", "reason"),
        [(1, "status 404"), (3, "missing URL")],
    )


def test_streams_share_output_dir_and_start_with_empty_source(
    spark, tmp_path, inputs, outputs
):
    data_dir = tmp_path / "data"
    (data_dir / "monitor_events.parquet").mkdir(parents=True)
    jobs = [
        monitor.exit_code_monitor,
        monitor.stream_event_dedup,
        monitor.stream_node_taints,
    ]
    tasks = [partial(job, spark, str(data_dir), outputs.folder) for job in jobs]
    assert [df.count() for df in run_concurrently(spark, tasks)] == [0, 0, 0]
    inputs(monitor_events=[make_event(1, "exit", 0, exit_code=2, node="n1")])
    assert [df.count() for df in run_concurrently(spark, tasks)] == [1, 1, 1]
    assert_same_rows(outputs.read("nodes").select("node", "tainted_at"), [("n1", at())])
