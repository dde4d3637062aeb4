"""Tests for the command-line interface."""

import gzip
from datetime import date

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import make_event, make_fetch, sitemap
from webcorpus import cli
from webcorpus.functions.urls import DomainPatterns
from webcorpus.jobs import all_jobs
from webcorpus.operators.metrics import Alarm
from webcorpus.streaming.runner import TriggerConfig

ALARM_JSON = '{"name": "idle", "metric": "nodes", "comparison": "<", "threshold": 1, "period_seconds": 600}'


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_all_jobs(capsys):
    cli.main(["list"])
    assert {
        line.partition("(")[0] for line in capsys.readouterr().out.splitlines()[::2]
    } == set(all_jobs())


def test_describe_prints_description_and_defaults(capsys):
    cli.main(["describe", "seed_prioritisation"])
    stdout = capsys.readouterr().out
    assert stdout.startswith("Rank each domain's next seeds")
    assert "--set budget=... (default: 100)" in stdout


@pytest.mark.parametrize(
    ("job", "option", "text", "value"),
    [
        ("crawl_iteration", "env", "test", "test"),
        (
            "crawl_iteration",
            "switches",
            '{"ingest_seeds": false}',
            {"ingest_seeds": False},
        ),
        (
            "crawl_iteration",
            "patterns",
            '{"include": ["*.org"]}',
            DomainPatterns(include=["*.org"]),
        ),
        ("seed_prioritisation", "budget", "null", None),
        ("url_change_model", "cutoff", "2025-04-01", date(2025, 4, 1)),
        (
            "monitor_alarms",
            "alarms",
            f"[{ALARM_JSON}]",
            [Alarm("idle", "nodes", "<", 1, 600)],
        ),
        (
            "exit_code_monitor",
            "pace",
            '{"every": "5 minutes"}',
            TriggerConfig(every="5 minutes"),
        ),
    ],
)
def test_options_are_parsed_as_declared_type(job, option, text, value):
    assert cli.parse_options(all_jobs()[job], [f"{option}={text}"]) == {option: value}


@pytest.mark.parametrize("assignment", ["colour=red", "endpoints=posts"])
def test_invalid_option_exits_before_running_job(assignment):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            ["run", "wordpress_api_targets", "--data", "nowhere", "--set", assignment]
        )


def test_report_is_written_to_result_table(inputs, outputs):
    data_dir = inputs(
        monitor_events=[make_event(1, "exit", 0), make_event(2, "exit", 1)]
    )
    cli.main(
        [
            "run",
            "recent_cluster_events",
            "--data",
            data_dir,
            "--output",
            outputs.folder,
            "--set",
            "limit=1",
        ]
    )
    assert_same_rows(outputs.read("result").select("event_id"), [[2]])


def test_job_writes_output_tables_and_prints_result(inputs, outputs, capsys):
    cli.main(
        [
            "run",
            "wordpress_site_detection",
            "--data",
            inputs(page_fetches=[make_fetch(1)]),
            "--output",
            outputs.folder,
        ]
    )
    assert outputs.read("wordpress_sites").count() == 1
    assert "a.example" in capsys.readouterr().out


def test_iteration_reads_seed_files_from_previous_iteration(inputs, outputs):
    sitemaps = [
        sitemap(1, "https://a.example/a,b"),
        sitemap(2, "https://a.example/c", hidden=True),
    ]
    data_dir = inputs(site_fetches=sitemaps)
    command = [
        "run",
        "crawl_iteration",
        "--data",
        data_dir,
        "--output",
        outputs.folder,
        "--show",
        "0",
    ]
    cli.main(command)
    cli.main(
        [
            *command,
            "--set",
            "iteration=2",
            "--set",
            f"seed_files={outputs.path('update/seed')}",
        ]
    )
    seeds_df = outputs.read("update/iterations/2/seeds").select(
        "execution_id", "url_key", "hidden"
    )
    assert_same_rows(
        seeds_df,
        [(2, "https://a.example/a,b", False), (2, "https://a.example/c", True)],
    )


def test_generates_seeds_from_raw_sitemap_files(tmp_path, inputs, outputs):
    sitemap_path = tmp_path / "map.xml.gz"
    sitemap_path.write_bytes(
        gzip.compress(sitemap(1, "https://a.example/new")["body"].encode())
    )
    options = [
        "--data",
        inputs(),
        "--output",
        outputs.folder,
        "--set",
        f"sitemap_files={sitemap_path}",
    ]
    cli.main(["run", "sitemap_seed_generation", *options])
    assert_same_rows(
        outputs.read("seed_lists").select("url"), [["https://a.example/new"]]
    )
