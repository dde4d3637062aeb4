"""Shared fixtures for the Spark session, test datasets and job results."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tests.support import odd_crawl, odd_fleet
from tests.support.plans import (
    WriteRecorder,
    create_large_scale_session,
    get_physical_plan,
)
from tests.support.tables import (
    Tables,
    collect_rows,
    sample_dir,
    generate_tables,
    write_tables,
)
from webcorpus.jobs import all_jobs
from webcorpus.session import build_session
from webcorpus.sources.outputs import Outputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session in a non-UTC time zone with daylight saving; results must not depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        # The tables are tiny, so the optimising JIT compiler would only compete for CPU cores.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory) -> dict[str, str]:
    """Return the directory of each dataset: the generated sample, synthetic edge cases and empty tables."""
    return {
        "sample": sample_dir("sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"),
            **generate_tables(odd_crawl.TABLE_GENERATORS + odd_fleet.TABLES),
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def inputs(spark, tmp_path) -> Callable[..., str]:
    """Return a function that writes or appends rows to the input tables and returns their directory."""
    return partial(write_tables, tmp_path / "data")


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    """Return an empty catalog for a job's output tables."""
    return Outputs(spark, tmp_path / "output")


@dataclass(frozen=True)
class JobRun:
    """A job's input tables and result, with the physical plans of its writes and its returned DataFrame."""

    tables: Tables
    columns: list[str]
    rows: list[dict]
    plans: str


@pytest.fixture(scope="session")
def started_runs(request, spark, data_dirs) -> Iterator[dict]:
    """Submit the job runs the selected tests need. They run concurrently because small jobs leave cores idle."""
    jobs, recorder = all_jobs(), WriteRecorder(spark)

    def run_job(job: str, data: str) -> JobRun:
        session = (
            create_large_scale_session(spark) if data == "odd" else spark.newSession()
        )
        write_plans = recorder.label_thread(f"{job} on {data}")
        result_df = jobs[job](session, data_dirs[data])
        plans = "\n".join([*write_plans, get_physical_plan(result_df)])
        return JobRun(
            Tables(data_dirs[data]), result_df.columns, collect_rows(result_df), plans
        )

    cases = (
        item.callspec.params
        for item in request.session.items
        if "job_run" in item.fixturenames
    )
    with recorder.installed(), ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            key: pool.submit(run_job, *key)
            for key in dict.fromkeys((case["job"], case["data"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def job_run(started_runs, job: str, data: str) -> JobRun:
    """Wait for and return the run matching the test's `job` and `data` parameters."""
    return started_runs[job, data].result()
