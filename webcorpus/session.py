"""Spark session configuration and helpers for running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # JSON objects may have duplicate keys (the last value is used); Spark's variant parser rejects them by default.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Keep non-expiring streaming state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

TUNING_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    # Listing a few dozen directories on the driver is faster than launching a Spark job to list them.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # Markup compressed with zstd is over a third smaller than with the default codec.
    "spark.sql.parquet.compression.codec": "zstd",
    # Loading the ICU tables would stall the first `lower` in each JVM for seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("webcorpus")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**TUNING_SETTINGS, **JOB_SETTINGS, **(settings or {})}
    ).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required job settings to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def in_background(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> Iterator[list[Future]]:
    """Run Spark actions concurrently with the `with` block, so that straggler tasks do not leave cores idle.

    On exit, waits for all actions and raises if any failed. The actions inherit the caller's job group.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield futures
        for future in futures:
            future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results."""
    with in_background(spark, actions) as futures:
        return [future.result() for future in futures]
