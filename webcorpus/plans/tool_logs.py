"""Jobs that process provisioning command logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from webcorpus.operators import console
from webcorpus.sources.tables import read_table


def failed_run_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the cause of each failed plan, apply or destroy to determine the recovery action.

    Returns one row per run with its cause: a held state lock (with the lock ID to release), a conflicting access entry
    or another resource in use (with the last error lines), or `other`.
    """
    return console.triage_failures(read_table(spark, data_dir, "tool_runs"))


def deleted_object_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs, pods and node claims that cleanup commands removed, to confirm that a cluster was drained.

    Returns one row per execution and object kind. Only successful commands are counted.
    """
    return console.count_deletions(read_table(spark, data_dir, "tool_runs"))


def state_removal_candidates(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = console.KUBERNETES_ADDRESS_KEYWORDS,
) -> DataFrame:
    """List the in-cluster resources that must be removed from the provisioning state before a forced destroy.

    They cannot be deleted once the cluster is unreachable. Returns one row per listed resource address that contains
    any of the `keywords`.
    """
    return console.find_resource_addresses(
        read_table(spark, data_dir, "tool_runs"), keywords
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed command to its retries to distinguish transient failures from persistent ones.

    Returns one row per failed run with the next run of the same command, its `outcome` and the retry count until success.
    """
    return console.summarize_retries(read_table(spark, data_dir, "tool_runs"))
