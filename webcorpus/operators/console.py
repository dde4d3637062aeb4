"""Parse and analyze the console output of provisioning commands (`tool_runs`)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    substring_index,
    when,
)

from webcorpus.functions.basics import (
    first_matching_substring,
    null_if_empty,
    coalesce_false,
    coalesce_zero,
)
from webcorpus.functions.times import seconds_between
from webcorpus.operators.frames import explode_with_position
from webcorpus.operators.ordered import SlicedGroups

PROVISIONING_COMMANDS = ("plan", "apply", "destroy")
DELETE_COMMANDS = ("delete jobs", "delete pods", "delete nodeclaims")

# Patterns in the provisioning tool's output for state lock errors, lock IDs and resource-in-use errors.
LOCK_MESSAGES = ("Error acquiring the state lock", "Error releasing the state lock")
LOCK_ID_PATTERNS = (r"ID:\s+([a-f0-9-]+)", r'lock ID\s+"([a-f0-9-]+)"')
RESOURCE_IN_USE_ERROR = "ResourceInUseException"
MAX_ERROR_LINES = 5

# Resource address substrings that identify resources inside a Kubernetes cluster.
KUBERNETES_ADDRESS_KEYWORDS = ("helm_release", "kubectl_manifest", "kubernetes_")


def _console_lines() -> Column:
    return split("console", "\n")


def _succeeded() -> Column:
    return coalesce_false(col("exit_code") == 0)


def triage_failures(runs: DataFrame) -> DataFrame:
    """Return the cause, blocking lock ID and last error lines for each failed provisioning run."""
    console = col("console")
    error_lines = col("error_lines")
    errors = F.filter(
        _console_lines(),
        lambda line: line.contains(RESOURCE_IN_USE_ERROR) | line.contains("Error:"),
    )
    last_errors = array_join(reverse(F.slice(reverse(errors), 1, MAX_ERROR_LINES)), " ")
    has_lock_error = first_matching_substring(console, LOCK_MESSAGES).isNotNull()
    cause = (
        when(has_lock_error, "state_lock")
        .when(
            error_lines.contains(RESOURCE_IN_USE_ERROR)
            & error_lines.contains("access entry"),
            "access_entry",
        )
        .when(error_lines.isNotNull(), "resource_in_use")
        .otherwise("other")
    )
    lock_id = coalesce(
        *(
            null_if_empty(regexp_extract(console, pattern, 1))
            for pattern in LOCK_ID_PATTERNS
        )
    )
    return (
        runs.filter(
            col("command_name").isin(*PROVISIONING_COMMANDS) & (col("exit_code") != 0)
        )
        .withColumn(
            "error_lines", when(console.contains(RESOURCE_IN_USE_ERROR), last_errors)
        )
        .select(
            "run_id",
            cause.alias("cause"),
            when(has_lock_error, lock_id).alias("lock_id"),
            "error_lines",
        )
    )


def count_deletions(runs: DataFrame) -> DataFrame:
    """Count cleanup runs, failed runs and deletions reported by successful runs, per execution and object kind."""
    deleted_count = array_size(
        F.filter(_console_lines(), lambda line: line.contains("deleted"))
    )
    return (
        runs.filter(col("command_name").isin(*DELETE_COMMANDS))
        .groupBy(
            "execution_id",
            substring_index("command_name", " ", -1).alias("object_kind"),
        )
        .agg(
            count("*").alias("runs"),
            count_if(~_succeeded()).alias("failed_runs"),
            coalesce_zero(F.sum(when(_succeeded(), deleted_count))).alias("deleted"),
        )
    )


def find_resource_addresses(
    runs: DataFrame, keywords: Sequence[str] = KUBERNETES_ADDRESS_KEYWORDS
) -> DataFrame:
    """Return the resource addresses in successful state listings that contain any of the `keywords`."""
    listings = runs.filter(
        (col("command_name") == "state list") & (col("exit_code") == 0)
    )
    return (
        explode_with_position(
            listings,
            _console_lines(),
            "line_no",
            "address",
            keep=["run_id", "execution_id", "workspace"],
        )
        .withColumn("matched", first_matching_substring("address", keywords))
        .filter(col("matched").isNotNull())
        .select("run_id", "line_no", "execution_id", "workspace", "address", "matched")
    )


def summarize_retries(runs: DataFrame) -> DataFrame:
    """For each failed run, return the next run of the same command, its outcome and the retry count until success."""
    group_keys = ["execution_id", "workspace", "command_name"]
    attempt_cols = ["run_id", "started_at", "exit_code"]
    # Runs are sorted newest first, so the preceding row is the next run.
    row_number = col("runs_so_far")
    runs_with_next = (
        SlicedGroups.of(
            runs.select(*group_keys, *attempt_cols),
            group_keys,
            [desc("started_at"), desc("run_id")],
        )
        .with_totals(runs=lit(1))
        .with_preceding(
            next=struct(*attempt_cols), next_success=when(_succeeded(), row_number)
        )
        .rows()
    )
    outcome = (
        when(col("next").isNull(), "not_retried")
        .when(col("next.exit_code").isNull(), "unfinished")
        .when(col("next.exit_code") == 0, "recovered")
        .otherwise("failed_again")
    )
    return runs_with_next.filter(col("exit_code") != 0).select(
        "run_id",
        col("next.run_id").alias("next_run_id"),
        seconds_between("started_at", "next.started_at").alias("wait_s"),
        outcome.alias("outcome"),
        (row_number - col("next_success")).cast("int").alias("retries_to_success"),
    )
