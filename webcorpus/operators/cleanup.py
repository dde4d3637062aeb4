"""Storage cleanup reports from `object_listings`: deletion plans, remaining objects and storage usage.

These operators only plan and verify cleanups. They never delete anything.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    when,
)

from webcorpus.functions.basics import coalesce_false, coalesce_zero
from webcorpus.functions.jsons import json_integer, json_strings
from webcorpus.functions.times import add_seconds
from webcorpus.operators.frames import get_latest_per_key, lookup_join, union_by_name
from webcorpus.operators.requests import with_input
from webcorpus.operators.stages import get_first_success

# Delays in seconds from scheduling to deletion and to verification, used when the request does not set them.
DEFAULT_DELETION_DELAY = 86400
DEFAULT_CHECK_DELAY = 86520


def _in_phase(phase: str) -> Column:
    return col("phase") == phase


def get_cleanup_schedules(executions: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the distinct `folders`, `delete_at` and `check_at` for each execution with a scheduled cleanup."""
    config = col("input.s3_deletion_config")

    def get_due_time(delay_key: str, default_seconds: int) -> Column:
        return add_seconds(
            "scheduled_at",
            coalesce(json_integer(config[delay_key]), lit(default_seconds)),
        )

    scheduled = executions.join(
        get_first_success(checkpoints, "schedule_s3_deletion", "scheduled_at"),
        "execution_id",
    )
    return with_input(scheduled).select(
        "execution_id",
        array_distinct(array_remove(json_strings(config["folders"]), "")).alias(
            "folders"
        ),
        get_due_time("deletion_delay_seconds", DEFAULT_DELETION_DELAY).alias(
            "delete_at"
        ),
        get_due_time("check_delay_seconds", DEFAULT_CHECK_DELAY).alias("check_at"),
    )


def _with_folder(objects: DataFrame, schedules: DataFrame) -> DataFrame:
    """Inner-join objects to their schedule and add the longest matching `folder` prefix, or null if none matches."""
    # Among prefixes of the same key, the lexicographic maximum is the longest.
    longest_prefix = array_max(
        F.filter("folders", lambda folder: col("object_key").startswith(folder))
    )
    return lookup_join(objects, schedules, ["execution_id"], "inner").withColumn(
        "folder", longest_prefix
    )


def deletion_plan(listings: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each listed object in a scheduled folder with its deletion and verification times."""
    objects = (
        listings.filter(_in_phase("before"))
        .select("execution_id", "object_key", "size_bytes")
        .distinct()
    )
    return (
        _with_folder(objects, schedules)
        .filter(col("folder").isNotNull())
        .select(
            "execution_id",
            "object_key",
            "folder",
            "size_bytes",
            "delete_at",
            "check_at",
        )
    )


def summarize_deletion_plan(plan: DataFrame) -> DataFrame:
    """Aggregate a `deletion_plan` into object counts and total bytes per execution and folder."""
    return plan.groupBy("execution_id", "folder", "delete_at").agg(
        count("*").alias("objects"),
        coalesce_zero(F.sum("size_bytes")).alias("total_bytes"),
    )


def get_cleanup_outcomes(listings: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each object of a scheduled execution with its folder and its presence `before` and `after` cleanup."""
    objects = listings.groupBy("execution_id", "object_key").agg(
        bool_or(_in_phase("before")).alias("before"),
        bool_or(_in_phase("after")).alias("after"),
        F.max(when(_in_phase("after"), col("size_bytes"))).alias("size_bytes"),
    )
    return _with_folder(objects, schedules).select(*objects.columns, "folder")


def remaining_objects(outcomes: DataFrame) -> DataFrame:
    """Filter `get_cleanup_outcomes` to objects still in a scheduled folder. `planned` is false for new objects."""
    remaining = outcomes.filter(col("after") & col("folder").isNotNull())
    return remaining.select(
        "execution_id",
        "folder",
        "object_key",
        "size_bytes",
        col("before").alias("planned"),
    )


def folder_verdicts(outcomes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return planned and remaining object counts and a verdict for each scheduled folder, including empty ones."""
    before, after = col("before"), col("after")
    scheduled_folders = schedules.select(
        "execution_id", explode("folders").alias("folder")
    )
    # Objects outside the scheduled folders also show that the execution was checked, so drop them after this window.
    is_checked = coalesce_false(
        bool_or("listed_after").over(Window.partitionBy("execution_id"))
    )
    verdict = (
        when(~is_checked, "unchecked")
        .when(col("listed_after"), "not_clean")
        .otherwise("clean")
    )
    return (
        union_by_name(outcomes, scheduled_folders)
        .groupBy("execution_id", "folder")
        .agg(
            count_if(before).alias("planned"),
            count_if(before & after).alias("remaining"),
            count_if(~before & after).alias("appeared"),
            coalesce_zero(F.sum("size_bytes")).alias("bytes_left"),
            bool_or(after).alias("listed_after"),
        )
        .withColumn("verdict", verdict)
        .filter(col("folder").isNotNull())
        .drop("listed_after")
    )


def confirmations(verdicts: DataFrame) -> DataFrame:
    """Aggregate `folder_verdicts` into one record per execution."""
    totals = (
        F.sum(name).alias(name)
        for name in ("planned", "remaining", "appeared", "bytes_left")
    )
    # Verdicts sort alphabetically from best to worst: clean, not_clean, unchecked.
    worst_verdict = F.max("verdict").alias("verdict")
    return verdicts.groupBy("execution_id").agg(
        count("*").alias("folders"), *totals, worst_verdict
    )


def compute_usage_by_folder(listings: DataFrame, executions: DataFrame) -> DataFrame:
    """Count objects and bytes per dataset and second-level folder, using each object's latest pre-cleanup listing."""
    dataset_listings = (
        lookup_join(
            listings.filter(_in_phase("before")),
            executions.select("execution_id", "dataset"),
            ["execution_id"],
        )
        .fillna({"dataset": ""})
        .drop("phase")
    )
    return (
        get_latest_per_key(
            dataset_listings, ["dataset", "object_key"], ["listed_at", "execution_id"]
        )
        .groupBy(
            "dataset",
            regexp_extract("object_key", r"\A(?:[^/]*+/){0,2}", 0).alias("folder"),
        )
        .agg(
            count("*").alias("objects"),
            coalesce_zero(F.sum("size_bytes")).alias("total_bytes"),
            count_if(col("size_bytes").isNull()).alias("unsized"),
            F.max("modified_at").alias("last_modified"),
        )
    )
