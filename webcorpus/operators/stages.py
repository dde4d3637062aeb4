"""Execution progress and status reports derived from `stage_checkpoints`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    map_from_entries,
    max_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from webcorpus.functions.basics import coalesce_false
from webcorpus.functions.jsons import is_json_true
from webcorpus.functions.times import seconds_between
from webcorpus.operators.events import IP_ABUSE, deduplicate_events, is_exit
from webcorpus.operators.fetches import count_fetch_outcomes
from webcorpus.operators.frames import get_latest_per_key, lookup_join
from webcorpus.operators.requests import STAGES, stage_number, with_input
from webcorpus.sources.schemas import FAILED, RUNNING, SUCCEEDED

CHECKPOINT_ORDER = ("recorded_at", "checkpoint_id")


def latest_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Return the latest checkpoint for each execution and stage."""
    return get_latest_per_key(checkpoints, ["execution_id", "stage"], CHECKPOINT_ORDER)


def get_first_success(checkpoints: DataFrame, stage: str, output_col: str) -> DataFrame:
    """Return the time `stage` first succeeded as `output_col`, for each execution in which it succeeded."""
    succeeded = checkpoints.filter(
        (col("stage") == stage) & (col("status") == SUCCEEDED)
    )
    return succeeded.groupBy("execution_id").agg(F.min("recorded_at").alias(output_col))


def find_resume_points(executions: DataFrame, latest: DataFrame) -> DataFrame:
    """Return each execution's state and first enabled stage without a successful `latest_checkpoints` row."""
    statuses = (
        latest.filter(col("stage").isin(*STAGES))
        .groupBy("execution_id")
        .agg(
            map_from_entries(collect_list(struct("stage", "status"))).alias("statuses")
        )
    )
    remaining_stages = F.filter(
        "enabled", lambda stage: ~coalesce_false(col("statuses")[stage] == SUCCEEDED)
    )
    resume_stage = get("to_do", 0)
    resume_status = col("statuses")[resume_stage]
    state = (
        when(col("input").isNull(), "invalid")
        .when(resume_stage.isNull(), "complete")
        .when(resume_status == FAILED, "failed")
        .when(resume_status == RUNNING, "running")
        .otherwise("pending")
    )
    return (
        with_input(executions.join(statuses, "execution_id", "left"))
        .withColumn("to_do", remaining_stages)
        .select(
            "execution_id",
            size("enabled").alias("stages_enabled"),
            (size("enabled") - size("to_do")).alias("stages_done"),
            resume_stage.alias("resume_stage"),
            state.alias("state"),
        )
    )


def summarize_stages(checkpoints: DataFrame, executions: DataFrame) -> DataFrame:
    """Build a notification summary per execution and stage: status, timing, CPU, errors, next stage and recipient."""
    status = col("status")
    is_error = (status == FAILED) & col("error_text").isNotNull()
    errors = sort_array(
        collect_list(when(is_error, struct(*CHECKPOINT_ORDER, "error_text")))
    )
    summaries = (
        checkpoints.distinct()
        .groupBy("execution_id", "stage")
        .agg(
            max_by(status, struct(*CHECKPOINT_ORDER)).alias("status"),
            F.min("recorded_at").alias("started_at"),
            F.max("recorded_at").alias("ended_at"),
            F.sum("cpu_seconds").alias("cpu_seconds"),
            errors["error_text"].alias("errors"),
        )
    )
    execution_configs = with_input(executions).select(
        "execution_id",
        "enabled",
        is_json_true(col("input.notifications_enabled")).alias("notify"),
    )
    later_stages = F.filter(
        "enabled", lambda stage: stage_number(stage) > stage_number(col("stage"))
    )
    recipient = when(status == FAILED, "admin").when(status == SUCCEEDED, "user")
    return lookup_join(summaries, execution_configs, ["execution_id"]).select(
        "execution_id",
        "stage",
        status,
        "started_at",
        when(
            status.isin(SUCCEEDED, FAILED), seconds_between("started_at", "ended_at")
        ).alias("duration_s"),
        "cpu_seconds",
        "errors",
        when(status == SUCCEEDED, get(later_stages, 0)).alias("next_stage"),
        when(col("notify"), recipient).alias("recipient"),
    )


def build_run_report(
    executions: DataFrame, fetches: DataFrame, events: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Count fetch outcomes, pods, IP abuse and failed stages per execution, aggregating each table before the join."""
    pod_counts = (
        deduplicate_events(events.filter(is_exit()), "execution_id", "exit_code")
        .groupBy("execution_id")
        .agg(
            count("*").alias("pods"),
            count_if(col("exit_code") == IP_ABUSE).alias("ip_abuse"),
        )
    )
    failure_counts = (
        latest_checkpoints(
            checkpoints.select("execution_id", "stage", "status", *CHECKPOINT_ORDER)
        )
        .groupBy("execution_id")
        .agg(count_if(col("status") == FAILED).alias("failed_stages"))
    )
    report = executions.select("execution_id", "env")
    for counts in (count_fetch_outcomes(fetches), pod_counts, failure_counts):
        report = report.join(counts, "execution_id", "left")
    return report.fillna(0).withColumn("ok_rate", try_divide("ok_fetches", "fetches"))
