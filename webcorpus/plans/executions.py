"""Jobs for crawl execution request validation, progress tracking and reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from webcorpus.operators import requests, stages
from webcorpus.sources.outputs import Outputs
from webcorpus.sources.tables import read_table


def _executions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_executions")


def enabled_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each execution's enabled stages in run order.

    Only JSON `true` enables a stage, so a typo in a request cannot start or destroy anything. Returns one row per
    execution and stage, with its position among all stages (`stage_no`) and among the enabled stages (`step_no`).
    """
    return requests.build_stage_plan(_executions(spark, data_dir))


def workspace_instance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the instance types configured for each execution, workspace and size tier.

    Flattens nested settings so they can be compared across executions. Returns one row per list element, in list
    order; `is_active` marks the tier that the execution ran with.
    """
    return requests.get_instance_tiers(_executions(spark, data_dir))


def execution_request_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate execution requests so that invalid ones are rejected before incurring cluster costs.

    Returns one row per execution with its workspaces and first `problem`: a missing cluster list, an invalid resize
    level, malformed settings or an unknown workspace. Writes `requests`, partitioned into accepted and rejected.
    """
    validated = requests.validate_requests(_executions(spark, data_dir))
    decision = when(col("accepted"), "accepted").otherwise("rejected")
    return Outputs(spark, output).publish_apart(
        "requests", validated, decision=decision
    )


def execution_resume_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find each execution's resume point so that a restart skips completed stages.

    Returns one row per execution with its `state` and `resume_stage`, the first enabled stage whose latest checkpoint
    is missing or not successful. Writes `latest_checkpoints`.
    """
    latest = stages.latest_checkpoints(read_table(spark, data_dir, "stage_checkpoints"))
    published = Outputs(spark, output).publish("latest_checkpoints", latest)
    return stages.find_resume_points(_executions(spark, data_dir), published)


def stage_notices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a notification for each execution and stage: status, duration, CPU time, errors and next stage.

    If the execution has notifications enabled, failures are addressed to the administrator and successes to the user.
    Writes `notices`, partitioned by recipient for a downstream mailer. This job does not send them.
    """
    notifications = stages.summarize_stages(
        read_table(spark, data_dir, "stage_checkpoints"), _executions(spark, data_dir)
    )
    return Outputs(spark, output).publish_apart(
        "notices", notifications, outbox=coalesce("recipient", lit("nobody"))
    )


def crawl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each execution for its owner: fetch outcomes, pod and IP abuse counts, and failed stages.

    Returns one row per execution, including executions with no fetches, events or checkpoints.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("page_fetches", "monitor_events", "stage_checkpoints")
    )
    return stages.build_run_report(_executions(spark, data_dir), *tables)
