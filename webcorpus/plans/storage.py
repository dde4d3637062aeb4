"""Jobs that plan and verify the cleanup of temporary objects without deleting them."""

from pyspark.sql import DataFrame, SparkSession

from webcorpus.operators import cleanup
from webcorpus.sources.outputs import Outputs
from webcorpus.sources.scratch import cached
from webcorpus.sources.tables import read_table


def _read_cleanup_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    executions = read_table(spark, data_dir, "crawl_executions")
    return cleanup.get_cleanup_schedules(
        executions, read_table(spark, data_dir, "stage_checkpoints")
    )


def storage_cleanup_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the temporary objects that each execution's cleanup will delete, so that the plan can be reviewed first.

    Returns one row per object with its folder, deletion time and verification time. Writes `deletion_plan` and
    per-folder `deletion_totals`.
    """
    outputs = Outputs(spark, output)
    listings = read_table(spark, data_dir, "object_listings")
    plan = outputs.publish(
        "deletion_plan",
        cleanup.deletion_plan(listings, _read_cleanup_schedules(spark, data_dir)),
    )
    outputs.publish("deletion_totals", cleanup.summarize_deletion_plan(plan))
    return plan


def storage_cleanup_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Verify against a later object listing that each folder scheduled for cleanup was emptied.

    Returns one row per execution and folder with the `verdict`: clean, not_clean or unchecked. Writes
    `folder_verdicts`, `remaining_objects` and `confirmations` (one row per execution).
    """
    outputs = Outputs(spark, output)
    schedules = _read_cleanup_schedules(spark, data_dir)
    with (
        cached(
            cleanup.get_cleanup_outcomes(
                read_table(spark, data_dir, "object_listings"), schedules
            )
        ) as outcomes,
        outputs.publishing(remaining_objects=cleanup.remaining_objects(outcomes)),
    ):
        verdicts = outputs.publish(
            "folder_verdicts", cleanup.folder_verdicts(outcomes, schedules)
        )
    outputs.publish("confirmations", cleanup.confirmations(verdicts))
    return verdicts


def storage_usage_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate object counts and bytes by dataset and folder for storage cost attribution.

    A folder is the first two path segments of an object key. Objects listed multiple times use their latest size.
    """
    listings = read_table(spark, data_dir, "object_listings")
    return cleanup.compute_usage_by_folder(
        listings, read_table(spark, data_dir, "crawl_executions")
    )
