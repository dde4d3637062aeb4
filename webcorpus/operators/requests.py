"""Parse and validate execution requests from the raw JSON and list columns of `crawl_executions`."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    explode,
    inline,
    lit,
    map_keys,
    nullif,
    size,
    split,
    struct,
    transform,
    when,
)

from webcorpus.functions.basics import (
    null_if_empty,
    coalesce_empty_array,
    coalesce_false,
)
from webcorpus.functions.jsons import is_json_true, json_strings, parse_document
from webcorpus.operators.frames import explode_with_position, with_computed

# Execution stages, in run order.
STAGES = (
    "crawler_arm_build",
    "cluster_create",
    "crawl_hidden_dom2",
    "crawl_non_hidden_dom2",
    "crawl_wordpress_detect",
    "crawl_sitemap_hidden",
    "crawl_sitemap_non_hidden",
    "delta_upsert",
    "generate_sitemap_seeds",
    "crawl_urls_hidden",
    "crawl_urls_non_hidden",
    "cluster_resize",
    "cluster_destroy",
    "schedule_s3_deletion",
)
# Cluster size tiers, and the default region for workspaces that do not specify one.
TIERS = ("inst4", "inst8", "inst16")
DEFAULT_REGION = "us-east-1"

INPUT_SCHEMA = """struct<
    notifications_enabled: variant,
    stages: map<string, variant>,
    s3_deletion_config: struct<
        folders: array<variant>, deletion_delay_seconds: variant, check_delay_seconds: variant>>"""
SETTINGS_SCHEMA = """struct<
    karpenter_provisioner: struct<
        architectures: array<string>, `instance-families`: array<string>, `instance-sizes`: array<string>>,
    cluster_level: string,
    clusters: map<string, struct<
        name: string, region: string, azs: array<string>,
        inst4: array<string>, inst8: array<string>, inst16: array<string>>>>"""


def stage_number(stage: Column) -> Column:
    """Return the stage's 1-based position in `STAGES`, or null for an unknown stage."""
    return nullif(array_position(lit(list(STAGES)), stage), lit(0)).cast("int")


def with_input(executions: DataFrame) -> DataFrame:
    """Add the parsed `input` (null unless it is a JSON object) and the `enabled` stages, in order."""
    enabled = F.filter(
        lit(list(STAGES)), lambda stage: is_json_true(col("input.stages")[stage])
    )
    return with_computed(
        executions, input=parse_document("input_json", INPUT_SCHEMA)
    ).withColumn("enabled", enabled)


def with_settings(executions: DataFrame) -> DataFrame:
    """Add the parsed `settings`, which are null unless they are a JSON object."""
    return with_computed(
        executions, settings=parse_document("settings_json", SETTINGS_SCHEMA)
    )


def cluster_list() -> Column:
    """Return the comma-separated workspaces from the parameter store, falling back to the environment, then null."""
    return coalesce(null_if_empty("clusters_param"), null_if_empty("clusters_env"))


def requested_workspaces() -> Column:
    """Split `cluster_list` into trimmed, non-blank entries, preserving order and duplicates."""
    trimmed = transform(
        split(cluster_list(), ","), lambda entry: btrim(entry, lit(" \t\n\v\f\r"))
    )
    return coalesce_empty_array(array_remove(trimmed, ""))


def build_stage_plan(executions: DataFrame) -> DataFrame:
    """Return one row per enabled stage, with its position in `STAGES` (`stage_no`) and in its execution (`step_no`)."""
    steps = explode_with_position(
        with_input(executions), "enabled", "step_no", "stage", keep=["execution_id"]
    )
    return steps.select(
        "execution_id", "stage", stage_number(col("stage")).alias("stage_no"), "step_no"
    )


def validate_requests(executions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each execution's requested workspaces and its first validation error, if any, as `problem`."""
    configured_workspaces = coalesce_empty_array(map_keys("settings.clusters"))
    validation_error = (
        when(cluster_list().isNull(), "no_cluster_list")
        .when(
            array_contains("enabled", "cluster_resize")
            & ~coalesce_false(col("level_env").isin(*TIERS)),
            "bad_level",
        )
        .when(col("settings").isNull(), "bad_settings")
        .when(
            size(array_except("workspaces", configured_workspaces)) > 0,
            "unknown_workspace",
        )
    )
    return (
        with_settings(with_input(executions))
        .withColumn("workspaces", requested_workspaces())
        .select("execution_id", *keep, "workspaces", validation_error.alias("problem"))
        .withColumn("accepted", col("problem").isNull())
    )


def workspaces(executions: DataFrame) -> DataFrame:
    """Return one row per execution and configured workspace, with its `cluster`, active `level` and node `pool`."""
    return with_settings(executions).select(
        "execution_id",
        explode("settings.clusters").alias("workspace", "cluster"),
        col("settings.cluster_level").alias("level"),
        col("settings.karpenter_provisioner").alias("pool"),
    )


def get_instance_tiers(executions: DataFrame) -> DataFrame:
    """Return one row per workspace, size tier and instance type listed for that tier."""
    tier_structs = [
        struct(lit(tier).alias("tier"), col("cluster")[tier].alias("types"))
        for tier in TIERS
    ]
    workspace_tiers = workspaces(executions).select("*", inline(array(*tier_structs)))
    return explode_with_position(
        workspace_tiers, "types", "position", "instance_type", keep=["*"]
    ).select(
        "execution_id",
        "workspace",
        "tier",
        "position",
        "instance_type",
        col("cluster.name").alias("cluster_name"),
        coalesce("cluster.region", lit(DEFAULT_REGION)).alias("cloud_region"),
        col("tier").eqNullSafe(col("level")).alias("is_active"),
    )


def get_active_tiers(executions: DataFrame) -> DataFrame:
    """Return each execution's configured size `tier`, or null if it is not in `TIERS`."""
    level = col("settings.cluster_level")
    return with_settings(executions).select(
        "execution_id", when(level.isin(*TIERS), level).alias("tier")
    )


def next_larger_tier(tier: Column) -> Column:
    """Return the next larger size tier. The largest tier is returned unchanged."""
    return coalesce(
        *(when(tier == smaller, larger) for smaller, larger in pairwise(TIERS)), tier
    )


def get_cleanup_tag_keys(executions: DataFrame) -> DataFrame:
    """Return each execution's resource tag `keys`: `tag_keys` if it is a JSON array, otherwise the legacy `tag_key`."""
    parsed_keys = F.filter(
        json_strings(parse_document("tag_keys", "array<variant>")),
        lambda key: key.rlike(r"\S"),
    )
    legacy_keys = array_compact(array(null_if_empty("tag_key")))
    return executions.select(
        "execution_id", coalesce(parsed_keys, legacy_keys).alias("keys")
    )
