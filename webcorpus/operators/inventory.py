"""Parse cloud resources from paginated listings (`cloud_pages`) and identify those that need cleanup at teardown.

These operators are read-only: they never terminate or untag resources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from webcorpus.functions import tags
from webcorpus.functions.basics import coalesce_false
from webcorpus.functions.jsons import parse_document
from webcorpus.operators.frames import (
    explode_with_position,
    get_latest_per_key,
    lookup_join,
)
from webcorpus.operators.requests import get_cleanup_tag_keys, workspaces
from webcorpus.operators.stages import get_first_success

# The states in which an instance still has to be terminated.
LIVE_STATES = ("running", "pending", "stopping", "stopped")
TEARDOWN_KINDS = ("instances", "interfaces")

_TAGS_SCHEMA = "array<struct<Key: string, Value: string>>"
PAGE_SCHEMAS = {
    "instances": f"""struct<Reservations: array<struct<Instances: array<struct<
        InstanceId: string, State: struct<Name: string>, VpcId: string, Tags: {_TAGS_SCHEMA}>>>>>""",
    "interfaces": f"""struct<NetworkInterfaces: array<struct<
        NetworkInterfaceId: string, Status: string, VpcId: string, TagSet: {_TAGS_SCHEMA}>>>""",
    "security_groups": f"struct<SecurityGroups: array<struct<GroupId: string, VpcId: string, Tags: {_TAGS_SCHEMA}>>>",
    "subnets": f"struct<Subnets: array<struct<SubnetId: string, VpcId: string, Tags: {_TAGS_SCHEMA}>>>",
}


def _build_resource_struct(
    kind: str,
    item: Column,
    id_field: str,
    state: Column | None = None,
    tag_field: str = "Tags",
) -> Column:
    return struct(
        lit(kind).alias("resource_kind"),
        item[id_field].alias("resource_id"),
        lit(state).cast("string").alias("state"),
        item["VpcId"].alias("vpc_id"),
        item[tag_field].alias("tags"),
    )


def _parse_page_resources(kind: str) -> Column:
    """Parse a page of the given kind into an array of resources with a common schema."""
    page = parse_document("body", PAGE_SCHEMAS[kind])
    if kind == "instances":
        instances = flatten(array_compact(page["Reservations"]["Instances"]))
        return transform(
            instances,
            lambda item: _build_resource_struct(
                "instance", item, "InstanceId", item["State"]["Name"]
            ),
        )
    if kind == "interfaces":
        return transform(
            page["NetworkInterfaces"],
            lambda item: _build_resource_struct(
                "interface", item, "NetworkInterfaceId", item["Status"], "TagSet"
            ),
        )
    if kind == "security_groups":
        return transform(
            page["SecurityGroups"],
            lambda item: _build_resource_struct("security_group", item, "GroupId"),
        )
    return transform(
        page["Subnets"], lambda item: _build_resource_struct("subnet", item, "SubnetId")
    )


def extract_resources(pages: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Explode parseable pages of the given kinds into one row per resource with an ID, with its position in `place`."""
    resources = coalesce(
        *(when(col("kind") == kind, _parse_page_resources(kind)) for kind in kinds)
    )
    page_cols = ["dump_id", "execution_id", "cloud_region", "listed_at"]
    return (
        explode_with_position(
            pages.filter(col("kind").isin(*kinds)),
            resources,
            "place",
            "resource",
            keep=page_cols,
        )
        .select(*page_cols, "place", "resource.*")
        .filter(col("resource_id").isNotNull())
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return pages that are not JSON objects or that contain an error response, with the reason."""
    page = col("page")
    reason = when(page.isNull(), "not a JSON object").otherwise(
        concat(lit("error: "), page["Error"])
    )
    return (
        pages.withColumn("page", parse_document("body", "struct<Error: string>"))
        .select(
            "dump_id",
            "execution_id",
            "kind",
            "listed_at",
            explode(array(reason)).alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )


def find_live_instances(pages: DataFrame) -> DataFrame:
    """Return `owned`, `shared` and `discovered` flags per listing, live instance and cluster named in its tags."""
    return (
        extract_resources(pages, ["instances"])
        .filter(col("state").isin(*LIVE_STATES))
        .select("*", inline(tags.cluster_associations("tags")))
        .groupBy(
            "execution_id",
            "listed_at",
            col("resource_id").alias("instance_id"),
            "cluster_name",
        )
        .agg(
            *(
                bool_or(col("tie") == association).alias(association)
                for association in ("owned", "shared", "discovered")
            )
        )
    )


def find_orphaned_interfaces(pages: DataFrame, executions: DataFrame) -> DataFrame:
    """Find detached network interfaces tagged with one of their execution's cleanup tag keys."""
    detached_interfaces = extract_resources(pages, ["interfaces"]).filter(
        col("state") == "available"
    )
    return (
        lookup_join(
            detached_interfaces,
            get_cleanup_tag_keys(executions),
            ["execution_id"],
            "inner",
        )
        .withColumn("key", explode(tags.matching_tag_keys("tags", "keys")))
        .groupBy("execution_id", col("resource_id").alias("interface_id"))
        .agg(
            sort_array(collect_set("key")).alias("matched_keys"),
            F.max("listed_at").alias("last_listed_at"),
        )
    )


def find_stale_tags(pages: DataFrame, probes: DataFrame) -> DataFrame:
    """Find security groups and subnets that have a cluster's discovery tag but are outside its current VPC."""
    cluster_keys = ["execution_id", "cluster_name"]
    order_cols = ["probed_at", "probe_id"]
    vpcs = probes.select(
        *cluster_keys,
        *order_cols,
        "cloud_region",
        col("vpc_id").alias("current_vpc_id"),
    )
    current_vpcs = get_latest_per_key(
        vpcs.filter(col("current_vpc_id").isNotNull()), cluster_keys, order_cols
    )
    tagged_resources = extract_resources(
        pages, ["security_groups", "subnets"]
    ).withColumn("cluster_name", explode(tags.tag_values("tags", tags.DISCOVERY_TAG)))
    return (
        lookup_join(
            tagged_resources, current_vpcs, [*cluster_keys, "cloud_region"], "inner"
        )
        .filter(col("vpc_id") != col("current_vpc_id"))
        .select(
            *cluster_keys, "resource_kind", "resource_id", "vpc_id", "current_vpc_id"
        )
        .distinct()
    )


def filter_pages_after_teardown(pages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return instance and interface pages listed at or after their execution's first successful cluster teardown."""
    teardown_times = get_first_success(checkpoints, "cluster_destroy", "destroyed_at")
    return (
        lookup_join(
            pages.filter(col("kind").isin(*TEARDOWN_KINDS)),
            teardown_times,
            ["execution_id"],
            "inner",
        )
        .filter(col("listed_at") >= col("destroyed_at"))
        .select(*pages.columns)
    )


def find_leftover_resources(pages: DataFrame, executions: DataFrame) -> DataFrame:
    """Find resources of an execution's own clusters that still exist according to their latest record in `pages`."""
    resource_keys = ["execution_id", "resource_kind", "resource_id"]
    order_cols = ["listed_at", "dump_id", "place"]
    clusters = array_distinct(tags.cluster_associations("tags")["cluster_name"]).alias(
        "clusters"
    )
    resource_records = extract_resources(pages, TEARDOWN_KINDS).select(
        *resource_keys, *order_cols, "state", clusters
    )
    is_terminated = (col("resource_kind") == "instance") & coalesce_false(
        col("state") == "terminated"
    )
    latest_records = get_latest_per_key(resource_records, resource_keys, order_cols)
    remaining_resources = latest_records.filter(~is_terminated).withColumn(
        "cluster_name", explode("clusters")
    )
    execution_clusters = workspaces(executions).select(
        "execution_id", col("cluster.name").alias("cluster_name")
    )
    return lookup_join(
        remaining_resources,
        execution_clusters,
        ["execution_id", "cluster_name"],
        "left_semi",
    ).select("execution_id", "cluster_name", "resource_kind", "resource_id", "state")


def orphan_counts(leftover_resources: DataFrame) -> DataFrame:
    """Count the distinct resources from `find_leftover_resources` per execution and resource kind."""
    return leftover_resources.groupBy("execution_id", "resource_kind").agg(
        count_distinct("resource_id").alias("orphans")
    )
