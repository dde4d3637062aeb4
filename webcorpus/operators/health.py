"""Cluster health checks and node and pod reports from stored probes (`cluster_probes`).

Each probe row is a complete snapshot of one cluster, so it can be evaluated without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode_outer,
    flatten,
    forall,
    format_string,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from webcorpus.functions.basics import (
    ColumnOrName,
    coalesce_empty_array,
    coalesce_false,
)
from webcorpus.functions.jsons import json_integer, parse_document
from webcorpus.operators.events import get_node_taints
from webcorpus.operators.frames import (
    explode_with_position,
    get_latest_per_key,
    lookup_join,
)
from webcorpus.operators.requests import (
    cluster_list,
    requested_workspaces,
    with_settings,
)

ACTIVE = "ACTIVE"
# System pods required in every cluster, and their namespace.
CORE_COMPONENTS = ("coredns", "aws-node", "kube-proxy")
CORE_NAMESPACE = "kube-system"

# Error message templates, in the order the checks run.
ERROR_MESSAGES = {
    "missing": "Cluster '%s' does not exist",
    "inactive": "Cluster status is %s, not ACTIVE",
    "api": "API server not accessible: %s",
    "auth_timeout": "Timeout getting auth token",
    "auth": "Failed to get auth token: %s",
    "node_groups": "Failed to check node groups",
    "node_group": "Node group %s: %s",
    "unknown_issue": "Unknown issue",
    "nodes": "Failed to get nodes: %s",
    "node": "Node %s is not Ready",
    "component": "Core component %s is not healthy",
}

_CONDITIONS_FIELD = "conditions: array<struct<type: string, status: string>>"
LISTING_SCHEMAS = {
    "nodes": f"""struct<items: array<struct<
        metadata: struct<name: string>,
        spec: struct<taints: array<struct<key: string>>>,
        status: struct<{_CONDITIONS_FIELD}>>>>""",
    "pods": f"""struct<items: array<struct<
        metadata: struct<name: string, namespace: string>,
        spec: struct<nodeName: string>,
        status: struct<
            {_CONDITIONS_FIELD},
            containerStatuses: array<struct<name: string, state: struct<terminated: struct<exitCode: variant>>>>>>>>""",
}


def _succeeded(command: str) -> Column:
    return coalesce_false(col(command)["exit_code"] == 0)


def _parse_listing(command: str) -> Column:
    """Parse the output of the `nodes` or `pods` command. Return null if it failed or printed no JSON object."""
    return when(
        _succeeded(command),
        parse_document(col(command)["stdout"], LISTING_SCHEMAS[command]),
    )


def _is_active() -> Column:
    return coalesce_false(col("status") == ACTIVE)


def _required_checks() -> dict[str, Column]:
    """Return the three checks an active cluster must pass to be healthy. None requires a node or pod listing."""
    return {
        "api_accessible": _succeeded("api")
        & coalesce_false(col("api.stdout").contains("ok")),
        "auth_working": _succeeded("auth"),
        "node_groups_healthy": coalesce_false(
            forall(
                "node_groups",
                lambda group: size(coalesce_empty_array(group["issues"])) == 0,
            )
        ),
    }


def is_healthy() -> Column:
    """Return whether a probe is healthy. Node readiness and core pods are reported but do not affect the result."""
    api_ok, auth_ok, node_groups_ok = _required_checks().values()
    return _is_active() & api_ok & auth_ok & node_groups_ok


def _with_listing_failures(probes: DataFrame, components: Sequence[str]) -> DataFrame:
    """Add the name arrays `unready_nodes` and `failing_components`. Each is null if a listing it needs is unreadable."""

    def get_ready_flags(item: Column) -> Column:
        conditions = F.filter(
            coalesce_empty_array(item["status"]["conditions"]),
            lambda condition: condition["type"] == "Ready",
        )
        return transform(
            conditions, lambda condition: coalesce_false(condition["status"] == "True")
        )

    unready_nodes = F.filter(
        coalesce_empty_array("node_list.items"),
        lambda node: ~array_contains(get_ready_flags(node), True),
    )
    core_pods = F.filter(
        coalesce_empty_array("pod_list.items"),
        lambda pod: (pod["metadata"]["namespace"] == CORE_NAMESPACE)
        & ~array_contains(get_ready_flags(pod), False),
    )
    failing_components = F.filter(
        lit(list(components)).cast("array<string>"),
        lambda component: ~coalesce_false(
            exists(core_pods, lambda pod: pod["metadata"]["name"].contains(component))
        ),
    )
    nodes_readable = col("node_list").isNotNull()
    return probes.withColumns(
        {"node_list": _parse_listing("nodes"), "pod_list": _parse_listing("pods")}
    ).withColumns(
        {
            "unready_nodes": when(nodes_readable, unready_nodes["metadata"]["name"]),
            "failing_components": when(
                nodes_readable & col("pod_list").isNotNull(), failing_components
            ),
        }
    )


def health_records(
    probes: DataFrame, components: Sequence[str] = CORE_COMPONENTS
) -> DataFrame:
    """Return five check results and overall health per probe, all non-null. Inactive clusters fail every check."""
    checks = {
        **_required_checks(),
        "nodes_ready": coalesce_false(array_size("unready_nodes") == 0),
        "core_pods_healthy": coalesce_false(array_size("failing_components") == 0),
    }
    return _with_listing_failures(probes, components).select(
        "probe_id",
        "cluster_name",
        *((_is_active() & check).alias(name) for name, check in checks.items()),
        is_healthy().alias("healthy"),
    )


def _format_message(message_key: str, *args: ColumnOrName) -> Column:
    return format_string(
        ERROR_MESSAGES[message_key], *(coalesce(arg, lit("")) for arg in args)
    )


def get_health_errors(
    probes: DataFrame, components: Sequence[str] = CORE_COMPONENTS
) -> DataFrame:
    """Return each probe's error messages, numbered in the order the checks run."""

    def format_node_group_errors(group: Column) -> Column:
        return transform(
            coalesce_empty_array(group["issues"]["message"]),
            lambda message: _format_message(
                "node_group",
                group["name"],
                coalesce(message, _format_message("unknown_issue")),
            ),
        )

    status = col("status")
    auth_exit_code = col("auth.exit_code")
    api_error = when(
        ~_required_checks()["api_accessible"], _format_message("api", "api.stderr")
    )
    auth_error = when(auth_exit_code.isNull(), _format_message("auth_timeout")).when(
        auth_exit_code != 0, _format_message("auth", "auth.stderr")
    )
    check_errors = concat(
        array(api_error, auth_error),
        coalesce(
            flatten(transform("node_groups", format_node_group_errors)),
            array(_format_message("node_groups")),
        ),
        array(
            when(col("nodes.exit_code") != 0, _format_message("nodes", "nodes.stderr"))
        ),
        transform(
            coalesce_empty_array("unready_nodes"),
            lambda node: _format_message("node", node),
        ),
        transform(
            coalesce_empty_array("failing_components"),
            lambda name: _format_message("component", name),
        ),
    )
    messages = (
        when(status.isNull(), array(_format_message("missing", "cluster_name")))
        .when(status != ACTIVE, array(_format_message("inactive", status)))
        .otherwise(array_compact(check_errors))
    )
    return explode_with_position(
        _with_listing_failures(probes, components),
        messages,
        "error_no",
        "message",
        ["probe_id"],
    )


def check_fleet_health(executions: DataFrame, probes: DataFrame) -> DataFrame:
    """Per execution: the requested workspaces whose cluster's latest probe is not healthy, and an exit code."""
    keys = ["execution_id", "cluster_name"]
    order_cols = ["probed_at", "probe_id"]
    latest_probes = get_latest_per_key(
        probes.select(*keys, *order_cols, is_healthy().alias("healthy")),
        keys,
        order_cols,
    )
    requested_clusters = (
        with_settings(executions)
        .withColumn("workspace", explode_outer(array_distinct(requested_workspaces())))
        .select(
            "execution_id",
            "workspace",
            cluster_list().isNull().alias("no_list"),
            col("settings.clusters")[col("workspace")]["name"].alias("cluster_name"),
        )
    )
    unhealthy_workspaces = sort_array(
        collect_list(when(~coalesce_false("healthy"), col("workspace")))
    )
    return (
        lookup_join(requested_clusters, latest_probes, keys)
        .groupBy("execution_id")
        .agg(
            count("workspace").cast("int").alias("workspaces"),
            unhealthy_workspaces.alias("unhealthy"),
            when(bool_or("no_list"), 2)
            .when(size(unhealthy_workspaces) > 0, 1)
            .otherwise(0)
            .alias("exit_code"),
        )
    )


def unreadable_listings(probes: DataFrame, command: str) -> DataFrame:
    """Return probes whose `nodes` or `pods` listing is unavailable or malformed, with the reason."""
    exit_code = col(command)["exit_code"]
    reason = (
        when(exit_code.isNull(), "no answer")
        .when(exit_code != 0, "command failed")
        .otherwise("not a JSON object")
    )
    return probes.filter(_parse_listing(command).isNull()).select(
        "probe_id", "cluster_name", reason.alias("reason")
    )


def extract_container_exits(probes: DataFrame) -> DataFrame:
    """Return one row per terminated container in the probes' pod listings, with its exit code."""
    probe_cols = ["probe_id", "cluster_name"]
    pods = explode_with_position(
        probes, _parse_listing("pods")["items"], "pod_no", "pod", keep=probe_cols
    )
    containers = explode_with_position(
        pods, "pod.status.containerStatuses", "container_no", "container", keep=["*"]
    )
    return containers.select(
        "probe_id",
        "pod_no",
        "container_no",
        "cluster_name",
        col("pod.metadata.name").alias("pod"),
        col("pod.spec.nodeName").alias("node"),
        col("container.name").alias("container"),
        json_integer(col("container.state.terminated.exitCode"), "int").alias(
            "exit_code"
        ),
    ).filter(col("exit_code").isNotNull())


def extract_tainted_nodes(probes: DataFrame, events: DataFrame) -> DataFrame:
    """Return tainted nodes from the probes' node listings, flagging those with abuse detected by the probe time."""
    probe_cols = ["probe_id", "cluster_name", "probed_at"]
    tainted_nodes = (
        explode_with_position(
            probes, _parse_listing("nodes")["items"], "node_no", "item", keep=probe_cols
        )
        .filter(array_size("item.spec.taints") > 0)
        .select(
            *probe_cols,
            "node_no",
            col("item.metadata.name").alias("node"),
            sort_array(array_distinct(array_compact("item.spec.taints.key"))).alias(
                "taint_keys"
            ),
        )
    )
    abuse_seen = coalesce_false(col("tainted_at") <= col("probed_at")).alias(
        "abuse_seen"
    )
    return lookup_join(
        tainted_nodes, get_node_taints(events), ["cluster_name", "node"]
    ).select("probe_id", "node_no", "cluster_name", "node", "taint_keys", abuse_seen)
