"""Reference implementations of the execution request, health probe and cloud resource listing jobs."""

import re
import string

from tests.brute_force.text import get_nested, known, load_json, parse_decimal
from tests.support.tables import group_rows

JOBS = (
    "execution_request_validation",
    "workspace_instance_tiers",
    "cluster_health_check",
    "cluster_health_errors",
    "fleet_health_verdict",
    "pod_dump_exit_codes",
    "node_dump_taints",
    "live_cluster_instances",
    "orphan_network_interfaces",
    "stale_discovery_tags",
    "termination_check",
    "node_pool_offer_match",
    "cheapest_offer_per_zone",
)

TIERS = ("inst4", "inst8", "inst16")


def get_cluster_settings(execution):
    return get_nested(load_json(execution["settings_json"]), "clusters", kind=dict)


def get_raw_cluster_list(execution):
    return execution["clusters_param"] or execution["clusters_env"] or ""


def get_requested_clusters(execution):
    return [
        name
        for token in get_raw_cluster_list(execution).split(",")
        if (name := token.strip(string.whitespace))
    ]


def execution_request_validation(tables):
    for execution in tables["crawl_executions"]:
        resize_enabled = get_nested(
            load_json(execution["input_json"]), "stages", "cluster_resize", kind=bool
        )
        error_flags = {
            "no_cluster_list": not get_raw_cluster_list(execution),
            "bad_level": resize_enabled and execution["level_env"] not in TIERS,
            "bad_settings": not isinstance(load_json(execution["settings_json"]), dict),
            "unknown_workspace": set(get_requested_clusters(execution))
            - set(get_cluster_settings(execution)),
        }
        first_error = next(
            (name for name, failed in error_flags.items() if failed), None
        )
        yield execution["execution_id"], get_requested_clusters(
            execution
        ), first_error, first_error is None


def workspace_instance_tiers(tables):
    for execution in tables["crawl_executions"]:
        level = get_nested(load_json(execution["settings_json"]), "cluster_level")
        for workspace, cluster in get_cluster_settings(execution).items():
            region = (
                "us-east-1"
                if get_nested(cluster, "region") is None
                else cluster["region"]
            )
            for tier in TIERS:
                for position, instance_type in enumerate(
                    get_nested(cluster, tier, kind=list), 1
                ):
                    row_key = execution["execution_id"], workspace, tier, position
                    yield *row_key, instance_type, get_nested(
                        cluster, "name"
                    ), region, tier == level


def exit_code(probe, command):
    return get_nested(probe, command, "exit_code", kind=int)


def items(probe, command):
    """Return `items` from a command's output, or None if it did not succeed or its output is not a JSON object."""
    listing = load_json(get_nested(probe, command, "stdout"))
    return (
        get_nested(listing, "items", kind=list)
        if exit_code(probe, command) == 0 and isinstance(listing, dict)
        else None
    )


def get_ready_statuses(item):
    conditions = get_nested(item, "status", "conditions", kind=list)
    return [
        get_nested(condition, "status") == "True"
        for condition in conditions
        if get_nested(condition, "type") == "Ready"
    ]


def failing_components(pods):
    healthy_system_pods = [
        pod
        for pod in pods
        if get_nested(pod, "metadata", "namespace") == "kube-system"
        and all(get_ready_statuses(pod))
    ]
    names = known(get_nested(pod, "metadata", "name") for pod in healthy_system_pods)
    return [
        component
        for component in ("coredns", "aws-node", "kube-proxy")
        if not any(component in name for name in names)
    ]


def evaluate_health_checks(probe):
    if probe["status"] != "ACTIVE":
        return [False] * 6
    nodes = items(probe, "nodes")
    pods = items(probe, "pods")
    groups = probe["node_groups"]
    required_checks = [
        exit_code(probe, "api") == 0 and "ok" in (probe["api"]["stdout"] or ""),
        exit_code(probe, "auth") == 0,
        groups is not None
        and not any(get_nested(group, "issues", kind=list) for group in groups),
    ]
    nodes_ready = nodes is not None and all(
        any(get_ready_statuses(node)) for node in nodes
    )
    return [
        *required_checks,
        nodes_ready,
        None not in (nodes, pods) and not failing_components(pods),
        all(required_checks),
    ]


def cluster_health_check(tables):
    return [
        (probe["probe_id"], probe["cluster_name"], *evaluate_health_checks(probe))
        for probe in tables["cluster_probes"]
    ]


def active_probe_errors(probe):
    stderr = {
        command: get_nested(probe, command, "stderr") or ""
        for command in ("api", "auth", "nodes")
    }
    nodes = items(probe, "nodes")
    pods = items(probe, "pods")
    if not evaluate_health_checks(probe)[0]:
        yield f"API server not accessible: {stderr['api']}"
    if exit_code(probe, "auth") is None:
        yield "Timeout getting auth token"
    elif exit_code(probe, "auth"):
        yield f"Failed to get auth token: {stderr['auth']}"
    if probe["node_groups"] is None:
        yield "Failed to check node groups"
    for group in probe["node_groups"] or []:
        for message in (
            get_nested(issue, "message")
            for issue in get_nested(group, "issues", kind=list)
        ):
            yield f"Node group {group['name'] or ''}: {'Unknown issue' if message is None else message}"
    if exit_code(probe, "nodes"):
        yield f"Failed to get nodes: {stderr['nodes']}"
    for node in nodes or []:
        if not any(get_ready_statuses(node)):
            yield f"Node {get_nested(node, 'metadata', 'name') or ''} is not Ready"
    if None not in (nodes, pods):
        yield from (
            f"Core component {name} is not healthy" for name in failing_components(pods)
        )


def cluster_health_errors(tables):
    for probe in tables["cluster_probes"]:
        if probe["status"] is None:
            messages = [f"Cluster '{probe['cluster_name']}' does not exist"]
        elif probe["status"] != "ACTIVE":
            messages = [f"Cluster status is {probe['status']}, not ACTIVE"]
        else:
            messages = active_probe_errors(probe)
        yield from (
            (probe["probe_id"], error_no, message)
            for error_no, message in enumerate(messages, 1)
        )


def latest_probes(probes):
    sorted_probes = sorted(
        probes, key=lambda probe: (probe["probed_at"], probe["probe_id"])
    )
    return {
        (probe["execution_id"], probe["cluster_name"]): probe for probe in sorted_probes
    }


def fleet_health_verdict(tables):
    healthy = {
        key
        for key, probe in latest_probes(tables["cluster_probes"]).items()
        if evaluate_health_checks(probe)[-1]
    }
    for execution in tables["crawl_executions"]:
        execution_id, workspaces = execution["execution_id"], sorted(
            set(get_requested_clusters(execution))
        )
        unhealthy = [
            w
            for w in workspaces
            if (execution_id, get_nested(get_cluster_settings(execution), w, "name"))
            not in healthy
        ]
        yield execution_id, len(workspaces), unhealthy, (
            int(bool(unhealthy)) if get_raw_cluster_list(execution) else 2
        )


def pod_dump_exit_codes(tables):
    for probe in tables["cluster_probes"]:
        for pod_no, pod in enumerate(items(probe, "pods") or [], 1):
            for container_no, container in enumerate(
                get_nested(pod, "status", "containerStatuses", kind=list), 1
            ):
                code = get_nested(
                    container, "state", "terminated", "exitCode", kind=int
                )
                names = (
                    get_nested(pod, "metadata", "name"),
                    get_nested(pod, "spec", "nodeName"),
                    get_nested(container, "name"),
                )
                if code is not None:
                    yield probe["probe_id"], pod_no, container_no, probe[
                        "cluster_name"
                    ], *names, code


def node_dump_taints(tables):
    detections = [
        e
        for e in tables["monitor_events"]
        if (e["kind"], e["exit_code"]) == ("exit", 2) and e["node"]
    ]
    for probe in tables["cluster_probes"]:
        cluster = probe["cluster_name"]
        flagged_nodes = {
            e["node"]
            for e in detections
            if e["cluster_name"] == cluster and e["ts"] <= probe["probed_at"]
        }
        for node_no, item in enumerate(items(probe, "nodes") or [], 1):
            if taints := get_nested(item, "spec", "taints", kind=list):
                node = get_nested(item, "metadata", "name")
                keys = sorted(set(known(get_nested(taint, "key") for taint in taints)))
                yield probe[
                    "probe_id"
                ], node_no, cluster, node, keys, node in flagged_nodes


def listed(page):
    """Return the resources in a listing page as (kind, id, state, item) tuples."""
    body = load_json(page["body"])
    if page["kind"] == "instances":
        instances = [
            i
            for reservation in get_nested(body, "Reservations", kind=list)
            for i in get_nested(reservation, "Instances", kind=list)
        ]
        return [
            (
                "instance",
                get_nested(item, "InstanceId"),
                get_nested(item, "State", "Name"),
                item,
            )
            for item in instances
        ]
    kind, field, id_field = {
        "interfaces": ("interface", "NetworkInterfaces", "NetworkInterfaceId"),
        "security_groups": ("security_group", "SecurityGroups", "GroupId"),
        "subnets": ("subnet", "Subnets", "SubnetId"),
    }[page["kind"]]
    return [
        (kind, get_nested(item, id_field), get_nested(item, "Status"), item)
        for item in get_nested(body, field, kind=list)
    ]


def get_listed_resources(tables, *kinds):
    """Yield each resource with a non-null id, merged with its page's fields, ordered by listing time."""
    for page in sorted(
        tables["cloud_pages"], key=lambda page: (page["listed_at"], page["dump_id"])
    ):
        for kind, resource_id, state, item in (
            listed(page) if page["kind"] in kinds else ()
        ):
            raw_tags = get_nested(
                item, "TagSet" if kind == "interface" else "Tags", kind=list
            )
            tags = {
                (get_nested(tag, "Key"), get_nested(tag, "Value")) for tag in raw_tags
            }
            if resource_id is not None:
                yield page | {
                    "kind": kind,
                    "id": resource_id,
                    "state": state,
                    "vpc": get_nested(item, "VpcId"),
                    "tags": tags,
                }


def get_cluster_associations(tags):
    for key, value in tags:
        if (key or "").startswith("kubernetes.io/cluster/") and value in (
            "owned",
            "shared",
        ):
            yield key.removeprefix("kubernetes.io/cluster/"), value
        elif key == "karpenter.sh/discovery" and value is not None:
            yield value, "discovered"


def live_cluster_instances(tables):
    associations = {}
    for resource in get_listed_resources(tables, "instances"):
        is_live = resource["state"] in ("running", "pending", "stopping", "stopped")
        for cluster, association in (
            get_cluster_associations(resource["tags"]) if is_live else ()
        ):
            associations.setdefault(
                (
                    resource["execution_id"],
                    resource["listed_at"],
                    resource["id"],
                    cluster,
                ),
                set(),
            ).add(association)
    return [
        (*key, "owned" in kinds, "shared" in kinds, "discovered" in kinds)
        for key, kinds in associations.items()
    ]


def orphan_network_interfaces(tables):
    detached = [
        resource
        for resource in get_listed_resources(tables, "interfaces")
        if resource["state"] == "available"
    ]
    for execution in tables["crawl_executions"]:
        tag_keys = load_json(execution["tag_keys"])
        if isinstance(tag_keys, list):
            tag_keys = {
                key
                for key in tag_keys
                if isinstance(key, str) and key.strip(string.whitespace)
            }
        else:
            tag_keys = {execution["tag_key"]} - {None, ""}
        execution_interfaces = (
            resource
            for resource in detached
            if resource["execution_id"] == execution["execution_id"]
        )
        matches = [
            (resource["id"], key, resource["listed_at"])
            for resource in execution_interfaces
            for key, _ in resource["tags"]
            if key in tag_keys
        ]
        for interface_id, group in group_rows(matches, lambda match: match[0]).items():
            yield execution["execution_id"], interface_id, sorted(
                {match[1] for match in group}
            ), max(match[2] for match in group)


def stale_discovery_tags(tables):
    probes = latest_probes(
        probe for probe in tables["cluster_probes"] if probe["vpc_id"] is not None
    )
    return {
        (
            execution_id,
            cluster,
            resource["kind"],
            resource["id"],
            resource["vpc"],
            probe["vpc_id"],
        )
        for resource in get_listed_resources(tables, "security_groups", "subnets")
        for (execution_id, cluster), probe in probes.items()
        if (resource["execution_id"], resource["cloud_region"])
        == (execution_id, probe["cloud_region"])
        and ("karpenter.sh/discovery", cluster) in resource["tags"]
        and resource["vpc"] not in (None, probe["vpc_id"])
    }


def termination_check(tables):
    successes = [
        checkpoint
        for checkpoint in tables["stage_checkpoints"]
        if checkpoint["status"] == "SUCCEEDED"
    ]
    teardowns = [
        checkpoint
        for checkpoint in successes
        if checkpoint["stage"] == "cluster_destroy"
    ]
    configured_clusters = {
        (e["execution_id"], get_nested(c, "name"))
        for e in tables["crawl_executions"]
        for c in get_cluster_settings(e).values()
    }
    latest_resources = {
        (resource["execution_id"], resource["kind"], resource["id"]): resource
        for resource in get_listed_resources(tables, "instances", "interfaces")
        if any(
            c["execution_id"] == resource["execution_id"]
            and c["recorded_at"] <= resource["listed_at"]
            for c in teardowns
        )
    }
    return {
        (execution_id, cluster, kind, resource_id, resource["state"])
        for (execution_id, kind, resource_id), resource in latest_resources.items()
        for cluster, _ in get_cluster_associations(resource["tags"])
        if (execution_id, cluster) in configured_clusters
        and (kind, resource["state"]) != ("instance", "terminated")
    }


def offer_matches_pool(offer, pool):
    family, dot, size = offer["InstanceType"].partition(".")
    generation = get_nested(offer, "Generation") or ""
    optional_attributes = {
        "instance-families": family,
        "instance-sizes": size if dot else None,
    }
    return (
        (get_nested(offer, "CapacityType"), get_nested(offer, "Os"))
        == ("spot", "linux")
        and get_nested(offer, "Category") in ("m", "r", "t", "c")
        and bool(re.fullmatch("[0-9]+", generation))
        and int(generation) > 5
        and get_nested(offer, "Architecture")
        in known(get_nested(pool, "architectures", kind=list))
        and all(
            pool.get(name) is None or value in known(pool[name])
            for name, value in optional_attributes.items()
        )
    )


def node_pool_offer_match(tables):
    pages = group_rows(
        (page for page in tables["cloud_pages"] if page["kind"] == "offers"),
        lambda p: p["execution_id"],
    )
    for execution in tables["crawl_executions"]:
        pool = get_nested(
            load_json(execution["settings_json"]), "karpenter_provisioner", kind=dict
        )
        bodies = [
            load_json(page["body"]) for page in pages.get(execution["execution_id"], [])
        ]
        offers = [
            offer for body in bodies for offer in get_nested(body, "Offers", kind=list)
        ]
        matching_offers = [
            offer
            for offer in offers
            if get_nested(offer, "InstanceType") is not None
            and offer_matches_pool(offer, pool)
        ]
        for (zone, instance_type), group in group_rows(
            matching_offers, lambda o: (get_nested(o, "Zone"), o["InstanceType"])
        ).items():
            price = min(
                known(parse_decimal(get_nested(offer, "Price")) for offer in group),
                default=None,
            )
            for workspace, cluster in get_cluster_settings(execution).items():
                if zone in known(get_nested(cluster, "azs", kind=list)):
                    yield execution[
                        "execution_id"
                    ], workspace, zone, instance_type, len(group), price


def cheapest_offer_per_zone(tables):
    priced_matches = (
        match for match in node_pool_offer_match(tables) if match[5] is not None
    )
    for zone_key, matches in group_rows(
        priced_matches, lambda match: match[:3]
    ).items():
        price, instance_type = min((match[5], match[3]) for match in matches)
        yield *zone_key, instance_type, price, len(matches)
