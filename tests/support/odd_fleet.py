"""Generators for edge-case executions, clusters and related records.

All data, including the deliberately corrupted JSON and the lock ids, is synthetic.
"""

import json
from datetime import timedelta
from random import Random

from tests.support.odd_crawl import shuffle_with_duplicates
from tests.support.tables import at

EXECUTIONS = range(1, 31)
CLUSTERS = ("north", "south", "North")
NODES = ("n1", "n2", "n3", "n4", None)
STAGES = (
    "cluster_create",
    "delta_upsert",
    "cluster_resize",
    "cluster_destroy",
    "schedule_s3_deletion",
    "Unknown",
)
FOLDERS = (
    "update/",
    "update/seed/",
    "update/seed",
    "test/_%",
    "",
    "update/seed/",
    "nothing/",
    5,
    None,
)


def random_fields(random: Random, **choices: list) -> dict:
    """Pick a random value for each field, occasionally omitting the field."""
    return {
        name: random.choice(values)
        for name, values in choices.items()
        if random.random() < 0.93
    }


def random_json(random: Random, document: object) -> str | None:
    text = json.dumps(document, indent=random.choice([None, 1]))
    corrupted_variants = [None, "", text[:-1], text + "}", f"[{text}]", "null", "{}"]
    return text if random.random() < 0.85 else random.choice(corrupted_variants)


def random_execution_id(random: Random) -> int:
    return random.choice([*EXECUTIONS, 999])


def random_input(random: Random) -> dict:
    delays = [0, 300, -5, "60", 1.5, None]
    deletion_config = random_fields(
        random,
        folders=[random.sample(FOLDERS, 4)] * 5 + ["update/"],
        deletion_delay_seconds=delays,
        check_delay_seconds=delays,
    )
    stage_flags = random_fields(
        random, **dict.fromkeys(STAGES, [True, True, True, False, "true", 1, None])
    )
    return random_fields(
        random,
        notifications_enabled=[True, True, "true"],
        stages=[stage_flags] * 9 + [[]],
        s3_deletion_config=[deletion_config],
    )


def random_settings(random: Random) -> dict:
    instance_types = [
        ["m6.large", "m6.large", "r7.metal.x"],
        ["t6.small", None],
        [],
        None,
    ]

    def random_workspace() -> dict:
        zones = [["z1", "z2", "z1"], ["z1", None], []]
        return random_fields(
            random,
            name=CLUSTERS,
            region=["r1", "", None],
            azs=zones,
            inst4=instance_types,
            inst16=instance_types,
        )

    instance_filters = {
        "instance-families": [["m6", "r7"], [], None, None],
        "instance-sizes": [["large", "metal.x"], None, None],
    }
    return random_fields(
        random,
        karpenter_provisioner=[
            random_fields(
                random,
                architectures=[["arm64"], ["arm64", "amd64"]],
                **instance_filters,
            )
        ],
        cluster_level=["inst4", "INST4", None],
        clusters=[
            {
                "a": random_workspace(),
                "b": random_workspace(),
                "B.c": random.choice([random_workspace(), None]),
            }
        ],
    )


def crawl_executions(random: Random) -> list[dict]:
    cluster_lists = [None, "", " , ", "a", "a, b,,a\t", "\nB.c,b", "A,é"]
    return [
        {
            "execution_id": execution_id,
            "started_at": at(),
            "dataset": random.choice(["d1", "", None]),
            "env": ("update", "test", "Update", None)[execution_id % 4],
            "input_json": random_json(random, random_input(random)),
            "settings_json": random_json(random, random_settings(random)),
            "clusters_param": random.choice(cluster_lists),
            "clusters_env": random.choice(cluster_lists),
            "level_env": random.choice(["inst8", "inst8", " inst8", None]),
            "tag_keys": random.choice(
                ['["team", " ", 3, " pad", "team"]', "[]", '"team"', '["team"', None]
            ),
            "tag_key": random.choice(["team", "karpenter.sh/discovery", " ", "", None]),
        }
        for execution_id in EXECUTIONS
    ]


def stage_checkpoints(random: Random) -> list[dict]:
    rows = [
        {
            "checkpoint_id": checkpoint_id,
            "execution_id": random_execution_id(random),
            "stage": random.choice(STAGES),
            "status": random.choice(
                ["SUCCEEDED"] * 4 + ["RUNNING", "FAILED", "FAILED", "failed", None]
            ),
            "recorded_at": at(seconds=random.choice([0, 0, 1.5, 3600])),
            "error_text": random.choice(
                [None, "", "out of memory", f"attempt {checkpoint_id}"]
            ),
            "cpu_seconds": random.choice([None, None, 0.25, 7.0]),
        }
        for checkpoint_id in range(500)
    ]
    return shuffle_with_duplicates(random, rows)


def object_listings(random: Random) -> list[dict]:
    keys = "update/seed/a update/seed/ update/seeds/b Update/seed/a update/c test/_%d test/xyd e //f".split()
    rows = [
        {
            "object_key": key,
            "execution_id": execution_id,
            "phase": phase,
            "listed_at": at(hours=random.randrange(2)),
            "size_bytes": random.choice([None, 0, 2**40, execution_id]),
            "modified_at": random.choice([None, at(days=-execution_id)]),
        }
        for execution_id in (*EXECUTIONS, 999)
        for phase in ("before", "after", "during")
        for key in random.sample(keys, random.choice([0, 1, 6, 8]))
    ]
    return shuffle_with_duplicates(random, rows)


def monitor_events(random: Random) -> list[dict]:
    def random_event(
        cluster: str, kinds: list[str], minutes: float, exit_codes: list
    ) -> dict:
        ts = at(minutes=minutes, microseconds=random.choice([0, 0, 0, -1, 1]))
        return {
            "execution_id": random.choice([1, 2, 999]),
            "cluster_name": cluster,
            "kind": random.choice(kinds),
            "ts": ts,
            "received_at": ts
            + timedelta(seconds=random.choice([0, 600, 600.000001, 9 * 86400])),
            "node": random.choice(NODES),
            "ip": random.choice(["10.0.0.1", "10.0.0.2", "10.0.0.3", None]),
            "exit_code": random.choice(exit_codes),
            "duration_s": random.choice(
                [None, float("nan"), 1.0, 1.0, random.random()]
            ),
            "hourly_price": random.choice([None] * 6 + [float("nan"), 0.5, 0.125]),
        }

    kinds = ["exit"] * 6 + ["heartbeat"] * 4 + ["node_up", "node_down", "EXIT"]
    exit_codes = [0, 0, 1, 2, 2, 137, -1, None]
    rows = [
        random_event(
            random.choice(CLUSTERS), kinds, random.randrange(-20, 120, 5), exit_codes
        )
        for _ in range(150)
    ]
    rows += [
        random_event(f"brief-{i % 12}", kinds, random.randrange(0, 90, 5), exit_codes)
        for i in range(120)
    ]
    rows += [
        random_event("abused", ["exit"], random.choice([5, 11, 12, 25, 45]), [2])
        for _ in range(60)
    ]
    rows += [
        random_event("standing", kinds, days * 1440, [2])
        for days in (-31, -30, -30, -30, -29, 0)
    ]
    rows += [
        random_event("single", ["heartbeat"], 3, exit_codes),
        random_event("silent", ["node_down"], 3, exit_codes),
    ]
    return shuffle_with_duplicates(
        random, [row | {"event_id": event_id} for event_id, row in enumerate(rows)]
    )


def random_conditions(random: Random) -> list:
    ready = {"type": "Ready", "status": "True"}
    not_ready = {"type": "Ready", "status": "False"}
    edge_cases = [
        [],
        [not_ready],
        [ready, not_ready],
        [{"type": "Ready"}],
        [{"type": "ready", "status": "True"}],
        [{}],
        None,
    ]
    return random.choice([[ready]] * 12 + edge_cases)


def random_node(random: Random) -> dict:
    taints = [
        [],
        None,
        [{"key": "b"}, {"key": "B"}, {"key": "b"}, {}],
        [{"effect": "NoSchedule"}],
    ]
    return random_fields(
        random,
        metadata=[{"name": random.choice(NODES)}],
        spec=[{"taints": random.choice(taints)}],
        status=[{"conditions": random_conditions(random)}],
    )


def random_pod(random: Random, name: str) -> dict:
    states = [
        {"running": {}},
        *({"terminated": {"exitCode": code}} for code in (0, 2, "2", 2.5, None)),
    ]
    containers = [
        random_fields(random, name=["main"], state=states)
        for _ in range(random.randrange(3))
    ]
    return {
        "metadata": random_fields(
            random, name=[name], namespace=["kube-system"] * 9 + ["default"]
        ),
        "spec": random_fields(random, nodeName=NODES),
        "status": random_fields(
            random,
            conditions=[random_conditions(random)],
            containerStatuses=[containers],
        ),
    }


def cluster_probes(random: Random) -> list[dict]:
    def random_command_result(stdout: str | None) -> dict | None:
        result = {"exit_code": random.choice([0] * 14 + [1, None]), "stdout": stdout}
        return (
            None
            if random.random() < 0.05
            else result | {"stderr": random.choice([None, "100% refused"])}
        )

    issues = [
        {"code": "A", "message": "no capacity"},
        {"code": "B", "message": None},
        {"code": None, "message": ""},
    ]
    node_groups = [
        [],
        [{"name": "g", "issues": []}],
        [{"name": "g", "issues": None}],
    ] * 2
    node_groups += [
        None,
        [{"name": None, "issues": issues}, {"name": "g", "issues": issues[:1]}],
    ]
    pod_names = ("x-coredns-1", "aws-node", "kube-proxy-aws-node", "crawler")
    return [
        {
            "probe_id": probe_id,
            "execution_id": random_execution_id(random),
            "cluster_name": random.choice(CLUSTERS),
            "cloud_region": random.choice(["r1", "r1", "r2"]),
            "probed_at": at(minutes=random.choice([-30, 0, 0, 60])),
            "status": random.choice(["ACTIVE"] * 12 + ["active", "DELETING", "", None]),
            "vpc_id": random.choice(["v1", "v2", None]),
            "api": random_command_result(
                random.choice(["ok", "ok", "ok", "broken", "OK", None])
            ),
            "auth": random_command_result("token"),
            "node_groups": random.choice(node_groups),
            "nodes": random_command_result(
                random_json(
                    random,
                    {
                        "items": [
                            random_node(random) for _ in range(random.randrange(4))
                        ]
                    },
                )
            ),
            "pods": random_command_result(
                random_json(
                    random, {"items": [random_pod(random, name) for name in pod_names]}
                )
            ),
        }
        for probe_id in range(200)
    ]


def random_listing(random: Random, kind: str) -> dict:
    def random_resources(
        id_field: str, tag_field: str = "Tags", **fields: list
    ) -> list[dict]:
        ownership_values = ("owned", "shared", "Owned")
        tags = [
            {"Key": f"kubernetes.io/cluster/{cluster}", "Value": ownership}
            for cluster in CLUSTERS
            for ownership in ownership_values
        ]
        tags += [
            {"Key": "karpenter.sh/discovery", "Value": cluster}
            for cluster in (*CLUSTERS, None)
        ] * 2
        tags += [
            {"Key": "team"},
            {"Key": " pad", "Value": ""},
            {"Key": " "},
            {"Value": "owned"},
        ]
        choices = {
            id_field: ["x1", "x2", "x3", None],
            "VpcId": ["v1", "v2", None],
            **fields,
        }
        return [
            random_fields(random, **choices, **{tag_field: [random.sample(tags, 5)]})
            for _ in range(4)
        ]

    if kind == "instances":
        states = [
            {"Name": name}
            for name in (
                "running",
                "stopped",
                "terminated",
                "shutting-down",
                "Running",
                None,
            )
        ]
        reservations = [
            random_fields(
                random, Instances=[random_resources("InstanceId", State=states)]
            )
            for _ in range(2)
        ]
        return {"Reservations": reservations}
    if kind == "interfaces":
        return {
            "NetworkInterfaces": random_resources(
                "NetworkInterfaceId", "TagSet", Status=["available", "terminated"]
            )
        }
    if kind == "offers":
        attributes = {
            "InstanceType": ["m6.large", "m6.large", "r7.metal.x", "t6.small", "m6"],
            "Zone": ["z1", "z1", "z2", "Z1"],
            "CapacityType": ["spot"] * 9 + ["on-demand"],
            "Category": ["m", "r", "t", "c", "mr"],
            "Generation": ["6", "10", "007", "9" * 30, "5", "6.0", "+7"],
            "Architecture": ["arm64", "amd64"],
            "Os": ["linux"] * 9 + ["Linux"],
            "Price": ["0.5", "0.50", "10", "9", "-1", "1e-3", "n/a", None],
        }
        return {"Offers": [random_fields(random, **attributes) for _ in range(40)]}
    return {
        "SecurityGroups": random_resources("GroupId"),
        "Subnets": random_resources("SubnetId"),
    }


def cloud_pages(random: Random) -> list[dict]:
    kinds = random.choices(
        ["instances", "interfaces", "security_groups", "subnets", "offers"], k=300
    )
    bodies = [
        (kind, random_json(random, random_listing(random, kind))) for kind in kinds
    ]
    values = [
        1,
        1,
        -2.5,
        1e12,
        10**20,
        "7",
        True,
        None,
        [],
        [1, {"a": 2}],
        {},
        {"": {"x": 3}},
    ]
    feeds = [
        {"a": random_fields(random, b=values, B=values)}
        | random_fields(random, **{"a.b": values})
        for _ in range(30)
    ]
    bodies += [("spot_feed", random_json(random, feed)) for feed in feeds]
    bodies += [
        ("spot_feed", '{"z.y": 1, "z": {"y": 2}, "k": 1, "k": "last"}'),
        ("spot_feed", '{"n": NaN}'),
    ]
    return [
        {
            "dump_id": dump_id,
            "execution_id": random_execution_id(random),
            "cloud_region": random.choice(["r1", "r1", "r2", None]),
            "kind": kind,
            "listed_at": at(seconds=random.choice([-1, 0, 3600, 3600])),
            "body": body,
        }
        for dump_id, (kind, body) in enumerate(
            [*bodies, ("instances", '{"Error": "Throttled"}')]
        )
    ]


def tool_runs(random: Random) -> list[dict]:
    lines = [
        *(
            "Error acquiring the state lock",
            "Error releasing the state lock",
            "  ID:\n 0a-1b-XYZ",
            'lock ID  "ff-2"',
        ),
        *(
            "ID:none",
            'lock ID "ff-g"',
            " Error: one\r",
            "error: quiet",
            "Error: access entry",
            "access entry",
        ),
        *(
            "ResourceInUseException",
            "Error: two",
            "Error: three",
            "",
            "pod deleted deleted",
            "Deleted",
        ),
        *("kubernetes_x.helm_release", "a.kubectl_manifest ", "kubernetesXy"),
    ]
    commands = [
        "plan",
        "apply",
        "apply",
        "destroy",
        "state list",
        "delete jobs",
        "delete pods",
        "delete other",
    ]
    return [
        {
            "run_id": run_id,
            "execution_id": random.choice([1, 1, 2]),
            "workspace": random.choice(["a", "", None]),
            "command_name": random.choice(commands),
            "started_at": at(seconds=random.choice([0, 0.5, 60, 60])),
            "exit_code": random.choice([0, 0, 1, 1, -9, None]),
            "console": (
                None
                if run_id % 17 == 0
                else "\n".join(random.choices(lines, k=random.choice([0, 3, 6, 20])))
            ),
        }
        for run_id in range(300)
    ]


TABLES = (
    crawl_executions,
    stage_checkpoints,
    object_listings,
    monitor_events,
    cluster_probes,
    cloud_pages,
    tool_runs,
)
