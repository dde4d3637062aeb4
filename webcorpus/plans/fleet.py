"""Jobs that analyze stored health probes and cloud resource listings for the crawl clusters."""

from pyspark.sql import DataFrame, SparkSession

from webcorpus.operators import health, inventory, offers
from webcorpus.sources.outputs import Outputs
from webcorpus.sources.tables import read_for_parsing, read_table


def _read_cluster_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "cluster_probes")


def _read_cloud_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "cloud_pages")


def cluster_health_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run health checks on each stored probe to determine whether its cluster was ready to crawl.

    Returns one row per probe. A cluster is `healthy` if it is active, its API responds, a token is available and no
    node group has an issue. Node readiness and core pod status are informational only. Writes `health_records`.
    """
    return Outputs(spark, output).publish(
        "health_records", health.health_records(_read_cluster_probes(spark, data_dir))
    )


def cluster_health_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each probe's health check errors for troubleshooting.

    Returns one row per error message, numbered in check order. A missing or inactive cluster yields a single error.
    """
    return health.get_health_errors(_read_cluster_probes(spark, data_dir))


def fleet_health_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all clusters requested by an execution are healthy before it starts crawling.

    Returns one row per execution with its `unhealthy` workspaces, based on each cluster's latest probe, and an
    `exit_code`: 0 for healthy, 1 for unhealthy, 2 if the request specifies no clusters.
    """
    executions = read_table(spark, data_dir, "crawl_executions")
    return health.check_fleet_health(
        executions, read_table(spark, data_dir, "cluster_probes")
    )


def pod_dump_exit_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract terminated containers from stored pod listings to find exits that the monitor may have missed.

    Returns one row per probe and container, with its pod, node and exit code. Writes `unreadable_listings`.
    """
    probes = _read_cluster_probes(spark, data_dir)
    Outputs(spark, output).publish(
        "unreadable_listings", health.unreadable_listings(probes, "pods")
    )
    return health.extract_container_exits(probes)


def node_dump_taints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tainted nodes from stored node listings to find unnecessarily blocked capacity.

    Returns one row per probe and tainted node. `abuse_seen` is false if the node had no abuse detection by probe time.
    """
    return health.extract_tainted_nodes(
        _read_cluster_probes(spark, data_dir),
        read_table(spark, data_dir, "monitor_events"),
    )


def live_cluster_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List live instances tagged for a cluster, which must be terminated during its teardown.

    Returns one row per listing, instance and cluster, with the relationship: owned, shared or discovery only.
    """
    return inventory.find_live_instances(_read_cloud_pages(spark, data_dir))


def orphan_network_interfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each execution's detached network interfaces, which block deletion of its network.

    Returns one row per execution and interface, with its cleanup tag keys and the time it was last listed.
    """
    return inventory.find_orphaned_interfaces(
        _read_cloud_pages(spark, data_dir),
        read_table(spark, data_dir, "crawl_executions"),
    )


def stale_discovery_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List security groups and subnets with a stale discovery tag from a previous network.

    The autoscaler discovers resources by this tag, so a stale one launches nodes in the wrong network. Returns one
    row per cluster and resource, with the resource's network and the network from the cluster's latest probe.
    """
    return inventory.find_stale_tags(
        _read_cloud_pages(spark, data_dir),
        read_table(spark, data_dir, "cluster_probes"),
    )


def termination_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List instances and network interfaces that remain after cluster teardown and still incur costs.

    Uses only post-teardown listings and the latest record for each resource. Writes `leftovers`, `orphan_counts` and
    `unreadable_pages`. Does not terminate any resources.
    """
    outputs = Outputs(spark, output)
    executions = read_table(spark, data_dir, "crawl_executions")
    checkpoints = read_table(spark, data_dir, "stage_checkpoints")
    pages = inventory.filter_pages_after_teardown(
        _read_cloud_pages(spark, data_dir), checkpoints
    )
    with outputs.publishing(unreadable_pages=inventory.unreadable_pages(pages)):
        leftover_resources = outputs.publish(
            "leftovers", inventory.find_leftover_resources(pages, executions)
        )
    outputs.publish("orphan_counts", inventory.orphan_counts(leftover_resources))
    return leftover_resources


def node_pool_offer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match instance offers to each workspace's node pool requirements. A workspace with no match cannot scale.

    Returns one row per execution, workspace, zone and instance type, with the offer count and lowest price.
    """
    parsed_offers = offers.parse_offers(_read_cloud_pages(spark, data_dir))
    return offers.find_matching_offers(
        parsed_offers, read_table(spark, data_dir, "crawl_executions")
    )


def cheapest_offer_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cheapest eligible instance type for each workspace and zone.

    Returns one row per zone with a priced offer. A low `candidates` count means the zone has few fallback options.
    """
    return offers.get_cheapest_offers(node_pool_offer_match(spark, data_dir))
