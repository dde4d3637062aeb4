"""Match instance offers against node pool requirements."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    explode,
    get,
    inline,
    min_by,
    split,
    struct,
)

from webcorpus.functions.basics import parse_decimal
from webcorpus.functions.jsons import parse_document
from webcorpus.operators.frames import lookup_join
from webcorpus.operators.requests import workspaces

OFFERS_PAGE_SCHEMA = """struct<Offers: array<struct<
    InstanceType: string, Zone: string, CapacityType: string, Category: string, Generation: string,
    Architecture: string, Os: string, Price: string>>>"""


@dataclass(frozen=True)
class Requirement:
    """A predicate on one offer attribute: list membership (`In`) or integer greater-than (`Gt`)."""

    attribute: str
    operator: str
    values: Sequence[str]

    def is_met(self) -> Column:
        """Return whether an offer meets the requirement. A null attribute never matches."""
        value = col(self.attribute)
        if self.operator == "In":
            return value.isin(list(self.values))
        if self.operator == "Gt":
            return value.rlike(r"\A[0-9]++\z") & (
                value.try_cast("double") > int(self.values[0])
            )
        raise ValueError(f"unknown operator {self.operator}")


# Requirements shared by all node pools, in addition to the zones and allowlists in an execution's settings.
POOL_REQUIREMENTS = (
    Requirement("CapacityType", "In", ("spot",)),
    Requirement("Category", "In", ("m", "r", "t", "c")),
    Requirement("Generation", "Gt", ("5",)),
    Requirement("Os", "In", ("linux",)),
)


def parse_offers(pages: DataFrame) -> DataFrame:
    """Explode parseable offer pages into one row per offer, with the `execution_id` that listed it."""
    offers = parse_document("body", OFFERS_PAGE_SCHEMA)["Offers"]
    return pages.filter(col("kind") == "offers").select("execution_id", inline(offers))


def find_matching_offers(
    offers: DataFrame,
    executions: DataFrame,
    requirements: Sequence[Requirement] = POOL_REQUIREMENTS,
) -> DataFrame:
    """Return the offer count and lowest price per workspace, zone and instance type allowed by the node pool."""
    for requirement in requirements:
        offers = offers.filter(requirement.is_met())
    candidates = (
        offers.filter(col("InstanceType").isNotNull())
        .withColumnsRenamed({"Zone": "zone", "InstanceType": "instance_type"})
        .groupBy("execution_id", "zone", "instance_type", "Architecture")
        .agg(count("*").alias("offers"), F.min(parse_decimal("Price")).alias("price"))
    )
    zones = workspaces(executions).select(
        "execution_id",
        "workspace",
        "pool",
        explode(array_distinct("cluster.azs")).alias("zone"),
    )

    def is_allowed(allowlist_field: str, value: Column) -> Column:
        allowlist = col("pool")[allowlist_field]
        return allowlist.isNull() | array_contains(allowlist, value)

    family_and_size = split("instance_type", r"\.", 2)
    return (
        lookup_join(candidates, zones, ["execution_id", "zone"], "inner")
        .filter(array_contains("pool.architectures", col("Architecture")))
        .filter(is_allowed("instance-families", family_and_size[0]))
        .filter(is_allowed("instance-sizes", get(family_and_size, 1)))
        .groupBy("execution_id", "workspace", "zone", "instance_type")
        .agg(F.sum("offers").alias("offers"), F.min("price").alias("price"))
    )


def get_cheapest_offers(matches: DataFrame) -> DataFrame:
    """Return the cheapest priced `find_matching_offers` row per workspace and zone, breaking ties by instance type."""
    return (
        matches.filter(col("price").isNotNull())
        .groupBy("execution_id", "workspace", "zone")
        .agg(
            min_by("instance_type", struct("price", "instance_type")).alias(
                "instance_type"
            ),
            F.min("price").alias("price"),
            count("*").alias("candidates"),
        )
    )
