"""Predicates on cloud resource tags, given as `array<struct<Key, Value>>`. All matching is case-sensitive."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    exists,
    lit,
    struct,
    substr,
    transform,
    when,
)

from webcorpus.functions.basics import (
    ColumnOrName,
    as_column,
    coalesce_empty_array,
    coalesce_false,
)

# Tags that associate a resource with a cluster: <prefix><cluster> = owned | shared, and <discovery tag> = <cluster>.
CLUSTER_TAG_PREFIX = "kubernetes.io/cluster/"
CLUSTER_TAG_VALUES = ("owned", "shared")
DISCOVERY_TAG = "karpenter.sh/discovery"


def matching_tag_keys(tags: ColumnOrName, keys: ColumnOrName) -> Column:
    """Return the `keys` present in the resource's tags, regardless of value."""
    return coalesce_empty_array(array_intersect(keys, as_column(tags)["Key"]))


def tag_values(tags: ColumnOrName, key: str) -> Column:
    """Return the non-null values for a tag key."""
    return coalesce_empty_array(
        array_compact(F.filter(tags, lambda tag: tag["Key"] == key)["Value"])
    )


def has_tag(tags: ColumnOrName, key: str, values: Sequence[str]) -> Column:
    """Return whether the resource has the tag with one of the given values."""
    return coalesce_false(
        exists(tags, lambda tag: (tag["Key"] == key) & tag["Value"].isin(list(values)))
    )


def cluster_associations(tags: ColumnOrName) -> Column:
    """Extract cluster associations as `struct<cluster_name, tie>`, where `tie` is `owned`, `shared` or `discovered`."""

    def make_association(cluster_name: Column, association_type: Column) -> Column:
        return struct(cluster_name.alias("cluster_name"), association_type.alias("tie"))

    def parse_association(tag: Column) -> Column:
        key, value = tag["Key"], tag["Value"]
        return when(
            key.startswith(CLUSTER_TAG_PREFIX) & value.isin(*CLUSTER_TAG_VALUES),
            make_association(substr(key, lit(len(CLUSTER_TAG_PREFIX) + 1)), value),
        ).when(
            (key == DISCOVERY_TAG) & value.isNotNull(),
            make_association(value, lit("discovered")),
        )

    return coalesce_empty_array(array_compact(transform(tags, parse_association)))
