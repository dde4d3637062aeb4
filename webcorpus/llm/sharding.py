"""Shard assignment with a consistent hashing lookup table (Maglev hashing; Eisenbud et al., 2016).

Each shard ranks the slots of a prime-sized table by a permutation derived from its name. Shards claim their preferred
free slot in round-robin order, so slot counts differ by at most one and few slots are reassigned when a shard is added
or removed. A document's key is hashed to a slot. Assignment takes one broadcast join and no shuffle.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from webcorpus.llm.frames import unique_column_name

# The table is built on the driver and broadcast. Its size depends on the number of shards, not of documents.
MAX_SLOTS = 2_000_003


@dataclass(frozen=True)
class ShardTable:
    """Shard names and a prime slot count. Keep the slot count fixed over time, at about 100 times the shard count."""

    shards: Sequence[str]
    slots: int = 65_537

    def __post_init__(self):
        if not self.shards or len(set(self.shards)) < len(self.shards):
            raise ValueError("name at least one shard, and none twice")
        if not max(2, len(self.shards)) <= self.slots <= MAX_SLOTS:
            raise ValueError(
                f"the table needs a slot for each shard, and at most {MAX_SLOTS}"
            )
        if any(
            self.slots % divisor == 0 for divisor in range(2, isqrt(self.slots) + 1)
        ):
            raise ValueError(
                f"{self.slots} is not prime, so a shard's preferences would not reach every slot"
            )

    @classmethod
    def numbered(cls, num_shards: int, slots: int = 65_537) -> "ShardTable":
        """Create a table with shards named `shard-00000`, `shard-00001`, ..."""
        return cls([f"shard-{i:05d}" for i in range(num_shards)], slots)

    def owners(self) -> list[str]:
        """Return the shard assigned to each slot. The result does not depend on the order of `shards`."""
        slot_to_shard = [None] * self.slots
        round_robin = cycle(
            [(shard, self._preferences(shard)) for shard in sorted(self.shards)]
        )
        for shard, preferences in islice(round_robin, self.slots):
            slot_to_shard[
                next(slot for slot in preferences if slot_to_shard[slot] is None)
            ] = shard
        return slot_to_shard

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame of `slot` and `shard`."""
        shard_to_id = {shard: str(i) for i, shard in enumerate(self.shards)}
        shard_ids = split(
            lit(",".join(shard_to_id[shard] for shard in self.owners())), ","
        ).cast("array<int>")
        slots_df = spark.range(1, numPartitions=1).select(
            posexplode(shard_ids).alias("slot", "number")
        )
        return slots_df.select(
            col("slot").cast("bigint"),
            lit(list(self.shards))[col("number")].alias("shard"),
        )

    def _preferences(self, shard: str) -> Iterator[int]:
        digest = hashlib.sha256(shard.encode()).digest()
        offset = int.from_bytes(digest[:8]) % self.slots
        skip = int.from_bytes(digest[8:16]) % (self.slots - 1) + 1
        return ((offset + rank * skip) % self.slots for rank in range(self.slots))


def with_shards(
    docs: DataFrame,
    table: ShardTable,
    key: str = "doc_id",
    output_column: str = "shard",
) -> DataFrame:
    """Add each row's shard as `output_column`, replacing any existing column of that name.

    Only the key is hashed, as a string, so its type, source skew and text content do not affect the assignment.
    Duplicate rows are preserved and share a shard, as do all rows with a null key.
    """
    slot_column = unique_column_name(docs, "slot")
    shard_column = unique_column_name(docs, "owner")
    lookup_df = broadcast(table.rows(docs.sparkSession).toDF(slot_column, shard_column))
    assigned_df = docs.join(
        lookup_df,
        pmod(xxhash64(col(key).cast("string")), lit(table.slots)) == col(slot_column),
        "left",
    )
    return assigned_df.drop(slot_column, output_column).withColumnRenamed(
        shard_column, output_column
    )


def find_shard_moves(
    docs: DataFrame, old_table: ShardTable, new_table: ShardTable, key: str = "doc_id"
) -> DataFrame:
    """Return the keys that resharding would move, with their `from_shard` and `to_shard`."""
    assigned_df = with_shards(
        with_shards(docs.select(key), old_table, key, "from_shard"),
        new_table,
        key,
        "to_shard",
    )
    return assigned_df.filter("from_shard != to_shard")


def write_shards(
    docs: DataFrame, table: ShardTable, path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard. Spark splits a large shard across several tasks."""
    with_shards(docs, table, key).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
