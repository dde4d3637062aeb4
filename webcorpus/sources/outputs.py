"""Job output tables."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from webcorpus.functions.basics import hash_bucket
from webcorpus.functions.urls import key_to_seed_url
from webcorpus.session import in_background
from webcorpus.sources.scratch import create_scratch_dir
from webcorpus.sources.versioned import VersionedTable

SEED_FILE_GROUPS = 8


def visibility() -> Column:
    """Return the partition value for a row's `hidden` flag. Null is treated as visible."""
    return when(col("hidden"), "hidden").otherwise("visible")


def repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort for a partitioned write: small partitions get one file, skewed ones are split across tasks."""
    return df.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *sort_by
    )


def collect_partition_values(df: DataFrame, partition_col: Column | str) -> list:
    """Collect the sorted distinct values of a low-cardinality partition column, such as a date or bucket."""
    return sorted(row[0] for row in df.select(partition_col).distinct().collect())


class Outputs:
    """A directory of versioned tables. Publishing to an existing name atomically overwrites that table."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = str(output_dir) if output_dir else create_scratch_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of a table in this catalog."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> VersionedTable:
        """Open a table at its latest version."""
        return VersionedTable(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame to a table and read it back, so that downstream steps do not recompute it."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def publishing(self, **tables: DataFrame) -> AbstractContextManager:
        """Return a context manager that publishes tables in the background and waits for all of them on exit."""
        return in_background(
            self.spark,
            (partial(self.table(name).replace, df) for name, df in tables.items()),
        )

    def publish_apart(
        self, name: str, df: DataFrame, **partition_cols: Column
    ) -> DataFrame:
        """Like `publish`, but partition the table by low-cardinality columns. Writes in a single pass."""
        table = self.table(name)
        table.replace(df.withColumns(partition_cols), list(partition_cols))
        return table.read().select(*df.columns)

    def publish_seed_lists(
        self,
        name: str,
        seeds: DataFrame,
        order_by: str = "url",
        num_groups: int = SEED_FILE_GROUPS,
    ) -> VersionedTable:
        """Write `url`, `domain` and `hidden` as CSV seed lists for the crawler, partitioned by visibility.

        Partitioning by domain would create millions of directories, so domains are hashed into `num_groups` buckets.
        A domain's rows are contiguous and sorted by `order_by`. A large domain may span several consecutive files.
        """
        partition_cols = {
            "visibility": visibility(),
            "domain_group": hash_bucket("domain", num_groups),
        }
        sort_cols = [*partition_cols, "domain", order_by]
        sorted_seeds = (
            seeds.withColumns(partition_cols)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        table = self.table(name)
        output_cols = [
            key_to_seed_url("url").alias("url"),
            "domain",
            "hidden",
            *partition_cols,
        ]
        table.replace(
            sorted_seeds.select(*output_cols), [*partition_cols], file_format="csv"
        )
        return table
