"""Storage layout of a dataset.

<dataset>/<env>/results/         raw crawl results, partitioned by crawl date and domain group
<dataset>/<env>/pages/           the merged page table
<dataset>/<env>/seed/            CSV seed lists for the next crawl
<dataset>/<env>/iterations/<n>/  checkpoints, intermediate tables and rejected rows of one iteration
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lag, lit, pmod, when, xxhash64

from webcorpus.functions.basics import hash_bucket
from webcorpus.functions.times import date_of
from webcorpus.operators.frames import broadcast_if_small
from webcorpus.session import run_concurrently
from webcorpus.sources.outputs import Outputs, collect_partition_values
from webcorpus.sources.scratch import materialize
from webcorpus.sources.versioned import VersionedTable

# Production data lives under `update`.
ENVIRONMENTS = ("update", "test")
UNKNOWN_ENVIRONMENT = "unknown"

MIN_DOMAIN_GROUPS = 2
MAX_DOMAIN_GROUPS = 256
DOMAIN_GROUP_BYTES = 64 << 30
FETCHES_PER_TASK = 50_000


def estimate_domain_group_count(result_bytes: int) -> int:
    """Estimate the number of domain groups from the size of the crawl results."""
    return min(
        max(result_bytes // DOMAIN_GROUP_BYTES, MIN_DOMAIN_GROUPS), MAX_DOMAIN_GROUPS
    )


def get_environment_outputs(spark: SparkSession, dataset: str, env: str) -> Outputs:
    """Return the output catalog for one environment of a dataset."""
    if env not in ENVIRONMENTS:
        raise ValueError(
            f"the environment must be one of {', '.join(ENVIRONMENTS)}, not {env!r}"
        )
    return Outputs(spark, f"{dataset}/{env}")


class ResultStore:
    """Raw crawl results of a dataset, with one table per environment. `domain_groups` is fixed by the first write."""

    def __init__(
        self, spark: SparkSession, dataset: str, domain_groups: int = MIN_DOMAIN_GROUPS
    ):
        envs = (*ENVIRONMENTS, UNKNOWN_ENVIRONMENT)
        self.tables = {
            env: VersionedTable(spark, f"{dataset}/{env}/results") for env in envs
        }
        self.groups = {
            env: table.settle("domain_groups", domain_groups)
            for env, table in self.tables.items()
        }

    def write(self, fetches: DataFrame) -> None:
        """Deduplicate fetches and write them by `env`, overwriting only the crawl dates present in the input.

        Each environment is written in place and committed atomically. Page bodies are shuffled only once: large
        partitions are salted by fetch id, so duplicates land in the same task and are dropped there.
        """
        env = when(col("env").isin(*ENVIRONMENTS), col("env")).otherwise(
            UNKNOWN_ENVIRONMENT
        )
        group = coalesce(
            *(
                when(env == name, hash_bucket("domain", count))
                for name, count in self.groups.items()
            )
        )
        partition_cols = {"crawl_date": date_of("fetched_at"), "domain_group": group}
        keyed_df = fetches.withColumns({"env": env, **partition_cols})
        salt_counts = materialize(
            keyed_df.groupBy("env", *partition_cols).agg(
                ceil(F.count("*") / FETCHES_PER_TASK).alias("salt")
            )
        )
        salted_df = keyed_df.join(
            broadcast_if_small(salt_counts), ["env", *partition_cols], "left"
        )
        input_envs = collect_partition_values(salt_counts, "env")
        dedup_window = Window.partitionBy(*partition_cols, "salt").orderBy(
            "domain", "fetched_at", "fetch_id"
        )

        def write_environment(env_name: str) -> None:
            deduped_df = (
                salted_df.filter((col("env") == env_name) & (env_name in input_envs))
                .withColumn("salt", pmod(xxhash64("fetch_id"), col("salt")))
                .withColumn(
                    "is_copy",
                    lag("fetch_id").over(dedup_window).eqNullSafe(col("fetch_id")),
                )
                .filter(~col("is_copy"))
            )
            self.tables[env_name].replace_partitions(
                deduped_df.select(*keyed_df.drop("env").columns), [*partition_cols]
            )

        run_concurrently(
            fetches.sparkSession,
            [partial(write_environment, name) for name in self.tables],
        )

    def read(
        self, env: str, crawl_date: date | None = None, domain: str | None = None
    ) -> DataFrame:
        """Read an environment's results. The optional date and domain filters both prune partitions."""
        df = self.tables[env].read(None if crawl_date is None else [crawl_date])
        if domain is None:
            return df
        partition_filter = col("domain_group") == hash_bucket(
            lit(domain), self.groups[env]
        )
        return df.filter(partition_filter & (col("domain") == domain))
