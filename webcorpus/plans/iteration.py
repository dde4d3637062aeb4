"""A single crawl iteration: ingest seed lists, merge raw results into the page table and generate the next seeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit

from webcorpus.functions.urls import DomainPatterns, url_host
from webcorpus.operators.frames import union_by_name
from webcorpus.plans.page_table import merge_results, open_page_store
from webcorpus.plans.seeds import generate_seeds, ingest_seed_lists
from webcorpus.sources.checkpoints import CheckpointLog
from webcorpus.sources.dataset import get_environment_outputs
from webcorpus.sources.outputs import Outputs
from webcorpus.sources.raw_files import read_seed_lines
from webcorpus.sources.tables import read_table
from webcorpus.sources.versioned import Batch

STAGES = ("ingest_seeds", "merge_results", "generate_seeds")


def summarize_hosts(
    seeds: DataFrame, pages: DataFrame, next_seeds: DataFrame
) -> DataFrame:
    """Count input seeds, stored pages and generated seeds per host."""
    op_flags = [(col("op") == op).alias(op) for op in ("insert", "update")]
    flagged_keys = union_by_name(
        seeds.select("url_key", lit(True).alias("seed")),
        pages.select("url_key", lit(True).alias("page"), *op_flags),
        next_seeds.select("url_key", lit(True).alias("next")),
    )
    return (
        flagged_keys.groupBy("url_key")
        .agg(*(bool_or(flag).alias(flag) for flag in flagged_keys.columns[1:]))
        .groupBy(coalesce(url_host("url_key"), lit("")).alias("host"))
        .agg(
            count_if("seed").alias("seeds_in"),
            count_if(col("seed") & col("page")).alias("seeds_stored"),
            count_if("page").alias("pages"),
            count_if("insert").alias("inserted"),
            count_if("update").alias("updated"),
            count_if("next").alias("next_seeds"),
        )
    )


def crawl_iteration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    env: str = "update",
    switches: Mapping[str, bool] | None = None,
    iteration: int = 1,
    patterns: DomainPatterns = DomainPatterns(),
    seed_files: str | None = None,
) -> DataFrame:
    """Run one crawl iteration: ingest the seed lists, merge the results and generate the next seeds.

    `output` is the dataset root, and `env` selects the production (`update`) or `test` environment. Returns one row
    per host with counts of input seeds, stored pages and generated seeds.

    All `STAGES` run unless disabled in `switches`. Rerunning the same `iteration` skips stages that have already
    succeeded; a later iteration continues from the current page table. `seed_files` points to CSV seed lists to use
    instead of `url_lists`, such as `<output>/<env>/seed` from the previous iteration.
    """
    switches = dict.fromkeys(STAGES, True) | dict(switches or {})
    if unknown := set(switches) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown)}; the stages are {', '.join(STAGES)}"
        )
    env_outputs = get_environment_outputs(spark, Outputs(spark, output).folder, env)
    outputs = Outputs(spark, env_outputs.path(f"iterations/{iteration}"))
    log = CheckpointLog(spark, outputs.path("checkpoints"), iteration)

    def read_pages() -> DataFrame:
        merge_checkpoint = log.success("merge_results")
        if merge_checkpoint:
            return open_page_store(
                spark, data_dir, env_outputs, merge_checkpoint["pages_version"]
            ).read_merged()
        return (
            open_page_store(spark, data_dir, env_outputs)
            .read()
            .withColumn("op", lit("keep"))
        )

    def should_run(stage: str) -> bool:
        return switches[stage] and not log.success(stage)

    if should_run("ingest_seeds"):
        with log.stage("ingest_seeds"):
            ingest_seed_lists(
                read_seed_lines(spark, seed_files, iteration, data_dir), outputs
            )
    if should_run("merge_results"):
        with log.stage("merge_results") as checkpoint:
            store = open_page_store(spark, data_dir, env_outputs)
            if store.table.has_applied(Batch("iterations", iteration + 1)):
                raise ValueError(
                    f"an iteration after {iteration} has already been merged"
                )
            merge_results(
                read_table(spark, data_dir, "page_fetches"),
                store,
                outputs,
                Batch("iterations", iteration),
            )
            checkpoint["pages_version"] = store.table.version.number
    if should_run("generate_seeds"):
        with log.stage("generate_seeds"):
            generated_seeds = generate_seeds(
                read_table(spark, data_dir, "site_fetches"),
                read_pages(),
                patterns,
                outputs,
            )
            env_outputs.publish_seed_lists(
                "seed", generated_seeds.withColumnRenamed("url_key", "url")
            )

    pages = read_pages()
    seeds = outputs.read("seeds") if log.success("ingest_seeds") else pages.limit(0)
    next_seeds = (
        outputs.read("next_seeds") if log.success("generate_seeds") else pages.limit(0)
    )
    return summarize_hosts(seeds, pages, next_seeds)
