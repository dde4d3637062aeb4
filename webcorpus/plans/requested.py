"""Orchestration of the data stages enabled by each execution's request.

All new executions are batched into a single run. Each step processes them together, keyed by `execution_id`. The
resulting page table is the same as if the executions had been merged sequentially in start-time order.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    struct,
    when,
)

from webcorpus.functions.basics import coalesce_false
from webcorpus.functions.times import as_utc_time
from webcorpus.functions.urls import DomainPatterns
from webcorpus.operators import merge, pages, requests, seeds, sitemaps, wordpress
from webcorpus.operators.frames import broadcast_if_small, lookup_join, union_by_name
from webcorpus.plans.page_table import open_page_store
from webcorpus.session import run_concurrently
from webcorpus.sources.dataset import ENVIRONMENTS, get_environment_outputs
from webcorpus.sources.outputs import Outputs, visibility
from webcorpus.sources.page_store import PageStore
from webcorpus.sources.schemas import FAILED, SUCCEEDED
from webcorpus.sources.scratch import materialize
from webcorpus.sources.tables import read_table
from webcorpus.sources.versioned import Batch

# Maps each step's output table to its stages: either a single stage or a (hidden, non-hidden) pair.
STEPS = {
    "posts": ("crawl_hidden_dom2", "crawl_non_hidden_dom2"),
    "api_targets": ("crawl_wordpress_detect",),
    "sitemap_entries": ("crawl_sitemap_hidden", "crawl_sitemap_non_hidden"),
    "page_changes": ("delta_upsert",),
    "next_seeds": ("generate_sitemap_seeds",),
    "page_content": ("crawl_urls_hidden", "crawl_urls_non_hidden"),
}


@dataclass(frozen=True)
class _EnvironmentRun:
    """A run over the latest batch of executions appended to an environment's `planned` table."""

    data_dir: str
    home: Outputs
    patterns: DomainPatterns
    planned: DataFrame
    batch: Batch

    def finish(self) -> None:
        """Run the steps that have not yet succeeded. Each step publishes its rows exactly once, even if interrupted."""
        checkpoints = self.home.table("checkpoints")
        for step in STEPS:
            step_batch = Batch(step, self.batch.number)
            if not checkpoints.has_applied(step_batch):
                try:
                    output_df = getattr(self, step)()
                except Exception as error:
                    checkpoints.append(
                        self._checkpoints(
                            step, FAILED, self.planned.limit(0), str(error)
                        )
                    )
                    raise
                checkpoints.append(
                    self._checkpoints(step, SUCCEEDED, output_df), batch=step_batch
                )

    def posts(self) -> DataFrame:
        versions = wordpress.parse_post_versions(self._input("site_fetches", "posts"))
        return self._publish(
            "posts", wordpress.get_latest_posts(versions, per=["execution_id"])
        )

    def api_targets(self) -> DataFrame:
        sites = wordpress.detect_sites(
            self._input("page_fetches", "api_targets"), per=["execution_id"]
        )
        return self._publish(
            "api_targets", wordpress.api_targets(sites, per=["execution_id"])
        )

    def sitemap_entries(self) -> DataFrame:
        documents = sitemaps.parse_sitemaps(
            self._input("site_fetches", "sitemap_entries")
        )
        return self._publish("sitemap_entries", sitemaps.sitemap_entries(documents))

    def page_changes(self) -> DataFrame:
        results = self._input("page_fetches", "page_changes")
        store = self._page_store()
        changes = self._publish(
            "page_changes", merge.plan_sequential_merges(store.read(), results)
        )
        final_results = results.join(
            broadcast_if_small(changes.filter("is_final").select("fetch_id")),
            "fetch_id",
            "left_semi",
        )
        store.merge(final_results, self.batch, ties_replace=True)
        return changes.filter(col("op").isin(*merge.CHANGING_OPS))

    def next_seeds(self) -> DataFrame:
        """Generate seeds per execution. A stored key is still a seed for executions before the one that inserted it."""
        execution_order = struct("started_at", "execution_id")
        entries = self._last_written("sitemap_entries").join(
            self._executions("next_seeds"), "execution_id"
        )
        sitemap_urls = seeds.get_sitemap_urls(
            entries, per=["execution_id", "started_at"]
        ).filter(self.patterns.admits("domain"))
        inserts = (
            self._last_written("page_changes")
            .filter("op = 'insert'")
            .select("url_key", execution_order.alias("since"))
        )
        stored_keys = (
            self._page_store().read().select("url_key", lit(True).alias("stored"))
        )
        joined = lookup_join(
            sitemap_urls, stored_keys.join(inserts, "url_key", "left"), ["url_key"]
        )
        missing_urls = joined.filter(
            col("stored").isNull() | (col("since") > execution_order)
        )
        columns = ["execution_id", "url_key", "domain", "hidden", "lastmod", "priority"]
        return self._publish("next_seeds", missing_urls.select(*columns))

    def page_content(self) -> DataFrame:
        content = pages.page_content(
            self._input("page_fetches", "page_content"), keep=["execution_id"]
        )
        return self._publish("page_content", content)

    def _page_store(self) -> PageStore:
        return open_page_store(self.home.spark, self.data_dir, self.home)

    def _last_written(self, step: str) -> DataFrame:
        return self.home.table(step).read_last_write()

    def _enabled(self, step: str) -> DataFrame:
        return self.planned.filter(col("stage").isin(*STEPS[step]))

    def _executions(self, step: str) -> DataFrame:
        return broadcast_if_small(
            self._enabled(step).select("execution_id", "started_at").distinct()
        )

    def _input(self, table: str, step: str) -> DataFrame:
        return read_table(self.home.spark, self.data_dir, table).join(
            self._executions(step), "execution_id"
        )

    def _publish(self, step: str, df: DataFrame) -> DataFrame:
        """Append the rows of enabled stages to the step's table, partitioned by visibility, and return them."""
        stage = when(coalesce_false("hidden"), STEPS[step][0]).otherwise(
            STEPS[step][-1]
        )
        labelled = df.withColumns({"stage": stage, "visibility": visibility()})
        if len(STEPS[step]) > 1:
            labelled = labelled.join(
                broadcast_if_small(self._enabled(step)),
                ["execution_id", "stage"],
                "left_semi",
            )
        self.home.table(step).append(labelled, ["visibility"], self.batch)
        return self._last_written(step)

    def _checkpoints(
        self, step: str, status: str, output_df: DataFrame, error: str | None = None
    ) -> DataFrame:
        keys = ["execution_id", "stage"]
        grouped = union_by_name(
            self._enabled(step).select(*keys),
            output_df.select(*keys, lit(1).alias("row")),
        ).groupBy(*keys)
        status_columns = {
            "status": lit(status),
            "error_text": lit(error).cast("string"),
        }
        checkpoints = grouped.agg(count("row").alias("rows_out")).withColumns(
            status_columns
        )
        return checkpoints.withColumn("recorded_at", as_utc_time(current_timestamp()))


def _run_environment(
    data_dir: str, outputs: Outputs, stages: DataFrame, patterns: DomainPatterns
) -> DataFrame:
    """Resume the last run if it was interrupted, process new executions, and return all successful checkpoints."""
    table = outputs.table("planned")

    def finish_last_run() -> None:
        _EnvironmentRun(
            data_dir,
            outputs,
            patterns,
            table.read_last_write(),
            Batch("runs", table.version.number),
        ).finish()

    if table.exists():
        finish_last_run()
        stages = stages.join(table.read(), "execution_id", "left_anti")
    if not table.exists() or not stages.isEmpty():
        table.append(stages)
        finish_last_run()
    return outputs.read("checkpoints").filter(col("status") == SUCCEEDED)


def requested_crawl_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patterns: DomainPatterns = DomainPatterns(),
) -> DataFrame:
    """Run the data stages enabled by each execution's request against that execution's responses.

    Returns one row per execution and enabled data stage with its output row count (inserts plus updates for a merge).
    Writes `refused_requests` with the rejection reason and, per environment, `pages`, `checkpoints` and a table for
    each of the `STEPS`. Reruns skip successful stages and pick up new executions.
    """
    outputs = Outputs(spark, output)
    executions = read_table(spark, data_dir, "crawl_executions")
    rejection_reason = coalesce(
        "problem",
        when(~coalesce_false(col("env").isin(*ENVIRONMENTS)), "unknown_environment"),
    )
    request_checks = requests.validate_requests(
        executions, keep=["started_at", "env", "enabled"]
    )
    validated = materialize(request_checks.withColumn("problem", rejection_reason))
    rejected = validated.filter(col("problem").isNotNull()).select(
        "execution_id", "env", col("problem").alias("reason")
    )
    stages = validated.filter(col("problem").isNull()).withColumn(
        "stage", explode("enabled")
    )

    def run(env: str) -> DataFrame:
        env_stages = stages.filter(col("env") == env).select(
            "execution_id", "started_at", "stage"
        )
        checkpoints = _run_environment(
            data_dir,
            get_environment_outputs(spark, outputs.folder, env),
            env_stages,
            patterns,
        )
        return checkpoints.select(
            "execution_id", "stage", lit(env).alias("env"), "rows_out"
        )

    with outputs.publishing(refused_requests=rejected):
        return union_by_name(
            *run_concurrently(spark, [partial(run, env) for env in ENVIRONMENTS])
        )
