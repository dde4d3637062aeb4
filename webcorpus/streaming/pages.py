"""Streaming upsert of crawl results into the page table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from webcorpus.functions.times import week_of
from webcorpus.operators.fetches import unusable_fetches
from webcorpus.plans.page_table import html_chars, open_page_store
from webcorpus.session import in_background
from webcorpus.sources.logs import AppendLog
from webcorpus.sources.outputs import Outputs
from webcorpus.sources.tables import stream_table
from webcorpus.sources.versioned import Batch
from webcorpus.streaming.runner import TriggerConfig, for_each_batch


def stream_page_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    rewrite_every: int = 64,
) -> DataFrame:
    """Upsert crawl results into the page table as they arrive, so that pages are available before the crawl ends.

    The final table matches the output of `crawl_results_upsert` regardless of file arrival order. Each batch commits a
    version of `pages` and appends its unusable fetches to `unusable_log`. Stored pages are compacted only every
    `rewrite_every` batches and when the stream ends; between compactions, read the table through `PageStore`.
    """
    outputs = Outputs(spark, output)
    store = open_page_store(spark, data_dir, outputs)
    unusable_log = AppendLog(
        outputs.table("unusable_log"), "fetch_week", week_of("fetched_at"), "fetch_id"
    )

    def process_batch(fetches: DataFrame, batch: Batch) -> None:
        with in_background(
            fetches.sparkSession,
            [partial(unusable_log.append, unusable_fetches(fetches), batch)],
        ):
            store.add(fetches, batch, rewrite_every)

    for_each_batch(
        "pages",
        stream_table(spark, data_dir, "page_fetches", pace.files_per_batch),
        process_batch,
        outputs,
        pace,
    )
    store.merge_waiting()
    from_stream = (~col("imported")).alias("from_stream")
    return store.read().select(
        "url_key", "fetch_id", "fetched_at", html_chars(), from_stream
    )
