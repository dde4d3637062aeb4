"""Jobs that maintain and analyze the processed page table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, regexp_extract

from webcorpus.functions.times import midnight, week_of
from webcorpus.operators import changes, fetches, merge, profile, zorder
from webcorpus.operators.frames import union_by_name
from webcorpus.sources.outputs import Outputs
from webcorpus.sources.page_store import CLUSTER_COLUMNS, TILE, PageStore
from webcorpus.sources.scratch import materialize
from webcorpus.sources.tables import read_table, get_table_size_bytes
from webcorpus.sources.versioned import Batch

TRAINING_CUTOFF = date(2025, 3, 28)
SECOND_BATCH_DATE = date(2025, 3, 28)


def open_page_store(
    spark: SparkSession, data_dir: str, outputs: Outputs, version: int | None = None
) -> PageStore:
    """Open the `pages` table in the output directory, using `stored_pages` as its initial contents."""
    return PageStore(
        spark,
        outputs.path("pages"),
        read_table(spark, data_dir, "stored_pages"),
        version=version,
    )


def html_chars() -> Column:
    """Return the HTML length in characters, which reports include instead of the full HTML."""
    return length("html").alias("html_chars")


def _build_batch(results: DataFrame, label: str = "delivery") -> Batch:
    """Build a batch ID from a content fingerprint, so that only an identical set of fetches is skipped as a replay."""
    return Batch(f"{label} of {results.agg(merge.batch_fingerprint()).first()[0]}", 0)


def merge_results(
    results: DataFrame,
    store: PageStore,
    outputs: Outputs,
    batch: Batch | None = None,
    recluster: bool = False,
) -> DataFrame:
    """Merge results into the store, write `unusable_fetches` and `merge_counts`, and return the merged pages."""
    with outputs.publishing(unusable_fetches=fetches.unusable_fetches(results)):
        batch = batch or _build_batch(results)
        store.merge(results, batch, recluster)
    merged = store.read_merged(batch)
    outputs.publish("merge_counts", merged.groupBy("op").agg(count("*").alias("pages")))
    return merged


def crawl_results_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    optimize: bool = False,
) -> DataFrame:
    """Upsert crawl results into the page table, which holds the latest version of each URL.

    For each URL key, the latest fetch with status 200 and a valid URL replaces the stored page unless that is newer.
    Returns one row per page with its `op`: insert, update, unchanged or keep. Writes a new version of `pages`,
    Z-ordered by domain and time, plus `unusable_fetches` and `merge_counts`. Set `optimize` to recluster all pages.
    Idempotent: a rerun on the same fetches creates no new version and reports the result of the original merge.
    """
    outputs = Outputs(spark, output)
    results = read_table(spark, data_dir, "page_fetches")
    merged = merge_results(
        results, open_page_store(spark, data_dir, outputs), outputs, recluster=optimize
    )
    return merged.select(
        "url_key", "op", "fetch_id", "domain", "hidden", "fetched_at", html_chars()
    )


def optimised_page_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split_date: date = SECOND_BATCH_DATE,
) -> DataFrame:
    """Upsert results in two batches, each publishing a page table clustered for file skipping by domain or time.

    The first batch holds fetches before `split_date`. Returns one row per `table_version` (1 or 2) and page, with its
    file number. Writes `unusable_fetches` and a new version of `pages` for each batch not yet applied.
    """
    outputs = Outputs(spark, output)
    results = read_table(spark, data_dir, "page_fetches")
    store = open_page_store(spark, data_dir, outputs)
    in_first_batch = col("fetched_at") < midnight(split_date)
    versions = []
    with outputs.publishing(unusable_fetches=fetches.unusable_fetches(results)):
        for batch_number, batch_df in enumerate(
            [results.filter(in_first_batch), results.filter(~in_first_batch)], 1
        ):
            batch = _build_batch(batch_df, f"delivery {batch_number}")
            store.merge(batch_df, batch)
            versions.append(
                store.table.as_after(batch)
                .read()
                .withColumn("table_version", lit(batch_number))
            )
    columns = ["table_version", "url_key", "fetch_id", "domain", "fetched_at"]
    return union_by_name(*versions).select(
        *columns, html_chars(), col(TILE).alias("file_no")
    )


def upsert_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows by merge outcome, as a dry run or for row count reconciliation.

    Returns a single row of counts that sum to the number of input rows. Nothing is written.
    """
    pages = merge.with_merge_metadata(read_table(spark, data_dir, "stored_pages"))
    return merge.compute_merge_statistics(
        pages, read_table(spark, data_dir, "page_fetches")
    )


def incremental_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a backlog of results into `pages` as one version per week, rewriting only tiles with replaced pages.

    Each weekly batch is identified by a fingerprint of its fetches, so reruns skip only batches already applied.
    Returns one row per page, with the number of weeks in which it changed and the most recent of those weeks.
    """
    store = open_page_store(spark, data_dir, Outputs(spark, output))
    results = read_table(spark, data_dir, "page_fetches")
    week = week_of("fetched_at")
    agg_exprs = merge.batch_fingerprint(), F.min("fetch_id"), F.max("fetch_id")
    for week_start, fingerprint, min_id, max_id in sorted(
        fetches.filter_usable_fetches(results).groupBy(week).agg(*agg_exprs).collect()
    ):
        # The ID range predicate is pushed down to the Parquet reader, which skips most row groups from other weeks.
        in_week = col("fetch_id").between(min_id, max_id) & (week == week_start)
        store.merge(results.filter(in_week), Batch(f"week of {fingerprint}", 0))
    return store.read().select(
        "url_key",
        "fetch_id",
        "fetched_at",
        html_chars(),
        "changes",
        week_of("changed_at").alias("last_changed_week"),
    )


def page_store_zorder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """Rewrite the stored pages in Z-order so that queries filtering by domain or time can skip most files.

    Returns one row per page with its file number. Writes `zordered_pages` as `num_files` files; the default is
    estimated from a target file size of 256 MB.
    """
    num_files = num_files or zorder.estimate_file_count(
        get_table_size_bytes(spark, data_dir, "stored_pages")
    )
    clustered = zorder.cluster_by_zorder(
        read_table(spark, data_dir, "stored_pages"),
        CLUSTER_COLUMNS,
        "url_key",
        num_files,
    )
    published = Outputs(spark, output).publish("zordered_pages", clustered)
    file_no = regexp_extract("_metadata.file_name", r"\Apart-([0-9]+)", 1).cast("int")
    return published.select("url_key", "domain", "fetched_at", file_no.alias("file_no"))


def content_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's content change rate between consecutive page versions, to guide recrawl frequency.

    Returns one row per host with a revisited page, with revisit and change counts and the mean days between visits.
    """
    pages = read_table(spark, data_dir, "stored_pages")
    return changes.compute_change_rates(
        pages, read_table(spark, data_dir, "page_fetches")
    )


def url_change_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict which stored pages will have changed by their next visit, to prioritize recrawling.

    Trains on revisits before `cutoff`. Returns one row per held-out revisit with the predicted `score` and the actual
    `changed` label. Writes `change_model`, `held_out_scores` and `model_quality`.
    """
    outputs = Outputs(spark, output)
    pages = read_table(spark, data_dir, "stored_pages")
    results = read_table(spark, data_dir, "page_fetches")
    examples = materialize(changes.build_change_examples(pages, results))
    in_training = col("visited_at") < midnight(cutoff)
    model = outputs.publish(
        "change_model", changes.train_change_model(examples.filter(in_training), cutoff)
    )
    held_out = changes.score_pages(examples.filter(~in_training), model, cutoff).select(
        "url_key", "changed", "score"
    )
    scores = outputs.publish("held_out_scores", held_out)
    outputs.publish("model_quality", profile.area_under_roc(scores, "changed", "score"))
    return scores
