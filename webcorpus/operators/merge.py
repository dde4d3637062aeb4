"""Upsert crawl results into the page table by URL key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
    sum_distinct,
    when,
    xxhash64,
)

from webcorpus.functions import urls
from webcorpus.functions.basics import content_digest, coalesce_zero
from webcorpus.functions.times import date_of, week_of
from webcorpus.operators.fetches import is_ok, filter_usable_fetches
from webcorpus.operators.frames import get_latest_per_key, union_by_name

PAGE_COLUMNS = ("fetch_id", "domain", "hidden", "fetched_at", "html")
CHANGING_OPS = ("insert", "update")


def with_merge_metadata(stored_pages: DataFrame) -> DataFrame:
    """Add the metadata columns that merges use to track page history.

    `host` and `fetched_on` enable row group skipping, which Spark does not support for `timestamp_ntz` filters. Merges
    compare `digest` instead of the page body. `op` is the merge operation that wrote the row, and `imported` is true
    until a fetch replaces it. `changes` counts the weeks with an insert or update, and `changed_at` is the time of
    the latest change.
    """
    return stored_pages.select(
        "url_key",
        urls.valid_url_host("url_key").alias("host"),
        date_of("fetched_at").alias("fetched_on"),
        *PAGE_COLUMNS,
        content_digest("html").alias("digest"),
        lit("keep").alias("op"),
        lit(True).alias("imported"),
        lit(0).alias("changes"),
        lit(None).cast("timestamp_ntz").alias("changed_at"),
    )


def get_latest_pages(versions: DataFrame) -> DataFrame:
    """Return the latest version for each URL key, breaking ties by the highest fetch ID."""
    return get_latest_per_key(
        versions.select("url_key", *PAGE_COLUMNS),
        ["url_key"],
        ["fetched_at", "fetch_id"],
    )


def get_incoming_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest usable fetch for each URL key."""
    return get_latest_pages(filter_usable_fetches(fetches))


def get_latest_visits(stored_pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the `hidden` and `fetched_at` values each page would have after a merge, without reading page bodies."""
    columns = ["url_key", "hidden", "fetched_at"]
    # Stored rows have a null fetch ID here, so fetches take precedence when timestamps tie.
    visits = union_by_name(
        stored_pages.select(*columns),
        filter_usable_fetches(fetches).select(*columns, "fetch_id"),
    )
    return get_latest_per_key(visits, ["url_key"], ["fetched_at", "fetch_id"]).select(
        *columns
    )


def batch_fingerprint() -> Column:
    """Return an aggregate expression that fingerprints a set of fetches, ignoring row order and duplicates."""
    row_hash = xxhash64("fetch_id", "fetched_at", "url").cast("decimal(20)")
    return concat_ws(
        " fetches summing to ",
        count_distinct(row_hash),
        coalesce_zero(sum_distinct(row_hash)),
    )


def _merge_op(replace_on_tie: bool = False) -> Column:
    """Determine the merge operation for a joined pair of `old` and `new` rows."""
    old_time = col("old.fetched_at")
    new_time = col("new.fetched_at")
    keep_old_on_tie = (
        ~col("old.imported")
        & (col("new.fetch_id") < col("old.fetch_id"))
        & (not replace_on_tie)
    )
    return (
        when(old_time.isNull(), "insert")
        .when(
            new_time.isNull()
            | (new_time < old_time)
            | ((new_time == old_time) & keep_old_on_tie),
            "keep",
        )
        .when(col("old.digest").eqNullSafe(col("new.digest")), "unchanged")
        .otherwise("update")
    )


def get_page_upserts(
    pages: DataFrame,
    incoming_pages: DataFrame,
    replace_on_tie: bool = False,
    of_replaced: Sequence[str] = (),
) -> DataFrame:
    """Return the `get_incoming_pages` rows to upsert, in the page table's schema, plus the `of_replaced` columns of
    the rows they replace. Stored bodies are not read, and both sides have one row per key, so the join has no skew.

    When timestamps tie, a fetch always replaces an imported row, but replaces a previously merged row only if its
    fetch ID is greater or equal. This makes the table independent of batch boundaries and arrival order. With
    `replace_on_tie`, ties always go to the later merge instead.
    """
    incoming_with_digest = incoming_pages.withColumn("digest", content_digest("html"))
    joined = incoming_with_digest.alias("new").join(
        pages.drop("op", "html").alias("old"), "url_key", "left"
    )
    is_changed = col("op").isin(*CHANGING_OPS)
    is_new_week = ~week_of("new.fetched_at").eqNullSafe(week_of("old.changed_at"))
    return (
        joined.withColumn("op", _merge_op(replace_on_tie))
        .filter(col("op") != "keep")
        .select(
            "url_key",
            urls.valid_url_host("url_key").alias("host"),
            date_of("new.fetched_at").alias("fetched_on"),
            *(f"new.{name}" for name in (*PAGE_COLUMNS, "digest")),
            "op",
            lit(False).alias("imported"),
            (
                coalesce_zero("old.changes") + (is_changed & is_new_week).cast("int")
            ).alias("changes"),
            when(is_changed, col("new.fetched_at"))
            .otherwise(col("old.changed_at"))
            .alias("changed_at"),
            *(f"old.{name}" for name in of_replaced),
        )
    )


def plan_sequential_merges(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Simulate merging each execution's fetches in `started_at` order, without running a merge per execution.

    Returns one row per execution and upserted page, with its `fetch_id` and `op`. `is_final` marks the last upsert
    for a key. Fetches are deduplicated to at most one narrow row per key and execution.
    """
    execution_order_cols = ["started_at", "execution_id"]
    fetch_order_cols = ["fetched_at", "fetch_id"]
    fetches_with_digest = filter_usable_fetches(fetches).withColumn(
        "digest", content_digest("html")
    )
    fetch_metadata = fetches_with_digest.select(
        "url_key", *execution_order_cols, *fetch_order_cols, "hidden", "digest"
    )
    latest_fetches = get_latest_per_key(
        fetch_metadata, ["url_key", *execution_order_cols], fetch_order_cols
    )
    # The stored row has null execution columns, so it sorts first.
    history_window = Window.partitionBy("url_key").orderBy(*execution_order_cols)
    op = (
        when(row_number().over(history_window) == 1, "insert")
        .when(lag("digest").over(history_window).eqNullSafe(col("digest")), "unchanged")
        .otherwise("update")
    )
    return (
        union_by_name(latest_fetches, pages.select("url_key", "fetched_at", "digest"))
        .withColumn("newest", F.max("fetched_at").over(history_window))
        .filter(col("fetched_at") == col("newest"))
        .withColumns(
            {"op": op, "is_final": lead("fetched_at").over(history_window).isNull()}
        )
        .filter(col("execution_id").isNotNull())
        .select(
            *execution_order_cols, "url_key", "fetch_id", "hidden", "op", "is_final"
        )
    )


def compute_merge_statistics(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Dry-run a merge and return one row counting all input rows by outcome. Digests are shuffled instead of bodies."""
    digest = content_digest("html").alias("digest")
    # Unusable fetches are grouped under a null join key, which matches no stored page.
    fetch_stats = (
        fetches.groupBy(
            when(is_ok(), urls.url_key("url")).alias("url_key"),
            "fetched_at",
            "fetch_id",
            digest,
        )
        .count()
        .groupBy("url_key")
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("fetches"),
            F.max(struct("fetched_at", "fetch_id", "digest")).alias("latest"),
        )
        .select("url_key", "rows", "fetches", "latest.*")
    )
    stored_pages = pages.select(
        "url_key", "fetched_at", "fetch_id", "imported", "digest"
    )
    has_key = col("url_key").isNotNull()
    has_fetches = col("fetches").isNotNull()
    op = col("op")
    return (
        stored_pages.alias("old")
        .join(fetch_stats.alias("new"), "url_key", "full")
        .withColumn("op", when(has_key, _merge_op()))
        .agg(
            coalesce_zero(F.sum("rows")).alias("rows_read"),
            coalesce_zero(F.sum(col("rows") - col("fetches"))).alias("repeated"),
            coalesce_zero(F.sum(when(~has_key, col("fetches")))).alias("unusable"),
            coalesce_zero(F.sum(when(has_key, col("fetches") - 1))).alias("superseded"),
            count_if(op == "insert").alias("inserted"),
            count_if(op == "update").alias("updated"),
            count_if(op == "unchanged").alias("unchanged"),
            count_if((op == "keep") & has_fetches).alias("stale"),
            count_if((op == "keep") & ~has_fetches).alias("untouched"),
            count_if(has_key).alias("rows_after"),
        )
    )
