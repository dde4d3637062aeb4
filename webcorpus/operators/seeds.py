"""Parse the seed URL lists that start a crawl, and generate the next crawl's seeds from sitemaps and links."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc_nulls_last,
    from_csv,
    greatest,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from webcorpus.functions import urls
from webcorpus.functions.basics import coalesce_false
from webcorpus.functions.times import date_of
from webcorpus.operators.fetches import is_non_retryable, with_url_keys
from webcorpus.operators.frames import lookup_join, union_by_name, with_computed
from webcorpus.operators.ordered import get_top_n_per_group
from webcorpus.operators.robots import apply_policies
from webcorpus.sources.schemas import CSV_DIALECT, SEED_LIST_SCHEMA

DEFAULT_PRIORITY = 0.5
# Seed sources, from most to least trusted.
ORIGINS = ("list", "sitemap", "link")

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = (
    rf"\A{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}\z"
)


def parse_seed_lines(url_lists: DataFrame) -> DataFrame:
    """Parse the data lines of seed lists into `url`, `hidden` and a rejection `reason` (null for valid lines).

    Spark's CSV parser silently repairs stray quotes, so the line format is validated separately.
    """
    line = col("line")
    hidden_flag = lower(trim("fields.hidden"))
    lines = url_lists.withColumn(
        "line", regexp_replace("csv_line", r"\r\z", "")
    ).filter((col("line_no") != 1) & (trim(line) != ""))
    reason = coalesce(
        when(~line.rlike(_CSV_LINE_PATTERN), "not three well-formed CSV fields"),
        urls.url_validation_error("fields.url"),
        when(
            ~hidden_flag.isin("true", "false", ""), "hidden is not true, false or empty"
        ),
    )
    parsed = with_computed(lines, fields=from_csv(line, SEED_LIST_SCHEMA, CSV_DIALECT))
    return with_computed(parsed, reason=reason).select(
        *url_lists.columns,
        "fields.url",
        coalesce_false(hidden_flag == "true").alias("hidden"),
        "reason",
    )


def get_accepted_seeds(lines: DataFrame) -> DataFrame:
    """Deduplicate valid `parse_seed_lines` rows by execution and URL key. A seed is hidden if any of its rows is."""
    url_key = urls.valid_url_key("url").alias("url_key")
    domain = urls.valid_url_host("url").alias("domain")
    return (
        lines.filter(col("reason").isNull())
        .groupBy("execution_id", url_key, domain)
        .agg(bool_or("hidden").alias("hidden"), count("*").alias("lines"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected `parse_seed_lines` rows, with their source list, line number and reason."""
    return lines.filter(col("reason").isNotNull()).drop("url", "hidden")


def find_invalid_sitemap_urls(entries: DataFrame) -> DataFrame:
    """Return the sitemap page entries that fail URL validation, with the reason."""
    invalid = entries.filter((col("entry_kind") == "url") & ~urls.is_valid_url("loc"))
    return invalid.select(
        "response_id",
        "entry_no",
        "loc",
        urls.url_validation_error("loc").alias("reason"),
    )


def get_sitemap_urls(entries: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate sitemap page entries by URL key and any additional grouping columns in `per`."""
    return (
        with_url_keys(entries.filter(col("entry_kind") == "url"), "loc")
        .groupBy(*per, "url_key", col("host").alias("domain"))
        .agg(
            bool_or("hidden").alias("hidden"),
            F.max("lastmod").alias("lastmod"),
            F.max("priority").alias("priority"),
            F.min("lastmod").alias("oldest_lastmod"),
            count("*").alias("entries"),
        )
    )


def _with_stored_flag(urls_df: DataFrame, pages: DataFrame) -> DataFrame:
    """Add `stored` to rows with distinct URL keys: true if the key is in `pages`, otherwise null."""
    return urls_df.join(
        pages.select("url_key", lit(True).alias("stored")), "url_key", "left"
    )


def _exclude_stored(urls_df: DataFrame, pages: DataFrame) -> DataFrame:
    """Drop rows whose URL key is already in `pages`.

    Avoids an anti join, which Spark would push below the step that derives the keys, computing them twice.
    """
    return (
        _with_stored_flag(urls_df, pages).filter(col("stored").isNull()).drop("stored")
    )


def next_seeds(
    entries: DataFrame, pages: DataFrame, patterns: urls.DomainPatterns
) -> DataFrame:
    """Return sitemap URLs on allowed domains that are not yet in the page table."""
    in_scope = get_sitemap_urls(entries).filter(patterns.admits("domain"))
    return _exclude_stored(in_scope, pages).select(
        "url_key", "domain", "hidden", "lastmod", "priority"
    )


def build_crawl_history(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each stored or fetched URL key, marked `settled` if it is stored or got a non-retryable response."""
    attempts = with_url_keys(fetches).select(
        "url_key", is_non_retryable().alias("settled")
    )
    seen_urls = union_by_name(
        attempts, pages.select("url_key", lit(True).alias("settled"))
    )
    return seen_urls.groupBy("url_key").agg(bool_or("settled").alias("settled"))


def _filter_crawlable(
    urls_df: DataFrame,
    history: DataFrame,
    policies: DataFrame,
    patterns: urls.DomainPatterns,
) -> DataFrame:
    """Filter distinct URL keys to those that pass the domain patterns and robots policies and are not `settled`.

    `is_retry` marks previously attempted URLs.
    """
    pending = (
        urls_df.filter(patterns.admits("host"))
        .join(history, "url_key", "left")
        .filter(~coalesce_false("settled"))
    )
    seeds = pending.select(
        *urls_df.columns, col("settled").isNotNull().alias("is_retry")
    )
    return (
        apply_policies(seeds, policies)
        .filter("allowed")
        .select(*seeds.columns)
        .withColumnRenamed("host", "domain")
    )


def linked_seeds(
    links: DataFrame,
    history: DataFrame,
    policies: DataFrame,
    patterns: urls.DomainPatterns,
) -> DataFrame:
    """Return link targets that pass the domain `patterns` and robots `policies` and are not `settled` in `history`.

    `history` comes from `build_crawl_history`. A seed is hidden if any hidden page links to it.
    """
    targets = links.groupBy(
        col("target_key").alias("url_key"), col("target_host").alias("host")
    ).agg(
        coalesce_false(bool_or("hidden")).alias("hidden"),
        count_distinct("source_key").alias("linking_pages"),
    )
    return _filter_crawlable(targets, history, policies, patterns)


def get_pending_seeds(
    sources: Sequence[DataFrame],
    history: DataFrame,
    policies: DataFrame,
    patterns: urls.DomainPatterns,
) -> DataFrame:
    """Merge the seed sources and return the URLs that still need to be crawled.

    `sources` holds one DataFrame with `url_key` and `hidden` for each entry of `ORIGINS`, in order. A seed's `origin`
    is the first source that contains it, and it is hidden if any source marks it hidden.
    """
    combined = union_by_name(
        *(
            df.withColumn("origin_no", lit(origin_no))
            for origin_no, df in enumerate(sources)
        )
    )
    candidates = combined.groupBy("url_key").agg(
        coalesce_false(bool_or("hidden")).alias("hidden"),
        F.min("origin_no").alias("origin_no"),
        *(F.max(name).alias(name) for name in ("lastmod", "priority")),
    )
    seeds = _filter_crawlable(
        candidates.withColumn("host", urls.valid_url_host("url_key")),
        history,
        policies,
        patterns,
    )
    return seeds.withColumn("origin", lit(list(ORIGINS))[col("origin_no")])


def _priority_order() -> list[Column]:
    return [
        coalesce("priority", lit(DEFAULT_PRIORITY)).desc(),
        desc_nulls_last("lastmod"),
        asc("url_key"),
    ]


def rank_pending_seeds(seeds: DataFrame) -> DataFrame:
    """Add `seed_rank` to `get_pending_seeds` output, per domain and `hidden`: by origin, then as in `prioritise`."""
    return get_top_n_per_group(
        seeds,
        ["domain", "hidden"],
        ["origin_no", *_priority_order()],
        None,
        "seed_rank",
    )


def prioritise(seeds: DataFrame, budget: int | None) -> DataFrame:
    """Return the top `budget` seeds per domain (all if None), by sitemap priority, then freshness, then URL key."""
    top_seeds = get_top_n_per_group(
        seeds, ["domain"], _priority_order(), budget, "seed_rank"
    )
    totals = seeds.groupBy("domain").agg(count("*").alias("domain_seeds"))
    return lookup_join(top_seeds, totals, ["domain"], "inner").select(
        "url_key",
        "domain",
        "seed_rank",
        "priority",
        "lastmod",
        "domain_seeds",
        "hidden",
    )


def stale_pages(pages: DataFrame, entries: DataFrame, posts: DataFrame) -> DataFrame:
    """Return pages whose sitemap entry or WordPress post has a modification date later than their fetch date."""
    sitemap_dates = entries.filter(col("entry_kind") == "url").selectExpr(
        "loc AS url", "lastmod AS sitemap_date"
    )
    post_dates = posts.select(
        col("link").alias("url"), date_of("modified_at").alias("post_date")
    )
    date_cols = ["sitemap_date", "post_date"]
    updates = with_url_keys(
        union_by_name(sitemap_dates, post_dates).dropna(how="all", subset=date_cols)
    )
    latest_updates = updates.groupBy("url_key").agg(
        *(F.max(name).alias(name) for name in date_cols)
    )
    return (
        pages.join(latest_updates, "url_key")
        .withColumns(
            {
                "domain": urls.valid_url_host("url_key"),
                "hidden": coalesce_false("hidden"),
            }
        )
        .withColumn(
            "days_behind", datediff(greatest(*date_cols), date_of("fetched_at"))
        )
        .filter(col("days_behind") > 0)
        .select("url_key", "domain", "hidden", "fetched_at", *date_cols, "days_behind")
    )


def compute_sitemap_coverage(
    entries: DataFrame, pages: DataFrame, patterns: urls.DomainPatterns
) -> DataFrame:
    """Count each domain's sitemap URLs, how many of them are stored, and how many become seeds."""
    listed_count = count("*")
    stored_count = count("stored")
    return (
        _with_stored_flag(get_sitemap_urls(entries), pages)
        .groupBy("domain")
        .agg(
            F.sum("entries").alias("entries"),
            listed_count.alias("listed"),
            stored_count.alias("stored"),
            when(patterns.admits("domain"), listed_count - stored_count)
            .otherwise(0)
            .alias("seeds"),
            F.min("oldest_lastmod").alias("oldest_lastmod"),
            F.max("lastmod").alias("newest_lastmod"),
        )
    )
