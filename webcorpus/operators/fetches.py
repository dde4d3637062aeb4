"""URL validation, deduplication and statistics for raw crawl results (`page_fetches`).

A fetch may have been written more than once. Rows with the same `fetch_id` are identical, so deduplication runs
after column pruning to avoid shuffling page bodies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
    percentile_approx,
    sha2,
    size,
    split,
    transform,
    when,
)

from webcorpus.functions import urls
from webcorpus.functions.basics import coalesce_false
from webcorpus.functions.times import date_of
from webcorpus.operators.frames import lookup_join

OK = 200
TOO_MANY_REQUESTS = 429
REFUSAL_STATUS_CODES = (403, TOO_MANY_REQUESTS)

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
SKETCH_BITS = 13


def is_ok() -> Column:
    """Match fetches with HTTP status 200."""
    return col("status") == OK


def is_refused() -> Column:
    """Match fetches refused with HTTP status 403 or 429. Never null."""
    return coalesce_false(col("status").isin(*REFUSAL_STATUS_CODES))


def is_non_retryable() -> Column:
    """Match fetches that should not be retried: anything but a timeout, 429 or 5xx response. Never null."""
    return coalesce_false(
        (col("status") != TOO_MANY_REQUESTS) & ~col("status").between(500, 599)
    )


def with_url_keys(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Filter to rows with a valid URL and add `host` and `url_key`."""
    key_cols = {
        "host": urls.valid_url_host(url_col),
        "url_key": urls.valid_url_key(url_col),
    }
    return df.filter(urls.is_valid_url(url_col)).withColumns(key_cols)


def filter_usable_fetches(fetches: DataFrame) -> DataFrame:
    """Return fetches eligible for the page table (status 200 and a valid URL), adding `host` and `url_key`."""
    return with_url_keys(fetches.filter(is_ok()))


def unusable_fetches(fetches: DataFrame) -> DataFrame:
    """Return deduplicated fetches ineligible for the page table, with a `reason`. Page bodies are not read."""
    reason = (
        when(is_ok(), urls.url_validation_error("url"))
        .when(col("status").isNull(), "timeout")
        .otherwise(format_string("status %d", "status"))
    )
    classified = fetches.select(
        "fetch_id",
        "execution_id",
        "url",
        "fetched_at",
        "status",
        reason.alias("reason"),
    )
    return classified.filter(col("reason").isNotNull()).distinct()


def filter_fetched_pages(fetches: DataFrame) -> DataFrame:
    """Return fetches with status 200 and a non-null body."""
    return fetches.filter(is_ok() & col("html").isNotNull())


def validate_urls(fetches: DataFrame) -> DataFrame:
    """Validate each fetch's URL, returning its host if valid and the failure reason otherwise."""
    return (
        fetches.select(
            "fetch_id",
            urls.url_host("url").alias("host"),
            urls.url_validation_error("url").alias("reason"),
        )
        .distinct()
        .select("fetch_id", col("reason").isNull().alias("url_ok"), "host", "reason")
    )


def count_url_variants(fetches: DataFrame) -> DataFrame:
    """Return each valid raw URL with its URL key and fetch count."""
    variant_counts = fetches.groupBy("url").agg(
        count_distinct("fetch_id").alias("fetches")
    )
    return with_url_keys(variant_counts).select("url", "url_key", "fetches")


def classify_hosts(fetches: DataFrame, patterns: urls.DomainPatterns) -> DataFrame:
    """Classify each crawled host against the domain patterns and count its URL keys and fetches."""
    return (
        with_url_keys(fetches)
        .groupBy("host", "url_key")
        .agg(count_distinct("fetch_id").alias("fetches"))
        .groupBy("host")
        .agg(count("*").alias("urls"), F.sum("fetches").alias("fetches"))
        .select("host", patterns.verdict("host").alias("verdict"), "urls", "fetches")
    )


def exclude_listed_domains(
    df: DataFrame, blocklist: DataFrame, host_col: str = "domain"
) -> DataFrame:
    """Drop rows whose host is a blocklisted `domain` or its subdomain. Use for lists too large for pattern matching.

    Each distinct host is expanded to its parent domains, which turns the suffix match into an equi-join.
    """
    labels = split(host_col, r"\.")
    parent_domains = transform(
        labels, lambda _, i: array_join(F.slice(labels, i + 1, size(labels)), ".")
    )
    candidates = (
        df.select(host_col).distinct().withColumn("_parent", explode(parent_domains))
    )
    blocked = lookup_join(
        candidates,
        blocklist.select(lower("domain").alias("_parent")),
        ["_parent"],
        "left_semi",
    )
    return lookup_join(df, blocked.select(host_col), [host_col], "left_anti").select(
        *df.columns
    )


def content_groups(fetches: DataFrame) -> DataFrame:
    """Group non-empty pages by content hash, returning the lowest fetch ID and the fetch, URL and domain counts."""
    return (
        filter_fetched_pages(fetches)
        .filter(col("html") != "")
        .withColumn("content_sha256", sha2("html", 256))
        .groupBy("content_sha256")
        .agg(
            F.min("fetch_id").alias("kept_fetch_id"),
            count_distinct("fetch_id").alias("copies"),
            count_distinct("url").alias("urls"),
            count_distinct("domain").alias("domains"),
        )
    )


def kept_fetches(fetches: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the canonical fetch for each of the `content_groups`, with all its columns."""
    canonical_ids = groups.select(col("kept_fetch_id").alias("fetch_id"))
    return (
        filter_fetched_pages(fetches)
        .dropDuplicates(["fetch_id"])
        .join(canonical_ids, "fetch_id", "left_semi")
    )


def build_daily_url_sketches(
    fetches: DataFrame, precision: int = SKETCH_BITS
) -> DataFrame:
    """Build one HyperLogLog sketch of URL keys per host and day, with at most 2 ** `precision` registers each."""
    by_host_and_day = with_url_keys(fetches).groupBy(
        "host", date_of("fetched_at").alias("crawl_date")
    )
    return by_host_and_day.agg(hll_sketch_agg("url_key", precision).alias("sketch"))


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge `build_daily_url_sketches` results across runs, per host and day. Overlapping fetches count once."""
    return sketches.groupBy("host", "crawl_date").agg(
        hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_urls(sketches: DataFrame) -> DataFrame:
    """Count days and estimate distinct URL keys per host from any subset of daily sketches."""
    return sketches.groupBy("host").agg(
        count("*").alias("days"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_urls"),
    )


def compute_fetch_latency(fetches: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Count fetches with a duration and compute approximate latency percentiles per domain, using bounded memory."""
    percentiles = percentile_approx(
        "duration_ms", list(LATENCY_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        fetches.select("fetch_id", "domain", "duration_ms")
        .dropna()
        .distinct()
        .groupBy("domain")
        .agg(
            count("*").alias("n"),
            *(percentiles[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES))
        )
    )


def count_fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Count total fetches, successes, refusals, timeouts, invalid URLs and empty pages per execution."""
    outcomes = {
        "ok_fetches": is_ok(),
        "refused": is_refused(),
        "timeouts": col("status").isNull(),
        "invalid_urls": ~urls.is_valid_url("url"),
        "empty_pages": is_ok() & (col("html").isNull() | (col("html") == "")),
    }
    return (
        fetches.withColumns(outcomes)
        .select("execution_id", "fetch_id", *outcomes)
        .distinct()
        .groupBy("execution_id")
        .agg(
            count("*").alias("fetches"),
            *(count_if(name).alias(name) for name in outcomes)
        )
    )
