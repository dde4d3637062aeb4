"""Detect WordPress sites and parse their REST API responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    posexplode_outer,
    size,
    trim,
    when,
)

from webcorpus.functions.basics import coalesce_false
from webcorpus.functions.jsons import json_integer, json_string, parse_document
from webcorpus.functions.times import parse_iso_time
from webcorpus.operators.fetches import filter_fetched_pages, is_ok, with_url_keys
from webcorpus.operators.frames import get_latest_per_key, with_computed

# Lowercase HTML substrings that indicate WordPress, keyed by signal name.
SIGNALS = {
    "generator": 'name="generator" content="wordpress',
    "wp-content": "/wp-content/",
    "wp-includes": "/wp-includes/",
    "wp-json": "/wp-json",
}
API_ROOT = "/wp-json/wp/v2/"
ENDPOINTS = ("posts", "pages")

POSTS_PAYLOAD_SCHEMA = """array<struct<
    id: variant, link: variant, date_gmt: variant, modified_gmt: variant, status: variant,
    title: struct<rendered: variant>, content: struct<rendered: variant>>>"""
POST_COLUMNS = (
    "domain",
    "post_id",
    "link",
    "post_status",
    "title",
    "content",
    "published_at",
    "modified_at",
    "hidden",
)


def detect_sites(fetches: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Detect WordPress by host and `per` columns, with matched signals and flags for any HTTPS or hidden page."""
    page_signals = array_compact(
        array(
            *(
                when(col("text").contains(marker), name)
                for name, marker in SIGNALS.items()
            )
        )
    )
    host_signals = [
        when(bool_or(array_contains("shown", name)), name) for name in sorted(SIGNALS)
    ]
    wp_pages = count_if(size("shown") > 0)
    return (
        with_url_keys(filter_fetched_pages(fetches))
        .withColumns({"text": lower("html"), "secure": trim("url").ilike("https:%")})
        .select(
            *per, "fetch_id", "host", "hidden", "secure", page_signals.alias("shown")
        )
        .distinct()
        .groupBy(*per, "host")
        .agg(
            count("*").alias("pages"),
            wp_pages.alias("wp_pages"),
            array_compact(array(*host_signals)).alias("signals"),
            (wp_pages > 0).alias("is_wordpress"),
            bool_or("secure").alias("secure"),
            coalesce_false(bool_or("hidden")).alias("hidden"),
        )
    )


def api_targets(
    sites: DataFrame, endpoints: Sequence[str] = ENDPOINTS, per: Sequence[str] = ()
) -> DataFrame:
    """Build the API URL for each endpoint of each WordPress site found by `detect_sites`."""
    scheme = when(col("secure"), "https://").otherwise("http://")
    return (
        sites.filter("is_wordpress")
        .withColumn(
            "endpoint",
            explode(lit(list(dict.fromkeys(endpoints))).cast("array<string>")),
        )
        .withColumn("api_url", concat(scheme, "host", lit(API_ROOT), "endpoint"))
        .select(*per, "host", "endpoint", "api_url", "hidden")
    )


def parse_post_versions(responses: DataFrame) -> DataFrame:
    """Explode API responses into one row per array element or malformed response. Invalid rows have a `reason`."""
    parsed_responses = with_computed(
        responses.filter((col("kind") == "api") & is_ok()),
        posts=parse_document("body", POSTS_PAYLOAD_SCHEMA),
    )
    elements = (
        parsed_responses.filter(col("posts").isNull() | (size("posts") > 0))
        .select("*", posexplode_outer("posts").alias("place", "post"))
        .withColumn("post_id", json_integer(col("post.id")))
    )
    reason = when(col("place").isNull(), "not a JSON array").when(
        col("post_id").isNull(), "no integer id"
    )
    return elements.select(
        "response_id",
        "execution_id",
        "fetched_at",
        (col("place") + 1).alias("element_no"),
        "domain",
        "post_id",
        json_string(col("post.link")).alias("link"),
        json_string(col("post.status")).alias("post_status"),
        json_string(col("post.title.rendered")).alias("title"),
        json_string(col("post.content.rendered")).alias("content"),
        parse_iso_time(json_string(col("post.date_gmt"))).alias("published_at"),
        parse_iso_time(json_string(col("post.modified_gmt"))).alias("modified_at"),
        coalesce_false("hidden").alias("hidden"),
        reason.alias("reason"),
    )


def get_latest_posts(versions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each post's latest version by modification time, breaking ties by fetch time, response ID and position."""
    order_by = ["modified_at", "fetched_at", "response_id", "element_no"]
    posts = versions.filter(col("reason").isNull())
    return get_latest_per_key(posts, [*per, "domain", "post_id"], order_by).select(
        *per, *POST_COLUMNS
    )


def rejected_posts(versions: DataFrame) -> DataFrame:
    """Return malformed responses and elements without an integer ID, deduplicated."""
    rejected = versions.filter(col("reason").isNotNull())
    return rejected.select(
        "response_id", "element_no", "domain", "link", "reason"
    ).distinct()
