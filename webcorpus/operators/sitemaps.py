"""Parse XML sitemaps and sitemap indexes from `site_fetches`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count_distinct, lit, when

from webcorpus.functions.basics import coalesce_false, coalesce_zero, parse_decimal
from webcorpus.functions.decoders import decode_sitemaps
from webcorpus.functions.times import parse_leading_date
from webcorpus.operators.fetches import is_ok
from webcorpus.operators.frames import lookup_join, union_by_name
from webcorpus.operators.graph import compute_hop_distances
from webcorpus.sources.scratch import materialize


def parse_sitemaps(responses: DataFrame) -> DataFrame:
    """Deduplicate and parse successful sitemap responses.

    Each response yields a status row, with `problem` set if parsing failed, plus one row per entry.
    """
    sitemaps = responses.filter((col("kind") == "sitemap") & is_ok()).withColumn(
        "hidden", coalesce_false("hidden")
    )
    documents = sitemaps.select(
        "response_id", "execution_id", "url", "hidden", "body", "body_gz"
    )
    return decode_sitemaps(documents.dropDuplicates(["response_id"]))


def unreadable_sitemaps(documents: DataFrame) -> DataFrame:
    """Return the sitemaps that `parse_sitemaps` failed to parse, with the reason."""
    return documents.filter(col("problem").isNotNull()).select(
        "response_id", "url", col("problem").alias("reason")
    )


def sitemap_entries(documents: DataFrame) -> DataFrame:
    """Return the `parse_sitemaps` entries with a non-empty `loc`. Invalid dates and priorities become null."""
    priority = parse_decimal("priority")
    return documents.filter(col("loc") != "").select(
        "response_id",
        "execution_id",
        col("url").alias("sitemap_url"),
        "entry_no",
        "entry_kind",
        "loc",
        parse_leading_date("lastmod").alias("lastmod"),
        when(priority <= 1, priority).alias("priority"),
        "hidden",
    )


def expand_indexes(responses: DataFrame, roots: DataFrame) -> DataFrame:
    """Return every sitemap reachable from a domain's `roots` via nested indexes, with its depth, state and page count.

    `roots` has `domain` and `sitemap_url`. The state is `read`, `failed` (fetched, but never readable) or `missing`.
    """
    documents = materialize(parse_sitemaps(responses))
    entries = sitemap_entries(documents)
    parse_statuses = documents.filter(col("entry_no").isNull())
    edges = entries.filter(col("entry_kind") == "sitemap").select(
        col("sitemap_url").alias("source"), col("loc").alias("target")
    )
    reachable = compute_hop_distances(
        roots.select("domain", col("sitemap_url").alias("node")), edges
    )
    sitemap_records = union_by_name(
        responses.filter(col("kind") == "sitemap").select(col("url").alias("node")),
        parse_statuses.select(
            col("url").alias("node"), col("problem").isNull().alias("readable")
        ),
        entries.filter(col("entry_kind") == "url").select(
            col("sitemap_url").alias("node"), "loc"
        ),
    )
    sitemap_stats = sitemap_records.groupBy("node").agg(
        when(bool_or("readable"), "read").otherwise("failed").alias("state"),
        count_distinct("loc").alias("page_urls"),
    )
    return lookup_join(reachable, sitemap_stats, ["node"]).select(
        "domain",
        col("node").alias("sitemap_url"),
        col("hops").alias("depth"),
        coalesce("state", lit("missing")).alias("state"),
        coalesce_zero("page_urls").alias("page_urls"),
    )
