"""Jobs that ingest seed lists and generate seeds for the next crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim

from webcorpus.functions.urls import DomainPatterns
from webcorpus.operators import merge, robots, seeds, sitemaps, wordpress
from webcorpus.operators.fetches import exclude_listed_domains
from webcorpus.operators.pages import extract_page_links
from webcorpus.sources.outputs import Outputs, visibility
from webcorpus.sources.raw_files import read_seed_lines, read_sitemap_responses
from webcorpus.sources.scratch import cached, materialize
from webcorpus.sources.tables import read_for_parsing, read_table


def ingest_seed_lists(url_lists: DataFrame, outputs: Outputs) -> DataFrame:
    """Write `seeds` (partitioned by visibility) and `rejected_lines`; return the seeds."""
    lines = seeds.parse_seed_lines(url_lists)
    with outputs.publishing(rejected_lines=seeds.rejected_lines(lines)):
        return outputs.publish_apart(
            "seeds", seeds.get_accepted_seeds(lines), visibility=visibility()
        )


def generate_seeds(
    responses: DataFrame, pages: DataFrame, patterns: DomainPatterns, outputs: Outputs
) -> DataFrame:
    """Write `next_seeds`, `unreadable_sitemaps` and `invalid_urls`; return the seeds. Sitemaps are parsed once."""
    with cached(sitemaps.parse_sitemaps(responses)) as documents:
        entries = sitemaps.sitemap_entries(documents)
        unreadable = sitemaps.unreadable_sitemaps(documents)
        invalid = seeds.find_invalid_sitemap_urls(entries)
        with outputs.publishing(unreadable_sitemaps=unreadable, invalid_urls=invalid):
            return outputs.publish(
                "next_seeds", seeds.next_seeds(entries, pages, patterns)
            )


def _read_sitemap_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sitemaps.sitemap_entries(
        sitemaps.parse_sitemaps(read_table(spark, data_dir, "site_fetches"))
    )


def _read_crawl_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return seeds.build_crawl_history(
        read_table(spark, data_dir, "stored_pages"),
        read_table(spark, data_dir, "page_fetches"),
    )


def seed_list_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed_files: str | None = None,
    execution_id: int = 0,
) -> DataFrame:
    """Validate and deduplicate raw CSV seed lists so that the crawler does not fetch invalid or duplicate URLs.

    Returns one row per execution and URL key; a seed is hidden if any of its lines is marked hidden. Writes `seeds`
    (partitioned by visibility) and `rejected_lines` with rejection reasons. If set, `seed_files` is read for
    `execution_id` instead of `url_lists`. It can point to a CSV file, a directory of CSVs or another job's seed lists.
    """
    return ingest_seed_lists(
        read_seed_lines(spark, seed_files, execution_id, data_dir),
        Outputs(spark, output),
    )


def sitemap_seed_generation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patterns: DomainPatterns = DomainPatterns(),
    sitemap_files: str | None = None,
) -> DataFrame:
    """Generate the next crawl's seeds from valid sitemap URLs that are allowed by `patterns` and not yet stored.

    Returns one row per URL key with its latest listed date and highest priority. Writes `next_seeds`, a CSV export by
    domain (`seed_lists`), `unreadable_sitemaps` and `invalid_urls`. `sitemap_files` is an optional directory of plain
    or compressed sitemaps to read instead of `site_fetches`.
    """
    outputs = Outputs(spark, output)
    responses = read_sitemap_responses(spark, sitemap_files, data_dir)
    pages = read_table(spark, data_dir, "stored_pages")
    next_seeds = generate_seeds(responses, pages, patterns, outputs)
    outputs.publish_seed_lists(
        "seed_lists", next_seeds.withColumnRenamed("url_key", "url")
    )
    return next_seeds


def link_seed_generation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patterns: DomainPatterns = DomainPatterns(),
    agent: str = robots.CRAWLER_AGENT,
) -> DataFrame:
    """Generate seeds from page links to discover pages missing from sitemaps.

    Returns one row per URL key that is allowed by `patterns` and by robots.txt for `agent`, is not stored, and has no
    terminal response. `is_retry` marks URLs whose attempts all ended in timeouts, HTTP 429 or server errors. Writes
    `linked_seeds` and a CSV export by domain (`linked_seed_lists`).
    """
    outputs = Outputs(spark, output)
    history = _read_crawl_history(spark, data_dir)
    links = extract_page_links(read_for_parsing(spark, data_dir, "page_fetches"))
    policies = robots.build_host_policies(
        read_table(spark, data_dir, "site_fetches"), agent
    )
    linked_seeds = outputs.publish(
        "linked_seeds", seeds.linked_seeds(links, history, policies, patterns)
    )
    outputs.publish_seed_lists(
        "linked_seed_lists", linked_seeds.withColumnRenamed("url_key", "url")
    )
    return linked_seeds


def next_crawl_handoff(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    patterns: DomainPatterns = DomainPatterns(),
    agent: str = robots.CRAWLER_AGENT,
    seed_files: str | None = None,
    block_list: str | None = None,
) -> DataFrame:
    """Export pending URLs from seed lists, sitemaps and links for the next crawl, in priority order.

    Seeds are filtered as in `link_seed_generation`, also excluding those under a domain in the `block_list` text file.
    They are written as CSV `handoff_lists`, by domain and rank, then loaded into `next_crawl/seeds` through standard
    seed list ingestion. Returns one row per loaded seed with its `origin` and per-domain `seed_rank`. Also writes
    `rejected_lines`, `unreadable_sitemaps` and `invalid_urls`. For `seed_files`, see `seed_list_ingest`.
    """
    outputs = Outputs(spark, output)
    responses = read_table(spark, data_dir, "site_fetches")
    links = extract_page_links(read_for_parsing(spark, data_dir, "page_fetches"))
    seed_sources = [
        ingest_seed_lists(read_seed_lines(spark, seed_files, 0, data_dir), outputs),
        generate_seeds(
            responses, read_table(spark, data_dir, "stored_pages"), patterns, outputs
        ),
        links.select(col("target_key").alias("url_key"), "hidden"),
    ]
    pending = seeds.get_pending_seeds(
        seed_sources,
        _read_crawl_history(spark, data_dir),
        robots.build_host_policies(responses, agent),
        patterns,
    )
    pending = materialize(pending)
    if block_list:
        pending = exclude_listed_domains(
            pending, spark.read.text(block_list).select(trim("value").alias("domain"))
        )
    ranked = outputs.publish("handoff_seeds", seeds.rank_pending_seeds(pending))
    outputs.publish_seed_lists(
        "handoff_lists",
        ranked.withColumnRenamed("url_key", "url"),
        order_by="seed_rank",
    )
    loaded = seed_list_ingest(
        spark, data_dir, outputs.path("next_crawl"), outputs.path("handoff_lists")
    )
    return loaded.select("url_key", "domain", "hidden").join(
        ranked.select("url_key", "origin", "seed_rank"), "url_key"
    )


def stale_page_detection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Queue pages for recrawling when a sitemap or WordPress post reports a change since their last fetch.

    Returns one row per page with the latest modification date from each source and its staleness in days. Writes
    `stale_pages` and a CSV export by domain (`recrawl_lists`).
    """
    outputs = Outputs(spark, output)
    stored_pages = read_table(spark, data_dir, "stored_pages")
    pages = merge.get_latest_visits(
        stored_pages, read_table(spark, data_dir, "page_fetches")
    )
    versions = wordpress.parse_post_versions(
        read_for_parsing(spark, data_dir, "site_fetches")
    )
    posts = wordpress.get_latest_posts(
        versions.withColumn("content", lit(None).cast("string"))
    )
    stale_pages = outputs.publish(
        "stale_pages",
        seeds.stale_pages(pages, _read_sitemap_entries(spark, data_dir), posts),
    )
    outputs.publish_seed_lists(
        "recrawl_lists", stale_pages.withColumnRenamed("url_key", "url")
    )
    return stale_pages


def seed_prioritisation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: int | None = 100,
    patterns: DomainPatterns = DomainPatterns(),
) -> DataFrame:
    """Rank each domain's next seeds and keep the best `budget` (None for all), so that no site takes up a whole crawl.

    A higher sitemap priority comes first, then the more recent change. `domain_seeds` counts them before the cut.
    Writes `prioritised_seeds`, and the same as CSV `prioritised_lists` by domain and rank.
    """
    outputs = Outputs(spark, output)
    pages = read_table(spark, data_dir, "stored_pages")
    candidates = materialize(
        seeds.next_seeds(_read_sitemap_entries(spark, data_dir), pages, patterns)
    )
    top_seeds = outputs.publish(
        "prioritised_seeds", seeds.prioritise(candidates, budget)
    )
    outputs.publish_seed_lists(
        "prioritised_lists",
        top_seeds.withColumnRenamed("url_key", "url"),
        order_by="seed_rank",
    )
    return top_seeds.drop("hidden")


def seed_counts_by_domain(
    spark: SparkSession, data_dir: str, patterns: DomainPatterns = DomainPatterns()
) -> DataFrame:
    """Measure crawl coverage per domain by comparing sitemap URLs with stored pages.

    Returns one row per listed domain. Domains not allowed by `patterns` have no `seeds`.
    """
    pages = read_table(spark, data_dir, "stored_pages")
    return seeds.compute_sitemap_coverage(
        _read_sitemap_entries(spark, data_dir), pages, patterns
    )
