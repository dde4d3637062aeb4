"""Jobs that process crawled sitemaps and robots.txt files."""

from pyspark.sql import DataFrame, SparkSession

from webcorpus.operators import robots, sitemaps
from webcorpus.sources.outputs import Outputs, visibility
from webcorpus.sources.raw_files import read_sitemap_responses
from webcorpus.sources.scratch import cached
from webcorpus.sources.tables import read_table


def sitemap_entry_extraction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sitemap_files: str | None = None,
) -> DataFrame:
    """Extract entries from all plain or compressed sitemaps and sitemap indexes.

    Returns one row per entry that has a URL; invalid dates and priorities become null. Writes `sitemap_entries`
    (partitioned by visibility) and `unreadable_sitemaps`. `sitemap_files` is an optional directory to read instead of
    `site_fetches`.
    """
    outputs = Outputs(spark, output)
    with (
        cached(
            sitemaps.parse_sitemaps(
                read_sitemap_responses(spark, sitemap_files, data_dir)
            )
        ) as documents,
        outputs.publishing(unreadable_sitemaps=sitemaps.unreadable_sitemaps(documents)),
    ):
        entries = sitemaps.sitemap_entries(documents).drop(
            "execution_id", "sitemap_url"
        )
        return outputs.publish_apart(
            "sitemap_entries", entries, visibility=visibility()
        )


def robots_rule_extraction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract per-agent Allow and Disallow rules and Sitemap directives from each robots.txt file.

    Returns one row per line and user agent. Writes `robots_rules` and `announced_sitemaps`, the sitemap crawl's input.
    """
    outputs = Outputs(spark, output)
    rules = outputs.publish(
        "robots_rules", robots.robots_rules(read_table(spark, data_dir, "site_fetches"))
    )
    outputs.publish("announced_sitemaps", robots.announced_sitemaps(rules))
    return rules


def sitemap_index_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse nested sitemap indexes, starting from each site's robots.txt, to find sitemaps that still need fetching.

    Returns one row per domain and sitemap with its depth, page count and `state`: read, failed or missing.
    """
    responses = read_table(spark, data_dir, "site_fetches")
    return sitemaps.expand_indexes(
        responses, robots.announced_sitemaps(robots.robots_rules(responses))
    )
