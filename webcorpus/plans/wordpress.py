"""Jobs for the WordPress crawl."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from webcorpus.operators import wordpress
from webcorpus.sources.outputs import Outputs, visibility
from webcorpus.sources.scratch import cached
from webcorpus.sources.tables import read_for_parsing, read_table


def wordpress_site_detection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect WordPress hosts, whose posts are cheaper to fetch through the API than to scrape from pages.

    Returns one row per host with the detection result and the fingerprints found in its pages. Writes `wordpress_sites`.
    """
    sites = wordpress.detect_sites(read_table(spark, data_dir, "page_fetches"))
    return (
        Outputs(spark, output)
        .publish("wordpress_sites", sites)
        .drop("secure", "hidden")
    )


def wordpress_api_targets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    endpoints: Sequence[str] = wordpress.ENDPOINTS,
) -> DataFrame:
    """Build the REST API URLs to crawl for each WordPress site.

    Returns one row per host and endpoint, using HTTPS if the site was ever reached over HTTPS. Writes `api_targets`
    and a CSV export split by visibility (`api_seed_lists`).
    """
    outputs = Outputs(spark, output)
    sites = wordpress.detect_sites(read_table(spark, data_dir, "page_fetches"))
    targets = outputs.publish("api_targets", wordpress.api_targets(sites, endpoints))
    outputs.publish_seed_lists(
        "api_seed_lists",
        targets.withColumnsRenamed({"api_url": "url", "host": "domain"}),
    )
    return targets


def wordpress_post_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse crawled API responses and deduplicate repeated or edited posts into a table of current posts.

    Returns one row per domain and post, using its most recently modified version. Writes `posts` (partitioned by
    visibility) and `rejected_posts`.
    """
    outputs = Outputs(spark, output)
    with (
        cached(
            wordpress.parse_post_versions(
                read_for_parsing(spark, data_dir, "site_fetches")
            )
        ) as versions,
        outputs.publishing(rejected_posts=wordpress.rejected_posts(versions)),
    ):
        return outputs.publish_apart(
            "posts", wordpress.get_latest_posts(versions), visibility=visibility()
        )
