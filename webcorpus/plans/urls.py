"""Jobs that process the URLs requested by the crawler."""

from pyspark.sql import DataFrame, SparkSession

from webcorpus.functions.urls import DomainPatterns
from webcorpus.operators import fetches, robots
from webcorpus.sources.outputs import Outputs
from webcorpus.sources.tables import read_table


def url_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the URL of each fetch so that invalid URLs can be traced to their source.

    A valid URL uses http or https, has a dotted host, contains no whitespace and is at most 2048 characters long.
    Returns one row per fetch with the host or the rejection reason.
    """
    return fetches.validate_urls(read_table(spark, data_dir, "page_fetches"))


def url_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each URL variant to its canonical merge key.

    Keys ignore scheme and host case, default ports, fragments, trailing slashes, tracking parameters and query
    parameter order. Returns one row per valid variant.
    """
    return fetches.count_url_variants(read_table(spark, data_dir, "page_fetches"))


def domain_pattern_filter(
    spark: SparkSession, data_dir: str, patterns: DomainPatterns = DomainPatterns()
) -> DataFrame:
    """Preview which crawled hosts pass the include and exclude `patterns` before applying them to a crawl.

    Returns one row per host with its filter result, URL key count and fetch count.
    """
    return fetches.classify_hosts(read_table(spark, data_dir, "page_fetches"), patterns)


def robots_allowed_urls(
    spark: SparkSession, data_dir: str, agent: str = robots.CRAWLER_AGENT
) -> DataFrame:
    """Check each requested URL against its host's latest robots.txt to verify crawler compliance.

    Returns one row per URL key with whether `agent` may fetch it and the length of the rule that applies.
    """
    requested_urls = (
        fetches.with_url_keys(read_table(spark, data_dir, "page_fetches"))
        .select("url_key", "host")
        .distinct()
    )
    policies = robots.build_host_policies(
        read_table(spark, data_dir, "site_fetches"), agent
    )
    return robots.apply_policies(requested_urls, policies).drop("host")


def approx_urls_per_domain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each host's distinct URL count to within a few percent using compact daily sketches.

    Merges into `url_sketches`, so totals remain available after raw results are deleted. Returns one row per host.
    """
    table = Outputs(spark, output).table("url_sketches")
    sketches = fetches.build_daily_url_sketches(
        read_table(spark, data_dir, "page_fetches")
    )
    table.replace(
        fetches.combine_sketches(sketches.unionByName(table.read()))
        if table.exists()
        else sketches
    )
    return fetches.estimate_distinct_urls(table.read())
