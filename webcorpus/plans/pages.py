"""Jobs that extract content, structured data and links from fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from webcorpus.functions.basics import coalesce_false
from webcorpus.operators import fetches, graph, pages, seeds
from webcorpus.sources.outputs import Outputs, visibility
from webcorpus.sources.scratch import cached
from webcorpus.sources.tables import read_for_parsing, read_table


def _read_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "page_fetches")


def page_content_extraction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the title, first heading, language and plain text from each fetched page.

    Strips comments, scripts, styles and navigation. Returns one row per fetch, even if the HTML is malformed. Writes
    `page_content`, partitioned by visibility.
    """
    content = pages.page_content(_read_page_fetches(spark, data_dir))
    return Outputs(spark, output).publish_apart(
        "page_content", content, visibility=visibility()
    )


def page_meta_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract meta tags, such as description and generator, from each fetched page.

    Returns one row per tag, in document order, with a lowercase key and a decoded value.
    """
    return pages.extract_meta_tags(_read_page_fetches(spark, data_dir))


def page_json_ld(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract JSON-LD items, such as articles and products, from fetched pages.

    Returns one row per item with its type, name and publication date. Writes `json_ld_items`, which also includes
    each item's full JSON, and `malformed_json_ld`.
    """
    outputs = Outputs(spark, output)
    with (
        cached(
            pages.extract_json_ld_blocks(_read_page_fetches(spark, data_dir))
        ) as blocks,
        outputs.publishing(malformed_json_ld=pages.malformed_json_ld(blocks)),
    ):
        return outputs.publish("json_ld_items", pages.json_ld_items(blocks)).drop(
            "item_json"
        )


def _read_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_page_links(_read_page_fetches(spark, data_dir))


def link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page link graph, used to discover pages that are not listed in any sitemap.

    Returns one row per source and target URL key, with the number of fetches containing the link, whether the link
    is external and whether its target is already stored.
    """
    return pages.build_link_table(
        _read_page_links(spark, data_dir), read_table(spark, data_dir, "stored_pages")
    )


def crawl_rounds_from_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's crawl depth from the seed lists, to plan how many iterations to run.

    Returns one row per reachable URL key with its minimum hop count from a seed and whether it has been fetched.
    """
    accepted_seeds = seeds.get_accepted_seeds(
        seeds.parse_seed_lines(read_for_parsing(spark, data_dir, "url_lists"))
    )
    edges = _read_page_links(spark, data_dir).withColumnsRenamed(
        {"source_key": "source", "target_key": "target"}
    )
    distances = graph.compute_hop_distances(
        accepted_seeds.select(col("url_key").alias("node")), edges
    )
    usable_fetches = fetches.filter_usable_fetches(
        read_table(spark, data_dir, "page_fetches")
    )
    fetched = usable_fetches.select(
        col("url_key").alias("node"), lit(True).alias("fetched")
    ).distinct()
    return distances.join(fetched, "node", "left").select(
        col("node").alias("url_key"),
        col("hops").alias("crawl_round"),
        coalesce_false("fetched").alias("fetched"),
    )


def host_link_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank over the host link graph to prioritize hosts for crawling.

    Links are deduplicated to one edge per source and target host. Returns one row per host; scores sum to 1, and each
    has a relative error of at most `tolerance`.
    """
    edges = _read_page_links(spark, data_dir).withColumnsRenamed(
        {"source_host": "source", "target_host": "target"}
    )
    return graph.page_rank(edges, damping, tolerance).toDF(
        "host", "in_hosts", "out_hosts", "score"
    )
