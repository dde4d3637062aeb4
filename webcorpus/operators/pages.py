"""Extract text, structured data and links from pages. Extraction runs in the scan; only its results are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    flatten,
    lit,
    lower,
    replace,
    size,
    struct,
    to_json,
    transform,
    trim,
    try_variant_get,
)

from webcorpus.functions import html, urls
from webcorpus.functions.basics import coalesce_false
from webcorpus.functions.jsons import is_json_object, json_string, parse_document
from webcorpus.operators.fetches import filter_fetched_pages, with_url_keys
from webcorpus.operators.frames import explode_with_position, lookup_join, with_computed

JSON_LD = "application/ld+json"

_JSON_LD_ITEM_SCHEMA = (
    "struct<`@type`: variant, name: variant, headline: variant, datePublished: variant>"
)


def page_content(fetches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract each page's title, first `h1`, plain text (without navigation and scripts), word count and language."""
    return (
        filter_fetched_pages(fetches)
        .withColumn("markup", html.strip_boilerplate("html"))
        .select(
            *keep,
            "fetch_id",
            html.first_element_text("markup", "title").alias("title"),
            html.first_element_text("markup", "h1").alias("h1"),
            html.plain_text(html.after_head("markup")).alias("page_text"),
            lower(html.attribute(html.first_start_tag("markup", "html"), "lang")).alias(
                "lang"
            ),
            coalesce_false("hidden").alias("hidden"),
        )
        .distinct()
        .withColumn("n_words", html.word_count("page_text"))
        .select(
            *keep, "fetch_id", "title", "h1", "page_text", "n_words", "lang", "hidden"
        )
    )


def extract_meta_tags(fetches: DataFrame) -> DataFrame:
    """Return one row per meta tag with a quoted `content` and a quoted `name` or `property`, numbered in page order."""
    pairs = transform(
        html.start_tags("html", "meta"),
        lambda tag: struct(
            lower(
                coalesce(html.attribute(tag, "name"), html.attribute(tag, "property"))
            ).alias("meta_key"),
            html.decode_entities(html.attribute(tag, "content")).alias("meta_value"),
        ),
    )
    valid_pairs = F.filter(
        pairs,
        lambda pair: pair["meta_key"].isNotNull() & pair["meta_value"].isNotNull(),
    )
    tags = explode_with_position(
        filter_fetched_pages(fetches), valid_pairs, "tag_no", "tag", keep=["fetch_id"]
    )
    return tags.select("fetch_id", "tag_no", "tag.*").distinct()


def extract_json_ld_blocks(fetches: DataFrame) -> DataFrame:
    """Return one row per page that embeds JSON-LD, with the raw script bodies in `blocks`."""
    pages = with_computed(
        filter_fetched_pages(fetches), blocks=html.script_bodies("html", JSON_LD)
    )
    return pages.filter(size("blocks") > 0).select("fetch_id", "blocks").distinct()


def malformed_json_ld(pages: DataFrame) -> DataFrame:
    """Return the blocks from `extract_json_ld_blocks` that are not well-formed JSON."""
    blocks = explode_with_position(
        pages, "blocks", "block_no", "block", keep=["fetch_id"]
    )
    return blocks.filter(parse_document("block", "variant").isNull())


def json_ld_items(pages: DataFrame) -> DataFrame:
    """Explode `extract_json_ld_blocks` output to one row per object, whether top-level, in an array or in `@graph`."""
    candidates = transform(
        transform("blocks", lambda text: parse_document(text, "variant")),
        lambda block: coalesce(
            block.try_cast("array<variant>"),
            try_variant_get(block, "$['@graph']", "array<variant>"),
            array(block),
        ),
    )
    items = F.filter(flatten(candidates), is_json_object)
    declared_type = col("fields")["@type"]
    first_type = try_variant_get(declared_type, "$[0]", "variant")
    return (
        explode_with_position(pages, items, "item_no", "item", keep=["fetch_id"])
        .withColumn("fields", col("item").try_cast(_JSON_LD_ITEM_SCHEMA))
        .select(
            "fetch_id",
            "item_no",
            coalesce(json_string(declared_type), json_string(first_type)).alias(
                "item_type"
            ),
            coalesce(
                json_string(col("fields.name")), json_string(col("fields.headline"))
            ).alias("item_name"),
            json_string(col("fields.datePublished")).alias("date_published"),
            to_json("item").alias("item_json"),
        )
    )


def extract_page_links(fetches: DataFrame) -> DataFrame:
    """Extract links to valid URLs, keeping duplicates, with the fetch ID and the source and target keys and hosts."""
    source_cols = [
        col("url_key").alias("source_key"),
        col("host").alias("source_host"),
        trim("url").alias("base"),
    ]
    pages = with_url_keys(filter_fetched_pages(fetches)).select(
        "fetch_id", "hidden", *source_cols, "html"
    )
    href = col("href")
    links = (
        pages.withColumn("href", explode(html.attribute_values("html", "a", "href")))
        .withColumn("href", trim(href))
        .filter((href != "") & ~href.startswith("#"))
        .withColumn("href", replace(href, lit("&amp;"), lit("&")))
    )
    resolved = with_computed(links, target=urls.resolve_link("base", href))
    target_cols = [col("url_key").alias("target_key"), col("host").alias("target_host")]
    return with_url_keys(resolved, "target").select(
        "fetch_id", "hidden", "source_key", "source_host", *target_cols
    )


def build_link_table(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Deduplicate `extract_page_links` output, counting fetches per link and flagging external and stored targets."""
    edges = links.groupBy("source_key", "target_key").agg(
        count_distinct("fetch_id").alias("fetches")
    )
    stored_keys = pages.select(
        col("url_key").alias("target_key"), lit(True).alias("is_stored")
    )
    return lookup_join(edges, stored_keys, ["target_key"]).select(
        "source_key",
        "target_key",
        (urls.valid_url_host("source_key") != urls.valid_url_host("target_key")).alias(
            "is_external"
        ),
        "fetches",
        coalesce_false("is_stored").alias("is_stored"),
    )
