"""Readers for raw input files. Each returns the schema of the corresponding input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    localtimestamp,
    make_valid_utf8,
    monotonically_increasing_id,
    startswith,
    substr,
    when,
    xxhash64,
)

from webcorpus.functions.jsons import parse_document
from webcorpus.operators.frames import explode_with_position
from webcorpus.operators.ordered import SlicedGroups
from webcorpus.session import configure_session
from webcorpus.sources.filesystem import Location
from webcorpus.sources.tables import read_for_parsing, read_table
from webcorpus.sources.versioned import VersionedTable

_GZIP_MAGIC = b"\x1f\x8b"


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Load files recursively and assign each a stable `file_id`. The `content` column is read only if used."""
    files = (
        configure_session(spark)
        .read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
    )
    modified_at = convert_timezone(
        None, lit("UTC"), col("modificationTime").cast("timestamp_ntz")
    )
    return files.withColumns({"file_id": xxhash64("path"), "modified_at": modified_at})


def read_seed_lists(
    spark: SparkSession, paths: str | list[str], execution_id: int
) -> DataFrame:
    """Read CSV seed lists as `url_lists`, preserving line numbers even when a file is split across tasks.

    For seed lists published as a versioned table, only the latest version is read.
    """
    if isinstance(paths, str) and (seed_table := VersionedTable(spark, paths)).exists():
        paths = seed_table.folders()
    lines = spark.read.text(paths, recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path").alias("list_id"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("csv_line"),
    )
    numbered_df = (
        SlicedGroups.of(lines, ["list_id"], ["split_start", "read_order"])
        .with_totals(lines=lit(1))
        .rows()
    )
    return numbered_df.select(
        "list_id",
        col("lines_so_far").cast("int").alias("line_no"),
        lit(execution_id).cast("bigint").alias("execution_id"),
        "csv_line",
    )


def read_seed_lines(
    spark: SparkSession, seed_files: str | None, execution_id: int, data_dir: str
) -> DataFrame:
    """Read seed lines from `seed_files` if provided, otherwise from the `url_lists` table in `data_dir`."""
    if seed_files:
        return read_seed_lists(spark, seed_files, execution_id)
    return read_for_parsing(spark, data_dir, "url_lists")


def read_sitemap_files(
    spark: SparkSession, path: str, execution_id: int, hidden: bool = False
) -> DataFrame:
    """Read plain and gzipped sitemap files as `site_fetches`. Gzip is detected by magic bytes, not file extension."""
    content = col("content")
    is_gzipped = startswith(content, lit(_GZIP_MAGIC))
    return _read_binary_files(spark, path).select(
        col("file_id").alias("response_id"),
        lit(execution_id).cast("bigint").alias("execution_id"),
        lit("sitemap").alias("kind"),
        lit("").alias("domain"),
        col("path").alias("url"),
        lit(hidden).alias("hidden"),
        col("modified_at").alias("fetched_at"),
        lit(200).alias("status"),
        when(~is_gzipped, make_valid_utf8(content.cast("string"))).alias("body"),
        when(is_gzipped, content).alias("body_gz"),
    )


def read_sitemap_responses(
    spark: SparkSession, sitemap_files: str | None, data_dir: str
) -> DataFrame:
    """Read responses from `sitemap_files` if provided, otherwise from the `site_fetches` table in `data_dir`."""
    return (
        read_sitemap_files(spark, sitemap_files, 0)
        if sitemap_files
        else read_table(spark, data_dir, "site_fetches")
    )


def read_markdown_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all `.md` files under a directory as `runbooks`."""
    return (
        _read_binary_files(spark, path)
        .filter(col("path").endswith(".md"))
        .select(
            col("file_id").alias("runbook_id"),
            col("path").alias("file_path"),
            make_valid_utf8(col("content").cast("string")).alias("markdown"),
        )
    )


def read_list_dumps(spark: SparkSession, path: str, listing_schema: str) -> DataFrame:
    """Read Kubernetes list dumps (`{"items": [...]}`) as one row per `item`. Malformed files produce no rows."""
    items = parse_document(col("content").cast("string"), listing_schema)["items"]
    return explode_with_position(
        _read_binary_files(spark, path), items, "item_no", "item", keep=["path"]
    )


def list_objects(
    spark: SparkSession, dataset: str, execution_id: int, phase: str
) -> DataFrame:
    """List all files under a dataset directory as `object_listings`, without opening them."""
    root = Location(spark, dataset).qualified()
    now = convert_timezone(None, lit("UTC"), localtimestamp())
    return _read_binary_files(spark, dataset).select(
        substr("path", lit(len(root) + 2)).alias("object_key"),
        lit(execution_id).cast("bigint").alias("execution_id"),
        lit(phase).alias("phase"),
        now.alias("listed_at"),
        col("length").alias("size_bytes"),
        "modified_at",
    )
