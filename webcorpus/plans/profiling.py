"""Profiling jobs for tables and the spot-market feed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from webcorpus.operators import profile
from webcorpus.operators.frames import create_literal_df, union_by_name
from webcorpus.sources.outputs import Outputs
from webcorpus.sources.scratch import cached
from webcorpus.sources.tables import read_for_parsing, read_table, register_tables

CRAWL_TABLES = ("url_lists", "page_fetches", "site_fetches", "stored_pages")
TEXT_COLUMNS = ("domain", "url", "ip", "content_type")
NUMERIC_COLUMNS = {
    "page_fetches": ("status", "duration_ms"),
    "monitor_events": ("exit_code", "duration_s", "hourly_price"),
}


def catalog_table_audit(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = CRAWL_TABLES,
    database: str | None = None,
) -> DataFrame:
    """Register tables for SQL access and count nulls per column to identify missing upstream data.

    Tables that do not match their declared schema are rejected. Without a `database`, tables are session-scoped.
    Returns one row per table and column.
    """
    audits = [
        profile.compute_column_completeness(df).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in register_tables(spark, data_dir, tables, database).items()
    ]
    return union_by_name(*audits)


def fetch_numeric_profile(
    spark: SparkSession,
    data_dir: str,
    columns: Mapping[str, Sequence[str]] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact quartiles of numeric columns to sanity-check new data.

    `columns` maps each table to the columns to profile. Returns one row per column; null and NaN are ignored.
    """
    keys = ["table_name", "column_name"]
    unpivoted_dfs = [
        profile.unpivot_numeric_columns(
            read_table(spark, data_dir, table), names
        ).withColumn("table_name", lit(table))
        for table, names in columns.items()
    ]
    requested_columns = [
        {"table_name": table, "column_name": name}
        for table, names in columns.items()
        for name in names
    ]
    stats = profile.describe_values(union_by_name(*unpivoted_dfs), keys, "value")
    all_columns = create_literal_df(
        spark, requested_columns, "table_name string, column_name string"
    )
    return all_columns.join(stats, keys, "left").fillna({"n": 0})


def fetch_text_profile(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Profile text columns of the crawl results to detect skewed value distributions.

    Returns one row per column with its value count, distinct count and most frequent value.
    """
    return profile.describe_text(read_table(spark, data_dir, "page_fetches"), columns)


def _read_feed_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = read_for_parsing(spark, data_dir, "cloud_pages").filter(
        col("kind") == "spot_feed"
    )
    return profile.parse_documents(snapshots, "dump_id", "body")


def spot_feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each spot-market feed snapshot into leaf values with their dotted paths.

    The feed is keyed by regions and instance types, which change over time, so paths are rows rather than columns.
    Arrays are not exploded.
    """
    return profile.explode_leaves(_read_feed_copies(spark, data_dir))


def spot_feed_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the numeric values at each path of the spot-market feed to show how they vary across snapshots.

    Returns one row per path with count, mean, standard deviation, range and exact quartiles. Writes `unreadable_feeds`.
    """
    outputs = Outputs(spark, output)
    with (
        cached(_read_feed_copies(spark, data_dir)) as snapshots,
        outputs.publishing(
            unreadable_feeds=snapshots.filter(col("leaves").isNull()).select("dump_id")
        ),
    ):
        return profile.describe_values(
            profile.explode_leaves(snapshots), ["path"], "number_value"
        )
