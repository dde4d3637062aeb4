"""General-purpose DataFrame transformations that preserve parallelism under data skew."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    max_by,
    posexplode,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_VALUES = 1_000_000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_cols` values for each key. Null keys are equal, and nulls sort first.

    Uses an aggregation instead of a window so that a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table of any size with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small and otherwise splits skewed partitions.
    Skew handling requires both sides to come directly from a shuffle, which is not the case for a side just
    aggregated by the same keys. Adding a derived join key forces a separate shuffle on each side.
    """
    hash_key = {"_key_hash": F.hash(col(join_keys[0]).cast("string"))}
    return (
        df.withColumns(hash_key)
        .join(lookup_df.withColumns(hash_key), [*join_keys, *hash_key], how)
        .drop(*hash_key)
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table has at most `BROADCAST_VALUES` values (rows times columns).

    Triggers a count and is intended for materialized tables of numbers or short codes. Adaptive query execution
    would only choose a broadcast after shuffling the wide rows on the other side of the join.
    """
    return (
        broadcast(lookup_df)
        if lookup_df.count() * len(lookup_df.columns) <= BROADCAST_VALUES
        else lookup_df
    )


def with_computed(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once.

    Predicate pushdown through `withColumn` duplicates the column's expression. A generator blocks that pushdown.
    """
    return input_df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def explode_with_position(
    df: DataFrame,
    array_col: Column | str,
    pos_col: str,
    value_col: str,
    keep: Sequence[str],
) -> DataFrame:
    """Explode an array into rows with the `keep` columns, a 1-based `pos_col` and the element as `value_col`."""
    exploded = df.select(*keep, posexplode(array_col).alias(pos_col, value_col))
    return exploded.withColumn(pos_col, col(pos_col) + 1)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory records without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
