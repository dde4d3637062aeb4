"""Helpers for adding result columns to a DataFrame without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any with the same names. The struct is evaluated once."""
    fields = inline(array(struct_column))
    return df.drop(*df.select(fields).columns).select("*", fields)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))
