"""Descriptive statistics and flattening of nested data."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline_outer,
    isnan,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
)
from pyspark.sql.types import NumericType, StructType

from webcorpus.functions.basics import coalesce_zero
from webcorpus.functions.decoders import json_leaves
from webcorpus.operators.frames import explode_with_position, create_literal_df
from webcorpus.operators.ordered import SlicedGroups, exact_quantile

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute `n`, `mean`, sample `std`, `min_value`, exact quantiles and `max_value` for each group with values.

    Null and NaN are ignored. The built-in `percentile` holds a group's values in the memory of one task, so this
    builds a histogram of distinct values first and computes cumulative counts with `SlicedGroups`.
    """
    value, count = col("value"), col("count")
    histogram = (
        df.select(*keys, col(value_col).cast("double").alias("value"))
        .filter(value.isNotNull() & ~isnan(value))
        .groupBy(*keys, "value")
        .count()
    )
    ranked = (
        SlicedGroups.of(histogram, keys, ["value"])
        .with_totals(n=count, sum=value * count)
        .rows()
    )
    mean = col("sum_total") / col("n_total")
    return ranked.groupBy(*keys).agg(
        F.sum(count).alias("n"),
        F.max(mean).alias("mean"),
        sqrt(try_divide(F.sum(count * (value - mean) ** 2), F.sum(count) - 1)).alias(
            "std"
        ),
        F.min(value).alias("min_value"),
        *(exact_quantile(value, q, "n").alias(name) for name, q in quantiles.items()),
        F.max(value).alias("max_value"),
    )


def _unpivot(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value`. Column names may contain dots."""
    quoted = ["`{}`".format(name.replace("`", "``")) for name in columns]
    return df.select(*(col(name).cast(value_type) for name in quoted)).unpivot(
        [], quoted, "column_name", "value"
    )


def _fill_missing_column_stats(
    stats: DataFrame, columns: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each column that has no values, with `count_cols` set to 0."""
    names = create_literal_df(
        stats.sparkSession,
        [{"column_name": name} for name in columns],
        "column_name string",
    )
    return names.join(stats, "column_name", "left").fillna(0, list(count_cols))


def unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into `column_name` and `value` so they can be profiled in a single scan."""
    return _unpivot(df, columns, "double")


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null count, distinct count and mode of each text column. Ties go to the smallest value."""
    stats = (
        _unpivot(df, columns, "string")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n"),
            F.count("*").alias("n_unique"),
            min_by("value", struct(-col("count"), "value")).alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )
    return _fill_missing_column_stats(stats, columns, ["n", "n_unique", "top_count"])


def describe(df: DataFrame) -> DataFrame:
    """Profile the numeric columns of a DataFrame, or all columns as text if none are numeric."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not numeric_cols:
        return describe_text(df, df.columns)
    return _fill_missing_column_stats(
        describe_values(
            unpivot_numeric_columns(df, numeric_cols), ["column_name"], "value"
        ),
        numeric_cols,
        ["n"],
    )


def compute_column_completeness(df: DataFrame) -> DataFrame:
    """Return each column's position and null count, along with the total row count, in a single scan."""
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(df[name].isNull()).alias("null_count"),
        )
        for name in df.columns
    ]
    totals = df.agg(
        F.count("*").alias("row_count"), array(*null_counts).alias("columns")
    )
    return explode_with_position(
        totals, "columns", "column_no", "column", keep=["row_count"]
    ).select(
        "column.column_name",
        "column_no",
        "row_count",
        coalesce_zero("column.null_count").alias("null_count"),
    )


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten nested structs into top-level columns named by their paths. Arrays and maps are left unchanged."""

    def iter_leaf_columns(
        parent: Column, schema: StructType, prefix: str
    ) -> Iterator[Column]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(
                    parent[field.name], field.dataType, prefix + field.name + separator
                )
            else:
                yield parent[field.name].alias(prefix + field.name)

    return df.select(struct("*").alias("row")).select(
        *iter_leaf_columns(col("row"), df.schema, "")
    )


def parse_documents(documents: DataFrame, key_col: str, json_col: str) -> DataFrame:
    """Parse JSON documents of unknown schema, returning `key_col` and `leaves` (null if parsing fails)."""
    return documents.select(key_col, json_leaves(json_col).alias("leaves"))


def explode_leaves(parsed: DataFrame) -> DataFrame:
    """Explode `parse_documents` output to one row per leaf, with its dotted path, type and value."""
    return (
        parsed.select("*", inline_outer("leaves"))
        .drop("leaves")
        .filter(col("path").isNotNull())
    )


def area_under_roc(predictions: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with `examples`, `positives` and the exact `auc`.

    Tied scores count as half. The AUC is null unless both classes are present.
    """
    label = col(label_col)
    counts = predictions.groupBy(score_col).agg(
        count_if(label).alias("yes"), count_if(~label).alias("no")
    )
    ranked = (
        SlicedGroups.of(
            counts.withColumn("curve", lit(score_col)), ["curve"], [score_col]
        )
        .with_totals(no="no")
        .rows()
    )
    pos, neg = col("yes"), col("no")
    return ranked.agg(
        coalesce_zero(F.sum(pos + neg)).alias("examples"),
        coalesce_zero(F.sum(pos)).alias("positives"),
        try_divide(
            F.sum(pos * (col("no_so_far") - neg / 2)),
            F.sum(pos).cast("double") * F.sum(neg),
        ).alias("auc"),
    )
