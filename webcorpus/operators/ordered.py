"""Window calculations over groups that may be too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from webcorpus.functions.basics import ColumnOrName, coalesce_zero
from webcorpus.sources.scratch import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class SlicedGroups:
    """Ordered groups split into evenly sized range partitions (slices) to handle data skew.

    A standard window sends an entire group to one task. Here rows are range-partitioned by group key and sort order,
    so a hot key spans many slices. Windows run within each slice, and one summary row per slice propagates state to
    later slices. Only groups that cross a partition boundary need summaries, so each slice has at most two.
    """

    sliced: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> "SlicedGroups":
        """Range-partition `df`. `order_by` must define a total order within each group. Null keys compare equal."""
        sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        indexed = sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
        # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
        return cls(materialize(indexed).withColumn("_group", struct(*keys)))

    def with_totals(self, **amounts: ColumnOrName) -> "SlicedGroups":
        """Add `<name>_so_far` (inclusive running sum) and `<name>_total` (group total) for each non-null amount."""
        running_window = _slice_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = _slice_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_aggs, carry_cols, output_cols = [], {}, {}
        for name, amount in amounts.items():
            slice_aggs.append(F.sum(amount).alias(name))
            carry_cols[f"_{name}_before"] = F.sum(name).over(_preceding_slices_window())
            carry_cols[f"_{name}_total"] = F.sum(name).over(_all_slices_window())
            output_cols[f"{name}_so_far"] = F.sum(amount).over(
                running_window
            ) + coalesce_zero(f"_{name}_before")
            output_cols[f"{name}_total"] = coalesce(
                f"_{name}_total", F.sum(amount).over(full_window)
            )
        return self._carrying(slice_aggs, carry_cols, output_cols)

    def with_preceding(self, **values: Column) -> "SlicedGroups":
        """Add a column per named expression with its last non-null value from the preceding rows of the group."""
        preceding_window = _slice_window().rowsBetween(Window.unboundedPreceding, -1)
        slice_aggs, carry_cols, output_cols = [], {}, {}
        for name, value in values.items():
            slice_aggs.append(
                max_by(value, when(value.isNotNull(), col("_place"))).alias(name)
            )
            carry_cols[f"_{name}_before"] = last(name, ignorenulls=True).over(
                _preceding_slices_window()
            )
            output_cols[name] = coalesce(
                last(value, ignorenulls=True).over(preceding_window), f"_{name}_before"
            )
        return self._carrying(slice_aggs, carry_cols, output_cols)

    def rows(self) -> DataFrame:
        """Return the DataFrame with the computed columns, dropping the internal ones."""
        return self.sliced.drop("_group", "_slice", "_place")

    def _carrying(
        self, slice_aggs: list[Column], carry_cols: dict, output_cols: dict
    ) -> "SlicedGroups":
        carry_df = (
            self.sliced.groupBy("_group", "_slice")
            .agg(*slice_aggs)
            .withColumns(
                {**carry_cols, "_slices": count("*").over(_all_slices_window())}
            )
            .filter(col("_slices") > 1)
            .select("_group", "_slice", *carry_cols)
        )
        joined = self.sliced.join(carry_df, ["_group", "_slice"], "left")
        return SlicedGroups(joined.withColumns(output_cols).drop(*carry_cols))


def _slice_window() -> WindowSpec:
    return Window.partitionBy("_group", "_slice").orderBy("_place")


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _all_slices_window() -> WindowSpec:
    return _preceding_slices_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def exact_quantile(value: Column, q: float, count_prefix: str) -> Column:
    """Build an aggregate for the exact quantile at position q * (n - 1), using linear interpolation.

    The input must come from `SlicedGroups` ordered by `value`. `count_prefix` is the name under which the value
    counts were passed to `with_totals`.
    """
    position = (col(f"{count_prefix}_total") - 1) * q

    def value_at(index: Column) -> Column:
        return F.min(when(col(f"{count_prefix}_so_far") > index, value))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int | None,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group (all if None), with a 1-based rank in `rank_col`.

    Up to the window group limit threshold, Spark applies the limit within each task before the shuffle. Larger or
    unbounded limits use `SlicedGroups` instead.
    """
    if limit is not None and limit <= int(
        df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)
    ):
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        running_counts = (
            SlicedGroups.of(df, keys, order_by).with_totals(rows=lit(1)).rows()
        )
        ranked = running_counts.select(*df.columns, col("rows_so_far").alias(rank_col))
    top_rows = ranked if limit is None else ranked.filter(col(rank_col) <= limit)
    return top_rows.withColumn(rank_col, col(rank_col).cast("int"))
