"""Streaming state stored in date-partitioned tables.

Monitor events are accepted no matter how late they arrive, so no watermark could safely evict entries from Spark's
state store. Tables hold that history on shared storage instead, and each batch rewrites only the partitions from its
earliest event date onward.
"""

from collections.abc import Callable, Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, sequence, when

from webcorpus.functions.basics import coalesce_false
from webcorpus.functions.times import DAY, date_of
from webcorpus.operators.frames import lookup_join, union_by_name
from webcorpus.operators.heartbeats import summarize_heartbeats, combine_beat_summaries
from webcorpus.sources.logs import EVENT_DATE
from webcorpus.sources.outputs import repartition_for_write, collect_partition_values
from webcorpus.sources.scratch import materialize
from webcorpus.sources.versioned import Batch, VersionedTable


class DatePartitionedTable:
    """A table partitioned by a date expression and updated incrementally by overwriting partitions."""

    def __init__(self, table: VersionedTable, partition_expr: Column):
        self.table = table
        self.date_of_row = partition_expr

    def stored(self, dates: Iterable | None = None) -> list[DataFrame]:
        """Read the given dates (default: all) as a list of one DataFrame, or `[]` if the table does not exist yet."""
        return [self.table.read(dates).drop(EVENT_DATE)] if self.table.exists() else []

    def replace(self, df: DataFrame, dates: Iterable, batch: Batch) -> None:
        """Overwrite the partitions present in `df` or listed in `dates`, unless the batch is already committed."""
        partitioned = repartition_for_write(
            df.withColumn(EVENT_DATE, self.date_of_row), [EVENT_DATE], ["cluster_name"]
        )
        self.table.replace_partitions(partitioned, [EVENT_DATE], dates, batch)

    def merge(
        self,
        summary: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        dates: Iterable,
        batch: Batch,
    ) -> None:
        """Merge a batch summary into the stored one. `dates` must cover the merged rows' old and new partitions."""
        self.replace(combine(union_by_name(summary, *self.stored(dates))), dates, batch)


class RecomputeScope:
    """The range a batch invalidates: for each of its clusters, everything after the last event preceding its dates.

    The `days` table has one summary per cluster and date. `clusters` has one row per cluster in the batch, with:

    - `revised_from`: the start of the cluster's earliest date in the batch.
    - `born_at`, `last_seen_at`: its first and last event times overall.
    - `ts_before`: its last event time before `revised_from`.
    - `mark_before`: its last heartbeat before `revised_from`, falling back to its first event before then.

    These values are derived from the post-batch state, so replaying a partially applied batch gives the same scope.
    """

    def __init__(self, events: DataFrame, batch: Batch, days: VersionedTable):
        self.batch = batch
        self.batch_dates = (
            collect_partition_values(events, date_of("ts")) if days.exists() else []
        )
        summaries = summarize_heartbeats(events, DAY)
        DatePartitionedTable(days, date_of("last_ts")).merge(
            summaries, combine_beat_summaries, self.batch_dates, batch
        )
        self.days = days.read()
        recompute_starts = events.groupBy("cluster_name").agg(
            date_of(F.min("ts")).cast("timestamp_ntz").alias("revised_from")
        )
        self._days_of_batch = self.days.join(recompute_starts, "cluster_name")

    @cached_property
    def clusters(self) -> DataFrame:
        """A materialized DataFrame with the time bounds of each cluster in the batch."""

        def value_before_cutoff(col_name: str) -> Column:
            return when(col("last_ts") < col("revised_from"), col(col_name))

        return materialize(
            self._days_of_batch.groupBy("cluster_name", "revised_from").agg(
                F.min("first_ts").alias("born_at"),
                F.max("last_ts").alias("last_seen_at"),
                F.max(value_before_cutoff("last_ts")).alias("ts_before"),
                coalesce(
                    F.max(value_before_cutoff("last_beat")),
                    F.min(value_before_cutoff("first_ts")),
                ).alias("mark_before"),
            )
        )

    @cached_property
    def dates(self) -> list[date]:
        """The dates from each cluster's `ts_before` (or `revised_from` if null) through its latest event."""
        return collect_dates_since(self.clusters, coalesce("ts_before", "revised_from"))

    def own(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the batch's clusters and add the columns of `clusters`."""
        return lookup_join(df, self.clusters, ["cluster_name"], "inner")

    def revise(
        self,
        table: DatePartitionedTable,
        is_stale: Column,
        updates: DataFrame,
        dates: list[date],
    ) -> None:
        """Replace the rows matching `is_stale` with `updates`. Both sets of rows must fall within `dates`."""
        retained = [
            lookup_join(existing, self.clusters, ["cluster_name"])
            .filter(~coalesce_false(is_stale))
            .select(*updates.columns)
            for existing in table.stored(dates)
        ]
        table.replace(union_by_name(updates, *retained), dates, self.batch)


def collect_dates_since(clusters: DataFrame, start: Column | str) -> list[date]:
    """Collect the dates from `start` through `last_seen_at` for each row of a `RecomputeScope.clusters` DataFrame."""
    return collect_partition_values(
        clusters, explode(sequence(date_of(start), date_of("last_seen_at")))
    )
