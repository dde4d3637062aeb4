"""Append-only tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from webcorpus.functions.times import date_of
from webcorpus.sources.outputs import repartition_for_write
from webcorpus.sources.versioned import Batch, VersionedTable, partition_value

EVENT_DATE = "event_date"
MAX_WRITES_PER_PARTITION = 32


@dataclass(frozen=True)
class AppendLog:
    """An append-only table, partitioned by time, with each file sorted by an id column."""

    table: VersionedTable
    partition_name: str
    partition: Column
    id_column: str
    max_writes: int = MAX_WRITES_PER_PARTITION

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append a batch unless it was already applied. Afterwards `table.read_last_write` returns only its rows."""
        if not self.table.has_applied(batch):
            self._compact()
            keyed_df = df.withColumn(self.partition_name, self.partition)
            self.table.append(self._arranged(keyed_df), [self.partition_name], batch)

    def _compact(self) -> None:
        """Compact the partitions that have accumulated at least `max_writes` writes."""
        partitions = self.table.version.partitions
        to_compact = [
            partition_value(name)
            for name, writes in partitions.items()
            if len(writes) >= self.max_writes
        ]
        if to_compact:
            self.table.replace_partitions(
                self._arranged(self.table.read(to_compact)), [self.partition_name]
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return repartition_for_write(df, [self.partition_name], [self.id_column])


class EventLog:
    """A deduplicated event log, partitioned by date.

    Duplicate events have the same timestamp and id, so a batch is checked only against its own date partitions, and
    within those only against the row groups that overlap its id range.
    """

    def __init__(
        self, table: VersionedTable, max_writes_per_date: int = MAX_WRITES_PER_PARTITION
    ):
        self.table = table
        self._log = AppendLog(
            table, EVENT_DATE, date_of("ts"), "event_id", max_writes_per_date
        )

    def unseen(self, events: DataFrame) -> DataFrame:
        """Return the distinct events that are not yet in the log."""
        if not self.table.exists():
            return events.distinct()
        dates, min_id, max_id = events.agg(
            collect_set(date_of("ts")), F.min("event_id"), F.max("event_id")
        ).first()
        existing_events = self.table.read(dates).filter(
            col("event_id").between(min_id, max_id)
        )
        return (
            events.distinct()
            .join(existing_events, "event_id", "left_anti")
            .select(*events.columns)
        )

    def append(self, new_events: DataFrame, batch: Batch) -> None:
        """Append events already deduplicated by `unseen`. Afterwards `table.read_last_write` returns only those."""
        self._log.append(new_events, batch)

    def add(self, events: DataFrame, batch: Batch) -> None:
        """Deduplicate events against the log and append the new ones."""
        self.append(self.unseen(events), batch)
