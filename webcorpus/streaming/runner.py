"""Helpers for running streaming queries.

Each job stores its checkpoint alongside its tables, under the name of its result table. Rerunning it with the same
`output` resumes from that checkpoint.
"""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from webcorpus.sources.filesystem import Location
from webcorpus.sources.outputs import Outputs
from webcorpus.sources.versioned import Batch, create_empty_dataframe

BatchHandler = Callable[[DataFrame, Batch], None]

_QUERY_ID_KEY = "sql.streaming.queryId"
# PySpark's setup for the first `foreachBatch` is not thread-safe, and streams are often started concurrently.
_REGISTRATION_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    By default a job processes all available files and returns. If `every` is set, for example to `"5 minutes"`, it
    polls for new files at that interval until it is stopped.
    """

    files_per_batch: int = 1000
    every: str | None = None


def _start_and_await_query(
    table_name: str, writer: DataStreamWriter, outputs: Outputs, trigger: TriggerConfig
) -> None:
    """Start a streaming query from its checkpoint and wait for it to terminate."""
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", outputs.path(f"stream_checkpoints/{table_name}")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    table_name: str,
    stream: DataFrame,
    handler: BatchHandler,
    outputs: Outputs,
    trigger: TriggerConfig,
) -> None:
    """Call `handler` on each micro-batch, passing a `Batch` identifier that makes table writes idempotent on replay."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint. A new checkpoint restarts batch IDs at 0 under a new writer ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_KEY)
        handler(batch_df, Batch(query_id or table_name, batch_id))

    with _REGISTRATION_LOCK:
        writer = stream.writeStream.foreachBatch(process_batch)
    _start_and_await_query(table_name, writer, outputs, trigger)


def append_to_folder(
    table_name: str, stream: DataFrame, outputs: Outputs, trigger: TriggerConfig
) -> DataFrame:
    """Append a stream to a Parquet folder with exactly-once semantics and return the folder's full contents."""
    spark = outputs.spark
    folder = outputs.path(table_name)
    _start_and_await_query(
        table_name,
        stream.writeStream.format("parquet").option("path", folder),
        outputs,
        trigger,
    )
    if not Location(spark, folder).names():
        return create_empty_dataframe(spark, stream.schema)
    return spark.read.schema(stream.schema).parquet(folder)
