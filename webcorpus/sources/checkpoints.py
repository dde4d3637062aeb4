"""Checkpoint logging for multi-stage jobs."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from webcorpus.sources.filesystem import Location
from webcorpus.sources.schemas import FAILED, RUNNING, SCHEMAS, SUCCEEDED


class CheckpointLog:
    """A directory-backed log with one small JSON file per stage state transition."""

    def __init__(self, spark: SparkSession, path: str, execution_id: int):
        self.folder = Location(spark, path)
        self.execution_id = execution_id
        self.records = [
            json.loads((self.folder / name).read_text()) for name in self.folder.names()
        ]

    def success(self, stage: str) -> dict | None:
        """Return the stage's success record, or None if it has not succeeded."""
        return next(
            (
                record
                for record in self.records
                if (record["stage"], record["status"]) == (stage, SUCCEEDED)
            ),
            None,
        )

    @contextmanager
    def stage(self, stage: str) -> Iterator[dict]:
        """Record a stage's start and outcome. Entries added to the yielded dict are saved in the success record."""
        details: dict = {}
        self._record(stage, RUNNING)
        try:
            yield details
        except Exception as error:
            self._record(stage, FAILED, error_text=str(error))
            raise
        self._record(stage, SUCCEEDED, **details)

    def read(self) -> DataFrame:
        """Read the records as a DataFrame with the `stage_checkpoints` schema."""
        return self.folder.spark.read.schema(SCHEMAS["stage_checkpoints"]).json(
            self.folder.path
        )

    def _record(self, stage: str, status: str, **details: object) -> None:
        checkpoint_id = len(self.records) + 1
        record = {
            "checkpoint_id": checkpoint_id,
            "execution_id": self.execution_id,
            "stage": stage,
            "status": status,
            "recorded_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
            **details,
        }
        (self.folder / f"{checkpoint_id:06d}.json").create(json.dumps(record))
        self.records.append(record)
