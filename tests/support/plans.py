"""Helpers for capturing and inspecting a job's physical plans."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_LABEL_PROPERTY = "tests.recorded_as"


def create_large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session that simulates large inputs by disabling automatic broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, it reflects adaptive query execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(df: DataFrame) -> list[list[str]]:
    """Return the input column names of each shuffle in the plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a simple Parquet read and return the number of rows scanned after data skipping."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written with `save` or `parquet` inside the block."""
    written_dfs = []

    def wrap_write(write: Callable) -> Callable:
        def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            written_dfs.append(writer._df)
            write(writer, *args, **kwargs)

        return record_and_write

    patched_methods = {
        name: wrap_write(getattr(DataFrameWriter, name)) for name in ("save", "parquet")
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        yield written_dfs


class WriteRecorder:
    """Records the physical plan of each write from a labelled thread, including the threads and streams it starts."""

    def __init__(self, spark: SparkSession):
        self.context = spark.sparkContext
        self.plans: dict[str, list[str]] = defaultdict(list)

    def label_thread(self, label: str) -> list[str]:
        """Start recording for the calling thread and return the list that collects its plans."""
        self.context.setLocalProperty(_LABEL_PROPERTY, label)
        return self.plans[label]

    def installed(self) -> AbstractContextManager:
        patched_methods = {
            name: self._recording(getattr(DataFrameWriter, name))
            for name in ("save", "parquet")
        }
        return patch.multiple(DataFrameWriter, **patched_methods)

    def _recording(self, write: Callable) -> Callable:
        def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            if label := self.context.getLocalProperty(_LABEL_PROPERTY):
                self.plans[label].append(get_physical_plan(writer._df))
            write(writer, *args, **kwargs)

        return record_and_write
