"""Storage for intermediate results that tolerates executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from webcorpus.sources.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Falls back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return (
        Location(spark, get_checkpoint_dir(spark))
        .new_temporary_folder("webcorpus")
        .path
    )


class ScratchTable:
    """A temporary, append-only Parquet table on shared storage.

    Materializing rows truncates their lineage and gives the optimizer accurate size statistics for join planning.
    """

    def __init__(self, spark: SparkSession, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.folder = create_scratch_dir(spark)
        self.pieces: list[str] = []

    def add(self, rows: DataFrame) -> DataFrame:
        """Append rows and return a DataFrame that reads only the newly written files."""
        path = f"{self.folder}/{len(self.pieces)}"
        rows.write.parquet(path)
        self.pieces.append(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self) -> DataFrame:
        """Read all appended rows in a single scan."""
        return self.spark.read.schema(self.schema).parquet(*self.pieces)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a new `ScratchTable` and read them back."""
    return ScratchTable(rows.sparkSession, rows.schema).add(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for reuse within a `with` block. Lineage is preserved, so lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
