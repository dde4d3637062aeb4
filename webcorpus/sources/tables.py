"""Readers for input tables, stored at `<data_dir>/<name>.parquet` as a single file or a directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from webcorpus.session import configure_session
from webcorpus.sources.filesystem import Location
from webcorpus.sources.schemas import SCHEMAS

# Spark's minimum split size is 4 MiB, but parsing just 256 KiB is enough work to justify a task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10


class SchemaMismatchError(ValueError):
    """Raised when a table's stored columns or types differ from its declared schema."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def get_table_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of an input table's files. Jobs use it to choose output file and partition counts."""
    return Location(spark, get_table_path(data_dir, name)).total_bytes()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(get_table_path(data_dir, name))
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but repartition small tables to parallelize CPU-bound parsing."""
    return repartition_if_small(
        read_table(spark, data_dir, name), get_table_size_bytes(spark, data_dir, name)
    )


def repartition_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition a table that has too few input splits to use all cores. Larger tables are not shuffled."""
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > size_bytes // _MIN_SPLIT_BYTES + 1
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a streaming file source with its declared schema."""
    path = get_table_path(data_dir, name)
    if not Location(spark, path).is_folder():
        # The streaming file source accepts a directory or a glob, but not a single file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        configure_session(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise `SchemaMismatchError` unless the table has the declared columns and types, in any order."""
    actual = set(spark.read.parquet(get_table_path(data_dir, name)).dtypes)
    expected = set(read_table(spark, data_dir, name).dtypes)
    if actual != expected:
        raise SchemaMismatchError(
            f"{name} lacks {sorted(expected - actual)} and has {sorted(actual - expected)}"
        )


def register_tables(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] = tuple(SCHEMAS),
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Register input tables for use in `spark.sql` and return the registered DataFrames by name.

    Tables become temporary views or, if `database` is set, external tables shared by all users of the catalog. Tables
    that already exist in the database are left unchanged. If any table fails schema validation, none is registered.
    """
    sql_names = {name: f"{database}.{name}" if database else name for name in names}
    for name in sql_names:
        check_schema(spark, data_dir, name)
    for name, sql_name in sql_names.items():
        df = read_table(spark, data_dir, name)
        if not database:
            df.createOrReplaceTempView(sql_name)
        elif not spark.catalog.tableExists(sql_name):
            path = Location(spark, get_table_path(data_dir, name)).qualified()
            spark.catalog.createTable(sql_name, path, "parquet", df.schema)
    return {name: spark.table(sql_name) for name, sql_name in sql_names.items()}
