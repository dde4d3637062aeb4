"""Helpers for building, writing and reading input tables as plain Python rows."""

import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from webcorpus.sources.schemas import SCHEMAS

START_TIME = datetime(2025, 3, 3)


def at(**offset: float) -> datetime:
    """Return `START_TIME` (midnight on a Monday) plus the given offset."""
    return START_TIME + timedelta(**offset)


def sample_dir(scale: str) -> str:
    """Return the directory of the generated sample tables for a scale factor, such as `sf0.01`."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@cache
def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or an input table name; missing columns are null."""
    ddl = SCHEMAS.get(schema, schema)
    columns = arrow_schema(ddl).names
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema(ddl)), ddl)


def _add_file(data_dir: Path, name: str, rows: Sequence[Mapping]) -> None:
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".draft"
    pq.write_table(
        pa.Table.from_pylist(list(rows), arrow_schema(SCHEMAS[name])), temp_path
    )
    # Streaming sources read files in modification time order and must not see a partially written file.
    os.utime(temp_path, (1_740_000_000 + part_number,) * 2)
    temp_path.rename(table_dir / f"part-{part_number:03d}.parquet")


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Append a Parquet file to each given input table, and create any other missing tables empty."""
    for name in SCHEMAS:
        if name in tables or not (data_dir / f"{name}.parquet").exists():
            _add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def generate_tables(
    generators: Iterable[Callable[[Random], list[dict]]], seed: int = 0
) -> dict[str, list[dict]]:
    """Return each generator's rows, keyed by its function name. Output is deterministic for a given seed."""
    return {
        generator.__name__: generator(Random(f"{generator.__name__}-{seed}"))
        for generator in generators
    }


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def group_rows(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


class Tables:
    """Reads the input tables in a directory without Spark."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> list[dict]:
        return self.arrow(name).to_pylist()

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.data_dir}/{name}.parquet")

    def query(self, sql: str) -> pa.Table:
        """Run a DuckDB query with each input table registered under its name."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.register(name, self.arrow(name))
            return connection.sql(sql).to_arrow_table()

    def once(self, name: str) -> list[dict]:
        """Return a table's rows, deduplicated using the first column as the primary key."""
        return list({next(iter(row.values())): row for row in self[name]}.values())
