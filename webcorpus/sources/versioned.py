"""Atomic, versioned writes of Spark output.

Spark's `overwrite` mode clears a folder before writing to it, so a concurrent read or a crash can expose partial data.
Here every write goes to a new folder and is then committed by creating a JSON manifest that lists the active folders:

    <table>/write=<id>/<partition folders>/part-....parquet
    <table>/_versions/00000001.json

No data is overwritten, so earlier versions stay readable. A table supports one writer at a time.

If the Spark setting `spark.webcorpus.keepVersions` is set to N, a writer deletes its own versions that are older than
the latest N, so a long-running stream does not accumulate them. Data written by earlier runs is never deleted;
`unused_folders` lists the folders that are no longer referenced.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from webcorpus.sources.filesystem import Location
from webcorpus.sources.schemas import CSV_DIALECT

# Data to write: one DataFrame, or several with the same schema that are written sequentially.
DataFrames = DataFrame | Sequence[DataFrame]

PARQUET = "parquet"
FORMAT_OPTIONS = {PARQUET: {}, "csv": {**CSV_DIALECT, "header": "true"}}

KEEP_VERSIONS_KEY = "spark.webcorpus.keepVersions"

_UNPARTITIONED = ""
# Record the latest version in a hint file at this interval, so opening a table does not have to list all versions.
_HINT_EVERY = 32


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a version after this writer read the table."""


class Batch(NamedTuple):
    """A writer ID and an increasing batch number. A table tracks each writer's last committed batch."""

    writer: str
    number: int


@dataclass(frozen=True)
class VersionManifest:
    """Metadata for one table version, stored as JSON.

    `partitions` maps each top-level partition to the write folders that contain its rows. `batches` maps each writer
    to its last batch number, and `batch_versions` to the version that committed that batch.
    """

    number: int = 0
    file_format: str = PARQUET
    schema: dict = field(default_factory=dict)
    last_write: str = ""
    partitions: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    batch_versions: dict[str, int] = field(default_factory=dict)
    layout: dict[str, int] = field(default_factory=dict)

    def writes(self) -> set[str]:
        """Return the write folders referenced by this version."""
        return {write for writes in self.partitions.values() for write in writes}


class _StagedWrite(NamedTuple):
    """A write folder that is complete but not yet committed."""

    name: str
    partitions: list[str]
    schema: StructType
    file_format: str


def partition_value(folder_name: str) -> str:
    """Extract the value from a partition folder name, such as `3` from `bucket=3`."""
    return folder_name.partition("=")[2]


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(
            *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
        .limit(0)
    )


class VersionedTable:
    """A table snapshot: by default the latest version when opened, then the last one committed by this instance.

    Partitions are identified by the values of the first partition column: integers, dates or simple strings.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.location = Location(spark, path)
        number = self._newest_number() if version is None else version
        self.version = self._read_version(number) if number else VersionManifest()
        self.layout = dict(self.version.layout)
        self._own_versions: list[int] = []
        self._own_writes: set[str] = set()

    def settle(self, setting: str, default: int) -> int:
        """Return a layout setting, such as a bucket count, initializing it to `default` only if it is not yet set."""
        return self.layout.setdefault(setting, default)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version.number > 0

    def last_batch(self, writer: str) -> int | None:
        """Return the writer's last committed batch number, or None if there is none."""
        return self.version.batches.get(writer)

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether the batch is already committed and must be skipped on replay."""
        last_committed = self.last_batch(batch.writer) if batch else None
        return last_committed is not None and batch.number <= last_committed

    def as_after(self, batch: Batch) -> "VersionedTable":
        """Return the snapshot as of the writer's last batch, or the current snapshot if that version has expired."""
        number = self.version.batch_versions.get(batch.writer, self.version.number)
        if number == self.version.number or not self._version_file(number).exists():
            return self
        return VersionedTable(self.spark, self.location.path, number)

    def folders(self, partitions: Iterable[object] | None = None) -> list[str]:
        """List the data folders of the table or the given partitions, for tools that read the files directly."""
        partition_filter = None if partitions is None else set(map(str, partitions))
        return [
            f"{self.location.path}/{write}/{partition}"
            for partition, writes in self.version.partitions.items()
            if partition_filter is None
            or partition_value(partition) in partition_filter
            for write in writes
        ]

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the write folders not referenced by the latest `keep_versions` versions.

        They are safe to delete only when no older version is being read and no write is in progress.
        """
        referenced_writes = self._writes_of_last(keep_versions)
        writes = (name for name in self.location.names() if name.startswith("write="))
        return [
            f"{self.location.path}/{write}"
            for write in writes
            if write not in referenced_writes
        ]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table or the given partitions. Other partitions are pruned before file listing."""
        return self._load(self.folders(partitions))

    def last_written_partitions(self) -> list[str]:
        """Return the values of the partitions this version wrote to."""
        version = self.version
        return [
            partition_value(name)
            for name, writes in version.partitions.items()
            if version.last_write in writes
        ]

    def read_last_write(self) -> DataFrame:
        """Read only the rows written by this version."""
        return self._load(
            [
                folder
                for folder in self.folders()
                if f"/{self.version.last_write}/" in folder
            ]
        )

    def replace(
        self,
        data: DataFrames,
        partition_by: Sequence[str] = (),
        batch: Batch | None = None,
        file_format: str = PARQUET,
    ) -> None:
        """Overwrite the table with `data`. Like all writes, this is a no-op if `batch` is already committed."""
        if not self.has_applied(batch):
            self._commit(self._write(data, partition_by, file_format), {}, batch)

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        batch: Batch | None = None,
    ) -> None:
        """Append `df` to the table."""
        if not self.has_applied(batch):
            self._commit(self._write(df, partition_by), self.version.partitions, batch)

    def replace_partitions(
        self,
        data: DataFrames,
        partition_by: Sequence[str],
        emptied: Iterable = (),
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the partitions present in `data` and drop any others listed in `emptied`. Keep the rest."""
        if not self.has_applied(batch):
            write = self._write(data, partition_by)
            self._commit(write, self._untouched_by(write, emptied), batch)

    def _write(
        self, data: DataFrames, partition_by: Sequence[str], file_format: str = PARQUET
    ) -> _StagedWrite:
        name = f"write=v{self.version.number + 1}-{uuid.uuid4().hex[:12]}"
        folder = self.location / name
        dfs = [data] if isinstance(data, DataFrame) else data
        for df in dfs:
            df.write.save(
                folder.path,
                file_format,
                "append",
                list(partition_by),
                **FORMAT_OPTIONS[file_format],
            )
        return _StagedWrite(
            name,
            folder.names() if partition_by else [_UNPARTITIONED],
            dfs[0].schema,
            file_format,
        )

    def _untouched_by(
        self, write: _StagedWrite, emptied: Iterable
    ) -> dict[str, list[str]]:
        affected = {*map(partition_value, write.partitions), *map(str, emptied)}
        return {
            name: writes
            for name, writes in self.version.partitions.items()
            if partition_value(name) not in affected
        }

    def _commit(
        self,
        write: _StagedWrite,
        retained: Mapping[str, list[str]],
        batch: Batch | None,
    ) -> None:
        """Create the next version's manifest from the `retained` partitions and the staged write."""
        number = self.version.number + 1
        version = VersionManifest(
            number=number,
            file_format=write.file_format,
            schema=write.schema.jsonValue(),
            last_write=write.name,
            partitions={
                **retained,
                **{
                    name: [*retained.get(name, []), write.name]
                    for name in write.partitions
                },
            },
            batches={
                **self.version.batches,
                **({batch.writer: batch.number} if batch else {}),
            },
            batch_versions={
                **self.version.batch_versions,
                **({batch.writer: number} if batch else {}),
            },
            layout=dict(self.layout),
        )
        try:
            self._version_file(version.number).create(json.dumps(asdict(version)))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location.path} already has a version {version.number}"
            ) from error
        self.version = version
        if number % _HINT_EVERY == 0:
            self._hint_file().write_text(str(number))
        if keep_versions := self.spark.conf.get(KEEP_VERSIONS_KEY, None):
            self._own_versions.append(number)
            self._own_writes.add(write.name)
            self._clear_own(max(int(keep_versions), 2))

    def _clear_own(self, keep_versions: int) -> None:
        """Delete this instance's expired manifests and unreferenced writes. Retention includes the previous version."""
        while self._own_versions[0] <= self.version.number - keep_versions:
            self._version_file(self._own_versions.pop(0)).discard()
        for write in self._own_writes - self._writes_of_last(keep_versions):
            (self.location / write).discard()
            self._own_writes.remove(write)

    def _writes_of_last(self, num_versions: int) -> set[str]:
        prior_versions = range(
            max(self.version.number - num_versions + 1, 1), self.version.number
        )
        manifests = (
            self._read_version(number)
            for number in prior_versions
            if self._version_file(number).exists()
        )
        return self.version.writes().union(
            *(manifest.writes() for manifest in manifests)
        )

    def _load(self, folders: list[str]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"no version of {self.location.path} has been published"
            )
        schema = StructType.fromJson(self.version.schema)
        if not folders:
            return self.spark.read.schema(schema).parquet()
        file_format = self.version.file_format
        options = {"basePath": self.location.path, **FORMAT_OPTIONS[file_format]}
        return self.spark.read.load(folders, file_format, schema, **options).select(
            *schema.names
        )

    def _version_file(self, number: int) -> Location:
        return self.location / f"_versions/{number:08d}.json"

    def _hint_file(self) -> Location:
        return self.location / "_versions/_recent"

    def _read_version(self, number: int) -> VersionManifest:
        return VersionManifest(**json.loads(self._version_file(number).read_text()))

    def _newest_number(self) -> int:
        hint = self._hint_file()
        text = hint.read_text() if hint.exists() else ""
        if text.isdigit() and self._version_file(int(text)).exists():
            return next(
                number
                for number in count(int(text))
                if not self._version_file(number + 1).exists()
            )
        return max(
            (
                int(name.removesuffix(".json"))
                for name in (self.location / "_versions").names()
            ),
            default=0,
        )
