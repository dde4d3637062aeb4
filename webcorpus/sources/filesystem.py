"""Small-file I/O and directory listing for any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, in the form Spark reports file paths."""
        return self._fs.makeQualified(self._path).toString()

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self._fs.isDirectory(self._path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def total_bytes(self) -> int:
        """Return the size of this file, or the recursive size of this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file. This is not atomic, so readers may see a partial write."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create a small file atomically. Raises `FileExistsError` if it already exists.

        Concurrent writers are detected only on file systems where rename is atomic and never overwrites, such as HDFS.
        """
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
        )
        temp_file.write_text(text)
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            temp_file.discard()
            raise FileExistsError(self.path)

    def discard(self) -> None:
        """Recursively delete this path. Use only for files and directories created by the current run."""
        self._fs.delete(self._path, True)

    def new_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir
