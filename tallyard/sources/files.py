"""Metadata and small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def names(self, pattern: str) -> Iterator[str]:
        """List the names matching a glob under this folder in reverse order; empty if it is missing."""
        statuses = self._system.globStatus(self._path.suffix(f"/{pattern}")) or ()
        return (status.getPath().getName() for status in reversed(statuses))

    def exists(self) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file containing the given text."""
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create a small file atomically, so that readers never see partial content."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self.uri} was created by another writer")


class ScratchFolder(Location):
    """A uniquely named temporary folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/tallyard-{uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder now instead of on exit."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
