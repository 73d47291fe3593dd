"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def matches(self, pattern: str) -> Iterator[str]:
        """Yield the paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern))
        for index in range(0 if statuses is None else len(statuses)):
            yield statuses[index].getPath().toString()

    def first_match(self, pattern: str) -> str | None:
        return next(self.matches(pattern), None)

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty marker file and any missing parent directories."""
        self._system.create(self._path(path), True).close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        if not self.is_file(path):
            raise FileNotFoundError(path)
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def own_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a new temporary directory that is deleted on success and kept for recovery on failure."""
        temp_dir = f"{parent_dir}/{uuid4().hex}"
        self.make_folder(temp_dir)
        yield temp_dir
        self._system.delete(self._path(temp_dir), True)
