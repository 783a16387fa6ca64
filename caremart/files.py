"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system configured for the session. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._at("").getFileSystem(hadoop_conf)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._files.getFileStatus(self._at(name)).isFile()

    def size(self, name: str = "") -> int:
        """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._at(name)).getLength()
            if self.exists(name)
            else 0
        )

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. The target must not already exist."""
        target = self._at(name)
        temp_path = self._hadoop_path(target.getParent(), f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by another process")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise OSError(f"{self.path}/{name} could not be renamed to {new_name}")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a temporary subdirectory, yield its path and delete it on exit."""
        name = f"temporary-{uuid4().hex}"
        self._files.mkdirs(self._at(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._at(pattern)) or ()
