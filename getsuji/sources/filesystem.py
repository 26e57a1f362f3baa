"""Helpers for small metadata files on any file system that Spark can access."""

from __future__ import annotations

from functools import cached_property
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._hadoop_path)

    def absolute(self) -> str:
        """Return the fully qualified path."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def uri(self) -> str:
        """Return the percent-encoded URI, including the scheme, as it appears in Spark's file metadata."""
        return self._fs.makeQualified(self._hadoop_path).toUri().toString()

    def names(self) -> list[str]:
        """Return the sorted non-hidden names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this directory matches a glob pattern."""
        return bool(self._glob(pattern))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._glob(pattern)
        ]

    def read_text(self) -> str:
        """Read this file as UTF-8 text."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str = "") -> None:
        """Atomically create a file in this directory. Raise `FileExistsError` if it already exists."""
        temp_path = self / f".{uuid4().hex}"
        target_path = self / name
        stream = self._fs.create(temp_path._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target_path.exists() or not self._fs.rename(
            temp_path._hadoop_path, target_path._hadoop_path
        ):
            raise FileExistsError(f"another job has already written {target_path.path}")

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._fs.mkdirs(self._hadoop_path)

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Return a unique path inside this directory without creating it."""
        return OwnedFolder(self.spark, f"{self.path}/{prefix}-{uuid4().hex}")

    def _glob(self, pattern: str):
        return self._fs.globStatus((self / pattern)._hadoop_path) or []

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _hadoop_path(self):
        return self._hadoop_class("Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(HadoopPath):
    """A path at or below a unique directory generated by this process. Only these paths may be deleted."""

    def remove(self) -> None:
        """Delete this directory recursively."""
        self._fs.delete(self._hadoop_path, True)

    def publish_as(self, target: HadoopPath) -> None:
        """Atomically rename this completed file to `target`. Readers see either the old or the new content in full."""
        # Use the raw local file system: otherwise the checksum file is renamed separately and briefly mismatches.
        fs = self._fs.getRaw() if self.uri().startswith("file:") else self._fs
        if not fs.rename(self._hadoop_path, target._hadoop_path):
            options = self.spark.sparkContext._gateway.new_array(
                self._hadoop_class("Options$Rename"), 1
            )
            options[0] = self._hadoop_class("Options$Rename").OVERWRITE
            context = self._hadoop_class("FileContext").getFileContext(
                fs.getUri(), fs.getConf()
            )
            context.rename(self._hadoop_path, target._hadoop_path, options)
