"""Minimal Hadoop FileSystem wrapper for the writers. A path's URI scheme selects the file system."""

from __future__ import annotations

import copy
import re

from pyspark.sql import SparkSession


class StoragePath:
    """A path on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = str(location).rstrip("/")
        self._path = self._hadoop_path(self._location)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        child = copy.copy(self)
        child._location = f"{self._location}/{name}"
        child._path = self._hadoop_path(child._location)
        return child

    def absolute(self) -> str:
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths under this directory that match a glob pattern."""
        escaped_location = re.sub(r"([\\*?\[\]{}])", r"\\\1", self._location)
        matches = (
            self._store.globStatus(self._hadoop_path(f"{escaped_location}/{pattern}"))
            or []
        )
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each file directly in this directory."""
        return [status.getLen() for status in self._store.listStatus(self._path)]

    def touch(self) -> None:
        """Create an empty file, which appears atomically on every file system. Fails if it already exists."""
        self._store.create(self._path, False).close()

    def write_line(self, text: str) -> None:
        stream = self._store.create(self._path, True)
        try:
            stream.write(text.encode("ascii"))
        finally:
            stream.close()

    def read_line(self) -> str:
        stream = self._store.open(self._path)
        try:
            return stream.readLine()
        finally:
            stream.close()

    def make_parents(self) -> None:
        self._store.mkdirs(self._path.getParent())

    def overwrite_with_nothing(self) -> None:
        """Truncate this table directory with an empty partitioned write, which leaves no data files."""
        empty_writer = (
            self._spark.range(0, numPartitions=1)
            .selectExpr("id", "id AS part")
            .write.partitionBy("part")
        )
        empty_writer.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self._location)

    def move_to(self, target: StoragePath) -> None:
        """Rename a file or directory. The target's parent must exist."""
        if not self._store.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def discard_staging(self) -> None:
        """Recursively delete a staging directory that the caller has just written."""
        self._store.delete(self._path, True)
