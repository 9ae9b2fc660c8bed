"""Utilities for small metadata files on any Hadoop-compatible file system."""

import json
import re
from bisect import bisect_left
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def count_bytes(self) -> int:
        """Return the total size of this file or directory tree, or 0 if it doesn't exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def count_folders(self) -> int:
        """Count subdirectories recursively."""
        return self._files.getContentSummary(self._path).getDirectoryCount() - 1

    def hidden_folders(self) -> list[str]:
        """Recursively list subdirectories that Spark ignores (names starting with `_` or `.`)."""
        hidden_dirs = []
        pattern = escape_glob(self.qualified())
        while self._matches(f"{pattern}/*"):
            statuses = self._matches(f"{pattern}/[_.]*")
            hidden_dirs += [
                status.getPath().toString()
                for status in statuses
                if status.isDirectory()
            ]
            pattern += "/*"
        return hidden_dirs

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self.qualified()} was written by another job")

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(Location(self._spark, pattern)._path) or ()


class TemporaryFolder(Location):
    """A uniquely named temporary directory, deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/fraudloom-{uuid4().hex}"
        super().__init__(spark, self.path)
        self.create_folder()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class VersionedDocument:
    """A small, single-writer JSON document stored as one numbered file per version."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.version = self._latest_version()
        self.content = (
            json.loads(self._file(self.version).read_text()) if self.version else {}
        )

    def save(self, content: dict) -> None:
        """Write the next version. Fails if another writer has saved since this was opened."""
        self._file(self.version + 1).create_text(json.dumps(content))
        self.version += 1
        self.content = content

    def create_if_absent(self) -> None:
        """Write an empty version 0 if no version exists, for readers that require a file."""
        if not self.version and not self._file(0).exists():
            self._file(0).create_text("{}")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, to avoid listing thousands of files.

        This relies on version numbers being contiguous.
        """
        low, high = 0, 1
        while self._file(high).exists():
            low, high = high, 2 * high
        candidates = range(low + 1, high)
        return low + bisect_left(
            candidates, True, key=lambda v: not self._file(v).exists()
        )

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder}/{version:010d}.json")
