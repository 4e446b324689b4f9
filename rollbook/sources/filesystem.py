"""Folder listing and small marker file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, for readers that expand patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        folder_path = self._hadoop_path(str(path))
        self._file_system = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = (
            self._file_system.makeQualified(folder_path).toString().rstrip("/")
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        statuses = self._file_system.globStatus(
            self._hadoop_path(f"{escape_glob(self.uri)}/{pattern}")
        )
        return sorted(
            status.getPath().toString()[len(self.uri) + 1 :]
            for status in statuses or []
        )

    def exists(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._file_system.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._file_system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        if self.exists(name):
            raise FileExistsError(f"{self.uri}/{name}")
        target_path = self._child(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name}")

    def create_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._child(name))
        self._file_system.deleteOnExit(self._child(name))
        return f"{self.uri}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder that is deleted when the context exits."""
        temp_uri = self.create_temporary(prefix)
        try:
            yield temp_uri
        finally:
            self._file_system.delete(self._hadoop_path(temp_uri), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")
