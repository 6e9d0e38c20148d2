"""Folder operations on any Hadoop file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

# Output paths created by the current application run. Only this run may delete them.
_OWN_PATHS: set[str] = set()


class Folder:
    """Lists a folder and reads or writes small text files in it, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, in the form Spark uses for file names."""
        return self._files.makeQualified(self._root).toString()

    def arrow_uri(self) -> str:
        """Return a PyArrow-compatible URI, for tasks that open files directly."""
        return re.sub(
            "^s3a:",
            "s3:",
            self._files.makeQualified(self._root).toUri().toASCIIString(),
        )

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def mark_as_own(self) -> None:
        """Record that the current run created this folder."""
        _OWN_PATHS.add(self.path)

    def mark_inside_as_own(self, names: Iterable[str]) -> None:
        """Record that the current run created these child files or folders."""
        _OWN_PATHS.update(f"{self.path}/{name}" for name in names)

    def remove_if_own(self) -> None:
        """Delete this folder or file only if the current run created it."""
        if self.path in _OWN_PATHS:
            _OWN_PATHS.discard(self.path)
            self._files.delete(self._root, True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._to_path(self._root, f".{uuid.uuid4().hex}")
        final_path = self._to_path(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, final_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
