"""Folder and small-file utilities built on the Hadoop FileSystem API, using Spark's configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and valid in paths and SQL identifiers."""
    return f"w{uuid.uuid4().hex[:16]}"


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        """Rename the folder. The destination must be on the same file system and must not exist."""
        if not self._fs.rename(self._path, self._to_path(path)):
            raise OSError(f"cannot move {self.uri()} to {path}")

    def child_until_exit(self) -> str:
        """Create a temporary sub-folder that is deleted when the application exits."""
        child = self._fs.makeQualified(
            self._to_path(self._path, f"tillworks-{generate_unique_name()}")
        )
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield a temporary sub-folder, deleted when the block completes or, if it raises, at application exit."""
        location = self.child_until_exit()
        yield location
        child = self._to_path(location)
        self._fs.delete(child, True)
        self._fs.cancelDeleteOnExit(child)

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Atomically write a new text file. Raise ``FileExistsError`` if it already exists."""
        target = self._to_path(self._path, name)
        temp_path = self._to_path(target.getParent(), f".{generate_unique_name()}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, target):
            raise FileExistsError(target.toString())


class OwnedPaths:
    """Tracks the files and folders that a writer created in this run and restricts deletion to those paths."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def note(self, path: str) -> str:
        self._made.add(path)
        return path

    def remove(self, paths: Iterable[str]) -> None:
        """Delete the given paths, skipping any that are not tracked."""
        for path in self._made.intersection(paths):
            entry = Folder(self._spark, path)
            entry._fs.delete(entry._path, True)
            self._made.discard(path)
