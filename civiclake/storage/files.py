"""Small text file I/O and directory listings on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. File names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(path)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(root)
        self.path: str = self._root.toString()
        # Use the raw file system locally, as manual edits would invalidate Hadoop's checksum files.
        is_local = self.path.startswith("file:")
        self._texts = self._system.getRawFileSystem() if is_local else self._system

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob pattern, in sorted order."""
        return [self._name(status) for status in self._matches(pattern)]

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a file."""
        stream = self._texts.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.pending"
        stream = self._texts.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a temporary file to its final name, failing if the target already exists."""
        target = self._child(name)
        if self._system.exists(target) or not self._system.rename(
            self._child(temp_name), target
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create a randomly named subdirectory, yield its path and delete it on exit."""
        temp_dir = self._child(f"temporary-{uuid4().hex}")
        self._system.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._child(pattern)) or []

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")
