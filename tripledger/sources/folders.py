"""A thin wrapper over the Hadoop FileSystem API, for any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from os import PathLike

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        sc = spark.sparkContext
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def locate(self, name: str) -> str:
        """Resolve ``name`` to a fully qualified path. Paths that are already qualified are returned unchanged."""
        return name if ":/" in name else f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._path(name))

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def make(self, name: str = "") -> None:
        """Create a subdirectory (by default, this directory itself) if it does not exist."""
        self._fs.mkdirs(self._path(name))

    def make_transient(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = self.locate(f"{prefix}-{uuid.uuid4().hex}")
        self.make(path)
        self._fs.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        path = self.make_transient(prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)
            self._fs.cancelDeleteOnExit(self._path(path))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        if self.exists(new_name):
            raise FileExistsError(self.locate(new_name))
        if not self._fs.rename(self._path(name), self._path(new_name)):
            raise OSError(
                f"cannot rename {self.locate(name)} to {self.locate(new_name)}"
            )

    def _path(self, name: str):
        return self._new_path(self.locate(name))
