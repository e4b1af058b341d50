"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the session's Hadoop file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified URI, as the catalog resolves relative paths against the warehouse."""
        return self._fs.makeQualified(self._at()).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or the total size of a folder's contents."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def has_match(self, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._at(pattern)))

    def matches(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching the glob ``pattern``."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._at(pattern)) or []
        ]

    def move(self, name: str, new_name: str) -> None:
        """Rename a path within the folder without overwriting the destination."""
        self._fs.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"Could not move {self.path}/{name} to {new_name}")

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class ManagedFolder(HadoopFolder):
    """A new, uniquely named folder under ``parent``. The library only deletes folders of this type."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "shelfrank"):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._fs.mkdirs(self._at())

    def remove(self) -> None:
        self._fs.delete(self._at(), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._at())


def require_path(spark: SparkSession, path: str) -> HadoopFolder:
    """Return a ``HadoopFolder`` for ``path``, raising ``FileNotFoundError`` if it does not exist."""
    folder = HadoopFolder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"Input not found: {path}")
    return folder
