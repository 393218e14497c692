"""Manage paths and small control files on shared storage through Spark's Hadoop file systems."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on any Hadoop-compatible file system. Methods accept and return names relative to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(root))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = self._fs.makeQualified(path).toString().rstrip("/")

    @property
    def uri(self) -> str:
        """``root`` in the URI format that Spark uses for ``_metadata.file_path``."""
        return self._hadoop_path(self.root).toUri().toString()

    def path(self, name: str) -> str:
        """Return the full path of ``name`` for Spark's readers and writers."""
        return f"{self.root}/{name}"

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names that match ``pattern``."""
        return sorted(name for name, _ in self._matches(pattern))

    def modification_times(self, pattern: str) -> dict[str, int]:
        """Map each name that matches ``pattern`` to its modification time in epoch milliseconds."""
        return {
            name: status.getModificationTime()
            for name, status in self._matches(pattern)
        }

    def _matches(self, pattern: str) -> Iterator[tuple]:
        for status in self._fs.globStatus(self._resolve(pattern)) or ():
            yield status.getPath().toString().removeprefix(f"{self.root}/"), status

    def make(self, name: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._resolve(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
        target = self._resolve(new_name)
        if self._fs.exists(target):
            raise FileExistsError(self.path(new_name))
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._resolve(name), target):
            raise OSError(f"cannot rename {self.path(name)} to {self.path(new_name)}")

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        with closing(self._fs.create(self._resolve(temp_name), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_name, name)

    @contextmanager
    def scratch(self, parent: str) -> Iterator[str]:
        """Create a temporary folder under ``parent`` that is deleted on success and kept on error."""
        name = f"{parent}/{uuid4().hex}"
        self.make(name)
        yield name
        self._fs.delete(self._resolve(name), True)
