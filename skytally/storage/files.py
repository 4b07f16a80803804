"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory path, which need not exist yet. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._hadoop_path(self.path))

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._hadoop_path(self.path))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        matches = (
            self._files.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file to record that a step is complete."""
        self._files.createNewFile(self._at(name))

    def write_lines(self, name: str, lines: Sequence[str]) -> None:
        """Write a small text file atomically by renaming a temporary file."""
        with closing(self._files.create(self._at(f"{name}.draft"))) as stream:
            stream.write("".join(f"{line}\n" for line in lines).encode())
        self.move(f"{name}.draft", name)

    def read_lines(self, name: str) -> list[str]:
        """Read the lines of a small text file."""
        with closing(self._files.open(self._at(name))) as stream:
            return stream.readAllBytes().decode().splitlines()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file, creating parent directories as needed."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._at(name), target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")


class ScratchFolder(Folder):
    """A temporary subdirectory with a random name. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid.uuid4().hex
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._hadoop_path(self.path), True)
