"""Read and write small metadata files alongside the tables, using the same Hadoop file system as Spark."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def full_path(self) -> str:
        """The fully qualified path, including scheme and host, in the form Spark reports for file paths."""
        return self._fs.makeQualified(self._root).toString()

    @property
    def path(self) -> str:
        """The absolute path, without scheme and host."""
        return self._fs.makeQualified(self._root).toUri().getPath()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._root)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        return (
            sorted(
                entry.getPath().getName() for entry in self._fs.listStatus(self._root)
            )
            if self.exists()
            else []
        )

    def read_text(self, name: str) -> str | None:
        """Return the contents of a file, or None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a file, overwriting it if it exists."""
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        if self.has(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(
                f"{self._child(name).toString()} was written by another job"
            )

    def _child(self, name: str):
        return self._path_type(self._root, name)


class VersionedRecord:
    """A small JSON object that is updated atomically. Each version is stored as an immutable, numbered file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._known = 0

    @property
    def version(self) -> int:
        """The latest version, or 0 if there is none. Exponential search keeps the number of file checks logarithmic."""
        latest, step = self._known, 1
        while step:
            if self._folder.has(f"{latest + step}.json"):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        self._known = latest
        return latest

    def read(self, version: int | None = None) -> dict:
        """Read the given version, defaulting to the latest. Version 0 is empty."""
        version = self.version if version is None else version
        return json.loads(self._folder.read_text(f"{version}.json")) if version else {}

    def write(self, version: int, content: dict) -> None:
        """Write the next version. Raise ``FileExistsError`` if a concurrent writer has already created it."""
        self._folder.create_text(f"{version}.json", json.dumps(content))
