"""Hadoop paths resolved by the Spark session, for file operations that the DataFrame API lacks."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    @property
    def pattern(self) -> str:
        """The URI with glob metacharacters escaped, matching only this location."""
        return escape_glob(self.uri)

    def fresh_child(self, prefix: str) -> Location:
        """Return a child location that is unique across runs and attempts."""
        return self / f"{prefix}{uuid.uuid4().hex}"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def byte_count(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_file = Location(
            self._spark, self._path.getParent().toString()
        ).fresh_child(".draft-")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Raise ``FileExistsError`` rather than overwrite the target."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def temporary_child(self, prefix: str) -> Location:
        """Create an empty temporary subdirectory that is deleted when the application exits."""
        child = self.fresh_child(prefix)
        child.make_folder()
        self._files.deleteOnExit(child._path)
        return child


def require_new_output(spark: SparkSession, *paths: str) -> None:
    """Fail fast if an output path is unspecified or already exists."""
    for path in paths:
        if not path:
            raise ValueError("an output path is required")
        if Location(spark, path).exists():
            raise FileExistsError(f"output path {path} already exists")
