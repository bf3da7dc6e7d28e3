"""List files matching a pattern, including those that Spark's built-in readers skip.

A pattern is a case-sensitive Hadoop glob such as ``datasets/release_*/*_data.csv``. In addition,
``folder/**/name`` matches the name recursively. A directory path matches the files it contains.
"""

import re
from collections.abc import Iterable, Iterator

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from eralens.storage.locations import Location

_RECURSIVE_GLOB = "/**/"


class UnreadableFileError(OSError):
    """Raised for a matching file that the job would otherwise skip silently."""


class ListedFile:
    """A file listed by the session's Hadoop file system."""

    def __init__(self, fs: object, status: object, in_hidden_folder: bool):
        self._files = fs
        self._status = status
        self._path = status.getPath()
        self.uri: str = self._path.toString()
        name = self.uri.rpartition("/")[2]
        # Spark skips hidden files, and Hadoop parses the text before a colon as a URI scheme.
        self.is_plain = not (in_hidden_folder or _is_hidden(name) or ":" in name)

    def byte_count(self) -> int:
        return self._status.getLen()

    def is_empty(self) -> bool:
        return self.byte_count() == 0

    def modified_millis(self) -> int:
        return self._status.getModificationTime()

    def starts_with(self, prefix: bytes) -> bool:
        stream = self._files.open(self._path)
        try:
            return stream.readNBytes(len(prefix)) == prefix
        finally:
            stream.close()


def list_matching_files(spark: SparkSession, pattern: str) -> list[ListedFile]:
    """List all matching files, including hidden and empty ones."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path_glob, name_glob = _split_glob(pattern)
    hadoop_path = hadoop.Path(path_glob)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    name_filter = hadoop.GlobFilter(name_glob or "*")

    def walk_files(folder: object, is_hidden: bool) -> Iterator[ListedFile]:
        for status in fs.listStatus(folder):
            path = status.getPath()
            if not status.isDirectory():
                if name_filter.accept(path):
                    yield ListedFile(fs, status, is_hidden)
            elif name_glob or "=" in path.getName():
                yield from walk_files(path, is_hidden or _is_hidden(path.getName()))

    try:
        roots = fs.globStatus(hadoop_path) or ()
    except IllegalArgumentException as error:
        raise UnreadableFileError(
            f"only ** can match a name with a colon: {error}"
        ) from error
    return [
        file
        for root in roots
        for file in (
            walk_files(root.getPath(), False)
            if root.isDirectory()
            else [ListedFile(fs, root, False)]
        )
        if not name_glob or root.isDirectory() or name_filter.accept(root.getPath())
    ]


def require_matching_files(spark: SparkSession, pattern: str) -> list[ListedFile]:
    """Like :func:`list_matching_files`, but raise if no file matches.

    This prevents a mistyped path from being treated as an empty dataset.
    """
    if files := list_matching_files(spark, pattern):
        return files
    raise FileNotFoundError(f"no file matches {pattern}")


def require_readable_files(files: Iterable[ListedFile]) -> None:
    """Raise an error listing any files that Spark's readers would skip or fail on."""
    if unreadable_uris := [file.uri for file in files if not file.is_plain]:
        raise UnreadableFileError(
            f"rename these files, which Spark cannot read: {', '.join(unreadable_uris)}"
        )


def load_matching(
    reader: DataFrameReader | DataStreamReader, pattern: str
) -> DataFrame:
    """Load the matching files that Spark can read, using the reader's format."""
    path_glob, name_glob = _split_glob(pattern)
    if name_glob:
        reader = reader.options(recursiveFileLookup=True, pathGlobFilter=name_glob)
    return reader.load(path_glob)


def get_glob_base_dir(spark: SparkSession, pattern: str) -> Location:
    """Return the pattern's deepest parent directory whose path contains no wildcards."""
    literal_prefix = re.match(r"(?:\\.|[^*?\[{\\])*", pattern)[0]
    folder, slash, _ = re.sub(r"\\(.)", r"\1", literal_prefix).rpartition("/")
    return Location(spark, folder + slash or ".")


def _split_glob(pattern: str) -> tuple[str, str]:
    path_glob, _, name_glob = pattern.partition(_RECURSIVE_GLOB)
    if "/" in name_glob:
        raise ValueError(f"only a file name may follow ** in {pattern}")
    return path_glob, name_glob


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")
