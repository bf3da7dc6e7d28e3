"""Validate zip archives and read the lines of their data files.

An archive is a DataFrame row with an ``archive_id`` and the file's content in ``zip_bytes``. Spark
distributes archives across tasks, and each task decompresses members as a stream, so memory use
does not depend on their uncompressed size.
"""

import io
import logging
import lzma
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    regexp_extract,
    timestamp_millis,
    unix_millis,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from eralens.plans.limits import get_shuffle_partitions
from eralens.schema import DATA_FILE_SUFFIX, EXAMPLE_FILE_PREFIX
from eralens.sources.chunks import (
    CHUNK_SCHEMA,
    batch_chunk_rows,
    iter_line_chunks,
    explode_chunks,
)
from eralens.sources.listing import (
    get_glob_base_dir,
    load_matching,
    require_readable_files,
    require_matching_files,
)
from eralens.sources.text import relative_file_path
from eralens.storage.locations import Location
from eralens.storage.task_files import open_file_system

log = logging.getLogger(__name__)

NO_CONTENT = "no content"

_READ_SIZE = 1 << 20

_CONTENTS_SCHEMA = f"member string, {CHUNK_SCHEMA}, member_count bigint, damage string"

# Errors raised by zipfile and its decompressors on malformed, encrypted or unsupported content.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_zip_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read matching zip files as archive rows.

    ``archive_path`` is relative to the glob's base directory; ``fetched_at`` is the modification time.
    """
    files = require_matching_files(spark, pattern)
    require_readable_files(files)
    files_df = load_matching(spark.read.format("binaryFile"), pattern).select(
        col("path").alias("file_path"),
        unix_millis("modificationTime").alias("ms"),
        "content",
    )
    # Spark's reader skips empty files, which must be reported as corrupt.
    if empty_files := [
        (file.uri, file.modified_millis(), b"") for file in files if file.is_empty()
    ]:
        files_df = files_df.union(spark.createDataFrame(empty_files, files_df.schema))
    return files_df.select(
        xxhash64("file_path", timestamp_millis("ms")).alias("archive_id"),
        relative_file_path(get_glob_base_dir(spark, pattern)).alias("archive_path"),
        timestamp_millis("ms").alias("fetched_at"),
        col("content").alias("zip_bytes"),
    )


def read_fetched_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty ``<folder>/<archive_id>.zip`` files associated with a fetch log."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    )
    return files_df.select(
        regexp_extract("path", r"/(-?[0-9]+)\.zip\z", 1)
        .try_cast("bigint")
        .alias("archive_id"),
        col("content").alias("zip_bytes"),
    )


def is_example_file(member: str) -> bool:
    """Return whether the member is one of the sample files that ship with a dataset."""
    return posixpath.basename(member).startswith(EXAMPLE_FILE_PREFIX)


def detect_corruption(content: bytes | None) -> str | None:
    """Return an error message if the zip file is corrupt, or ``None`` if it is valid.

    A valid file is complete, its members have unique relative paths without ``..``, and every
    member decompresses with a matching checksum.
    """
    if not content:
        return NO_CONTENT
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            names = archive.namelist()
            if len(set(names)) < len(names):
                return "two members share a name"
            if any(name.startswith("/") or ".." in name.split("/") for name in names):
                return "a member's name leads out of the archive"
            for name in names:
                with archive.open(name) as member:
                    while member.read(_READ_SIZE):
                        pass
    except _ARCHIVE_READ_ERRORS as error:
        return str(error) or type(error).__name__
    return None


@arrow_udf(StringType())
def archive_damage(contents: pa.Array) -> pa.Array:
    """Apply :func:`detect_corruption` to a column of zip file contents."""
    return pa.array(
        [detect_corruption(content.as_py()) for content in contents], pa.string()
    )


def read_archive_contents(
    archives_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Validate and read archives from a batch or streaming DataFrame in one pass.

    Every archive produces one summary row, with a null ``member`` and the results in
    ``member_count`` and ``damage``. A valid archive also produces one row per line of each data
    file, excluding example files. Corrupt archives are logged and produce no lines. ``archive_id``
    and ``passthrough_cols`` are preserved.
    """

    def read_archive(archive: dict) -> Iterable[tuple]:
        if error := detect_corruption(archive["zip_bytes"]):
            log.warning("skipping damaged archive %s: %s", archive["archive_id"], error)
            return [(None, None, None, 0, error)]
        return _read_valid_archive(archive["zip_bytes"])

    return _map_archives(
        archives_df.select("archive_id", *passthrough_cols, "zip_bytes"), read_archive
    )


def read_archive_lines(
    archives_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Read valid archives' data files as ``archive_id``, ``member``, ``line_no`` and ``line_text``."""
    return _drop_summary_rows(read_archive_contents(archives_df, passthrough_cols))


def read_valid_fetch_lines(fetches_df: DataFrame, folder: str) -> DataFrame:
    """Read already validated fetches like :func:`read_archive_lines`, preserving their columns.

    Tasks open ``<folder>/<archive_id>.zip`` for these fetches only, and decompress only data files.
    """
    uri = Location(fetches_df.sparkSession, folder).uri

    def read_archive(fetch: dict) -> Iterator[tuple]:
        fs, path = open_file_system(f"{uri}/{fetch['archive_id']}.zip")
        with fs.open_input_file(path) as source:
            return _read_valid_archive(source.read())

    repartitioned_df = fetches_df.repartition(
        get_shuffle_partitions(fetches_df.sparkSession), "archive_id"
    )
    return _drop_summary_rows(_map_archives(repartitioned_df, read_archive))


def _drop_summary_rows(contents_df: DataFrame) -> DataFrame:
    return contents_df.where(col("member").isNotNull()).drop("member_count", "damage")


def _map_archives(
    archives_df: DataFrame, read_archive: Callable[[dict], Iterable[tuple]]
) -> DataFrame:
    """Read each archive and explode its chunks into lines, keeping all columns except ``zip_bytes``."""
    contents_schema = StructType.fromDDL(_CONTENTS_SCHEMA)
    passthrough_schema = archives_df.drop("zip_bytes").schema
    arrow_schema = to_arrow_schema(contents_schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (*row, row_index)
                for row_index in range(batch.num_rows)
                for row in read_archive(batch.slice(row_index, 1).to_pylist()[0])
            )
            for row_batch in batch_chunk_rows(
                rows, contents_schema.names.index("line_text")
            ):
                *columns, row_indices = zip(*row_batch)
                contents = pa.record_batch(columns, schema=arrow_schema)
                passthrough = batch.select(passthrough_schema.names).take(
                    list(row_indices)
                )
                yield pa.record_batch(
                    passthrough.columns + contents.columns,
                    passthrough_schema.names + contents_schema.names,
                )

    return explode_chunks(
        archives_df.mapInArrow(
            read_partition,
            StructType(passthrough_schema.fields + contents_schema.fields),
        )
    )


def _read_valid_archive(content: bytes) -> Iterator[tuple]:
    """Yield the summary row, followed by the chunks of each data file."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        names = [
            name
            for name in archive.namelist()
            if name.endswith(DATA_FILE_SUFFIX) and not is_example_file(name)
        ]
        yield None, None, None, len(names), None
        for name in names:
            for line_no, chunk in iter_line_chunks(archive.open(name)):
                yield name, line_no, chunk, None, None
