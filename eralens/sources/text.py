"""Read lines from text files matching a pattern. See :mod:`eralens.sources.listing` for the syntax."""

import codecs
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from eralens.plans.limits import MAX_OPENED_FILES, MAX_RANGE_BYTES
from eralens.schema import DATA_FILE_SUFFIX
from eralens.sources.chunks import (
    CHUNK_SCHEMA,
    batch_chunk_rows,
    iter_line_chunks,
    open_line_range,
    explode_chunks,
)
from eralens.sources.listing import (
    ListedFile,
    load_matching,
    list_matching_files,
    require_readable_files,
    require_matching_files,
)
from eralens.sources.tables import BATCH_BYTES, stream_reader
from eralens.storage.locations import Location, escape_glob
from eralens.storage.task_files import open_file_system, percent_decode, tasks_can_open

# Maximum number of files the driver opens concurrently to check for a byte-order mark (BOM).
_MAX_OPEN_FILES = 8

# File extensions that Arrow decompresses. These files are not splittable.
_COMPRESSED_SUFFIXES = (".bz2", ".gz", ".lz4", ".zst")


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read every line of the matching files as ``file_path`` and unmodified ``line_text``.

    Spark's text reader skips hidden files, fails on names with a colon and strips a byte-order mark.
    Affected files are read through Arrow instead, with large ones split across tasks. Raises
    ``FileNotFoundError`` if no file matches.
    """
    files = require_matching_files(spark, pattern)
    spark_files = []
    arrow_files = []
    bom_uris = _find_uris_with_bom(spark, [file for file in files if file.is_plain])
    for file in files:
        (
            spark_files if file.is_plain and file.uri not in bom_uris else arrow_files
        ).append(file)
    if not arrow_files:
        return _select_path_and_line(load_matching(spark.read.format("text"), pattern))
    lines_df = _select_path_and_line(
        spark.read.text([escape_glob(file.uri) for file in spark_files])
    )
    return lines_df.unionByName(_read_in_tasks(spark, arrow_files))


def stream_lines(
    spark: SparkSession, pattern: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Like :func:`read_lines`, but stream files as they arrive. Each file is read once.

    Only Spark's reader supports streaming, so a leading byte-order mark is stripped, and the stream
    fails to start if any matching file has a name that Spark cannot read.
    """
    require_readable_files(list_matching_files(spark, pattern))
    return _select_path_and_line(
        load_matching(stream_reader(spark, batch_bytes).format("text"), pattern)
    )


def create_paths_df(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Create a DataFrame with the given URIs in a ``file_path`` column."""
    return spark.createDataFrame(pa.table({"file_path": pa.array(uris, pa.string())}))


def data_file_pattern(folder: str) -> str:
    """Return a glob that recursively matches the data files under a directory."""
    return f"{folder}/**/*{DATA_FILE_SUFFIX}"


def relative_file_path(folder: Location) -> Column:
    """Return ``file_path`` relative to an ancestor directory."""
    return substr("file_path", lit(len(folder.uri.rstrip("/")) + 2))


def _select_path_and_line(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        percent_decode(col("_metadata.file_path")).alias("file_path"),
        col("value").alias("line_text"),
    )


def _find_uris_with_bom(spark: SparkSession, files: Sequence[ListedFile]) -> set[str]:
    """Return the URIs of files that start with a BOM. Large file lists are checked on executors."""
    bom = codecs.BOM_UTF8
    uris = [file.uri for file in files]
    if len(uris) <= MAX_OPENED_FILES.of(spark) or not tasks_can_open(uris[0]):
        with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
            return set(
                compress(uris, pool.map(lambda file: file.starts_with(bom), files))
            )

    def has_bom(uri: str) -> bool:
        fs, path = open_file_system(uri)
        with fs.open_input_file(path) as file:
            return file.read(len(bom)) == bom

    def filter_bom_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(map(has_bom, batch[0].to_pylist()), pa.bool_()))

    bom_files_df = create_paths_df(spark, uris).mapInArrow(
        filter_bom_files, "file_path string"
    )
    return {row.file_path for row in bom_files_df.collect()}


def _read_in_tasks(spark: SparkSession, files: Sequence[ListedFile]) -> DataFrame:
    split_bytes = MAX_RANGE_BYTES.of(spark)

    def iter_split_chunks(uri: str, start: int) -> Iterator[tuple[int, str]]:
        fs, path = open_file_system(uri)
        if uri.endswith(_COMPRESSED_SUFFIXES):
            yield from iter_line_chunks(fs.open_input_stream(path))
        else:
            with fs.open_input_file(path) as file:
                yield from iter_line_chunks(
                    open_line_range(file, start, start + split_bytes)
                )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (split for batch in batches for split in batch.to_pylist())
        rows = (
            (split["uri"], *chunk)
            for split in splits
            for chunk in iter_split_chunks(**split)
        )
        for row_batch in batch_chunk_rows(rows, 2):
            yield pa.record_batch(
                list(zip(*row_batch)), ["file_path", "line_no", "line_text"]
            )

    input_splits = [
        {"uri": file.uri, "start": start}
        for file in files
        for start in range(0, file.byte_count(), split_bytes)
        if start == 0 or not file.uri.endswith(_COMPRESSED_SUFFIXES)
    ]
    table = pa.Table.from_pylist(
        input_splits, pa.schema({"uri": pa.string(), "start": pa.int64()})
    )
    chunks_df = spark.createDataFrame(table).mapInArrow(
        read_partition, f"file_path string, {CHUNK_SCHEMA}"
    )
    return explode_chunks(chunks_df).drop("line_no")
