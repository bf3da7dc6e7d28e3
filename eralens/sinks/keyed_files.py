"""Text sink for many small windows, such as sessions, with one file per key, window and shard.

Spark's partitioned writer creates nested directories for every file, which a single process then
commits and lists. This sink uses a fixed number of directories, and files are written, listed, read
and moved only on executors. It requires a file system supported by Arrow.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    xxhash64,
)

from eralens.functions.times import window_label
from eralens.plans.limits import get_shuffle_partitions
from eralens.sinks.text import window_id
from eralens.sources.chunks import (
    CHUNK_SCHEMA,
    batch_chunk_rows,
    iter_line_chunks,
    explode_chunks,
)
from eralens.sources.text import create_paths_df
from eralens.storage.locations import Location
from eralens.storage.task_files import (
    open_file_system,
    decode_file_name,
    encode_file_name,
    write_file,
)

# Files are looked up by hash group, so existing output depends on this value.
_GROUPS = 1024
_GROUP_PREFIX = "group="

_FILE_NAME_PATTERN = r"(?s)\A(-?\d+)_(-?\d+)_(-?\d+)_(.*)_(\d+)-of-\d+\.txt\z"


def write_keyed(
    lines_df: DataFrame, folder: Location, key: str, prefix: str, shards: int
) -> int:
    """Write ``line`` to up to ``shards`` files per integer ``key`` and ``window``; return the file count.

    The layout is ``group=<n>/<key>_<start>_<end>_<label>_<shard>-of-<shards>.txt``, and labels start
    with ``prefix``. ``folder`` must not exist. The write is not atomic, so publish the directory
    only after the job finishes.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    if folder.exists():
        raise FileExistsError(folder.uri)
    uri = folder.uri

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_file_system(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        file_count = 0
        for file_path, file_rows in groupby(rows, itemgetter(0)):
            content = b"".join(line + b"\n" for _, line in file_rows)
            write_file(fs, f"{root}/{encode_file_name(file_path)}", content)
            file_count += 1
        yield pa.record_batch({"file_count": [file_count]})

    label = window_label(col("window"), prefix)
    suffix = concat(col("shard").cast("string"), lit(f"-of-{shards}.txt"))
    path = concat_ws(
        "/",
        _build_group_dir_name(key),
        concat_ws("_", _build_file_prefix(key), label, suffix),
    )
    partition_cols = [key, "window", "shard"]
    counts_df = (
        lines_df.select(
            key, "window", pmod(xxhash64("line"), lit(shards)).alias("shard"), "line"
        )
        .repartition(get_shuffle_partitions(lines_df.sparkSession), *partition_cols)
        .sortWithinPartitions(*partition_cols)
        .select(path.alias("name"), col("line").cast("binary"))
        .mapInArrow(write_partition, "file_count bigint")
    )
    return sum(row.file_count for row in counts_df.collect())


def contains_keyed_files(spark: SparkSession, parent: str) -> bool:
    """Return whether the first non-empty subdirectory of ``parent`` was written by :func:`write_keyed`."""
    root = Location(spark, parent)
    names = (
        name
        for subdir in filter(_is_visible, root.names())
        for name in (root / subdir).names()
    )
    return next(filter(_is_visible, names), "").startswith(_GROUP_PREFIX)


def read_keyed(spark: SparkSession, parent: str, key: str) -> DataFrame:
    """Read all output directories in ``parent`` as key, window bounds, label, shard and line."""

    def list_group_dirs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in _iter_file_paths(batches):
            group_uris = [
                f"{uri}/{name}" for name in _list_visible_names(*open_file_system(uri))
            ]
            yield pa.record_batch({"file_path": pa.array(group_uris, pa.string())})

    def iter_group_chunks(uri: str) -> Iterator[tuple[str, int, str]]:
        fs, group_dir = open_file_system(uri)
        for name in _list_visible_names(fs, group_dir):
            for chunk in iter_line_chunks(
                fs.open_input_stream(f"{group_dir}/{name}", compression=None)
            ):
                yield name, *chunk

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for uri in _iter_file_paths(batches)
            for chunk in iter_group_chunks(uri)
        )
        for rows in batch_chunk_rows(chunks, 2):
            yield pa.record_batch(list(zip(*rows)), ["name", "line_no", "line_text"])

    def extract_name_field(index: int) -> Column:
        return regexp_extract("name", _FILE_NAME_PATTERN, index)

    root = Location(spark, parent)
    chunks_df = (
        create_paths_df(
            spark, [f"{root.uri}/{name}" for name in root.names() if _is_visible(name)]
        )
        .mapInArrow(list_group_dirs, "file_path string")
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(read_partition, f"name string, {CHUNK_SCHEMA}")
        .withColumn("name", decode_file_name(col("name")))
        .select(
            extract_name_field(1).cast("bigint").alias(key),
            timestamp_micros(extract_name_field(2).cast("bigint")).alias(
                "window_start"
            ),
            timestamp_micros(extract_name_field(3).cast("bigint")).alias("window_end"),
            extract_name_field(4).alias("window_label"),
            extract_name_field(5).cast("int").alias("shard"),
            "line_no",
            "line_text",
        )
    )
    return (
        explode_chunks(chunks_df).drop("line_no").withColumnRenamed("line_text", "line")
    )


def move_keyed(
    windows_df: DataFrame, source: Location, target: Location, key: str
) -> None:
    """Move the files for each row's ``key`` and ``window`` from ``source`` to ``target``.

    The ``folder`` column names the output subdirectory in both locations. Files that were already
    moved are skipped, so an interrupted move is safe to retry.
    """
    source_uri, target_uri = source.uri, target.uri

    def move_group(group_key: tuple, group_table: pa.Table) -> pa.Table:
        fs, source_dir = open_file_system(f"{source_uri}/{group_key[0].as_py()}")
        _, target_dir = open_file_system(f"{target_uri}/{group_key[0].as_py()}")
        prefixes = set(group_table["stem"].to_pylist())
        fs.create_dir(target_dir)
        for name in _list_visible_names(fs, source_dir):
            if "_".join(name.split("_", 3)[:3]) in prefixes:
                fs.move(f"{source_dir}/{name}", f"{target_dir}/{name}")
        return group_table.select(["group"]).slice(0, 1)

    group_dir = concat_ws("/", "folder", _build_group_dir_name(key)).alias("group")
    # An explicit partition count stops AQE from coalescing this small shuffle into a single task.
    num_partitions = get_shuffle_partitions(windows_df.sparkSession)
    moves_df = windows_df.select(
        group_dir, _build_file_prefix(key).alias("stem")
    ).repartition(num_partitions, "group")
    moves_df.groupBy("group").applyInArrow(move_group, "group string").count()


def _build_file_prefix(key: str) -> Column:
    """Build the file name prefix shared by all shards of a key and window."""
    return concat_ws("_", col(key).cast("string"), window_id(col("window")))


def _build_group_dir_name(key: str) -> Column:
    group_id = pmod(xxhash64(_build_file_prefix(key)), lit(_GROUPS))
    return concat(lit(_GROUP_PREFIX), group_id.cast("string"))


def _iter_file_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (uri for batch in batches for uri in batch["file_path"].to_pylist())


def _list_visible_names(fs: pyarrow.fs.FileSystem, folder: str) -> list[str]:
    """List a directory, excluding hidden entries such as temporary files left by failed tasks."""
    entries = fs.get_file_info(pyarrow.fs.FileSelector(folder, allow_not_found=True))
    return [entry.base_name for entry in entries if _is_visible(entry.base_name)]


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))
