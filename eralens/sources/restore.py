"""Restore stored table data to its original input format so that jobs can be rerun."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, split, unix_micros

from eralens.operators.projection import split_by_range
from eralens.schema import RELEASE_FOLDER_PREFIX
from eralens.sources.text import data_file_pattern, relative_file_path, read_lines
from eralens.storage.locations import Location
from eralens.storage.task_files import (
    open_file_system,
    decode_file_name,
    encode_file_name,
    write_file,
)


def restore_text_files(
    lines_df: DataFrame, folder: str, lines_per_part: int = 100_000
) -> int:
    """Write stored lines to ``<folder>/release_<id>/<part>/<file_path>``; return the file count.

    A file longer than ``lines_per_part`` is split across part directories under the same name, so
    that no single task has to write all of it.
    """
    uri = _require_empty_folder(lines_df.sparkSession, folder)

    def write_part(group_key: tuple, part_table: pa.Table) -> pa.Table:
        release_id, part_no, file_path = (value.as_py() for value in group_key)
        content = b"\n".join(
            [*part_table.sort_by("line_no")["line_text"].to_numpy(), b""]
        )
        fs, root = open_file_system(uri)
        part_path = f"{RELEASE_FOLDER_PREFIX}{release_id}/{part_no}/{encode_file_name(file_path)}"
        write_file(fs, f"{root}/{part_path}", content)
        return pa.table({"name": [part_path]})

    grouped_lines = lines_df.select(
        "release_id",
        floor((col("line_no") - 1) / lines_per_part).alias("piece_no"),
        "file_path",
        "line_no",
        col("line_text").cast("binary"),
    ).groupBy("release_id", "piece_no", "file_path")
    return grouped_lines.applyInArrow(write_part, "name string").count()


def read_restored_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from the restored data files, with the original ``file_path`` from the table."""
    lines_df = read_lines(spark, data_file_pattern(folder))
    return lines_df.withColumn("file_path", path_as_stored(spark, folder))


def path_as_stored(spark: SparkSession, folder: str) -> Column:
    """Convert a restored part's ``file_path`` back to the path stored in the table."""
    return decode_file_name(
        split(relative_file_path(Location(spark, folder)), "/", 3)[2]
    )


def restore_archives(archives_df: DataFrame, folder: str) -> int:
    """Write stored archives to ``<folder>/<archive_id>.zip``; return the file count."""
    uri = _require_empty_folder(archives_df.sparkSession, folder)

    def write_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_file_system(uri)
        for batch in batches:
            for archive_id, content in zip(*batch.columns):
                write_file(fs, f"{root}/{archive_id}.zip", content.as_py() or b"")
            yield batch.select(["archive_id"])

    contents_df = archives_df.select("archive_id", "zip_bytes")
    return contents_df.mapInArrow(write_archives, "archive_id bigint").count()


def replay_feed(feed_df: DataFrame, folder: str, num_batches: int) -> Iterator[int]:
    """Append a stored feed to a directory in equal arrival-time intervals, yielding after each batch."""
    arrival_micros = unix_micros("arrival_time")
    for batch_no, batch_df in enumerate(
        split_by_range(feed_df, arrival_micros, num_batches), 1
    ):
        batch_df.write.mode("append").parquet(folder)
        yield batch_no


def _require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the directory's URI, or raise if it is not empty.

    Tasks overwrite files to support retries, so the directory must not contain any others.
    """
    location = Location(spark, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    return location.uri
