"""Sinks for sharded, headerless text files: plain, labelled, or partitioned by time window.

These writers never overwrite existing output. An existing path is an error, except for the stream
that wrote it, which resumes from ``<path>.checkpoint``.
"""

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    raise_error,
    spark_partition_id,
    split,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from eralens.functions.times import LABEL_ZONE, as_utc, window_label
from eralens.operators.formatting import labelled_lines
from eralens.plans.limits import get_shuffle_partitions
from eralens.streaming.runner import start

WINDOW_SHARDS = 3

_WINDOW_TYPE = "struct<start:timestamp,end:timestamp>"
_ZONELESS_WINDOW_TYPE = "struct<start:timestamp_ntz,end:timestamp_ntz>"


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column as text, one file per partition."""
    lines_df.select("line").write.text(path)


def write_labelled(
    df: DataFrame,
    path: str,
    fields: Mapping[str, Column],
    *,
    windowed: bool = False,
    shards: int = WINDOW_SHARDS,
    trigger_interval: str | None = None,
) -> StreamingQuery | None:
    """Write a batch or streaming DataFrame as ``label: value`` lines; return the query if streaming.

    ``windowed`` selects the layout of :func:`write_windowed`. Each micro-batch appends its own
    files with exactly-once semantics.
    """
    lines_df = labelled_lines(df, fields)
    if windowed:
        output_df = _partition_by_output_file(
            lines_df, posixpath.basename(path), shards, LABEL_ZONE, ()
        )
    else:
        output_df = lines_df.select("line")
    writer = output_df.writeStream if df.isStreaming else output_df.write
    writer = (
        writer.format("text").partitionBy(output_df.columns[:-1]).option("path", path)
    )
    if df.isStreaming:
        return start(writer, f"{path.rstrip('/')}.checkpoint", trigger_interval)
    return writer.save()


def write_windowed(
    lines_df: DataFrame,
    path: str,
    *,
    shards: int = WINDOW_SHARDS,
    time_zone: str = LABEL_ZONE,
    apart_by: Sequence[str] = (),
    prefix: str | None = None,
) -> None:
    """Write the ``line`` column to up to ``shards`` files per ``window`` value.

    The layout is ``window_id=<start>_<end>/window_label=<label>/shard=<n>-of-<shards>/part-*``.
    Labels start with ``prefix``, which defaults to the basename of ``path`` (empty if it ends in a
    slash). The ID distinguishes windows that share a label. Columns in ``apart_by`` add partition
    levels above the shard. Bounds without a time zone are interpreted as UTC.

    Each file is written by one task, so increase ``shards`` for windows larger than a few gigabytes.
    """
    prefix = posixpath.basename(path) if prefix is None else prefix
    output_df = _partition_by_output_file(lines_df, prefix, shards, time_zone, apart_by)
    output_df.write.partitionBy(output_df.columns[:-1]).text(path)


def window_id(window: Column) -> Column:
    """Format a window as ``<start>_<end>`` in epoch microseconds, as used in its directory name."""
    return concat(unix_micros(window["start"]), lit("_"), unix_micros(window["end"]))


def read_written_lines(
    spark: SparkSession, path: str, *partition_fields: str
) -> DataFrame:
    """Read text output as its partition columns, specified like ``"shard int"``, and ``line``."""
    lines_df = spark.read.text(path)
    # Empty output has no directories from which to discover the partition columns.
    partition_cols = [
        (col(name) if name in lines_df.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in map(str.split, partition_fields)
    ]
    return lines_df.select(*partition_cols, col("value").alias("line"))


def read_windowed(
    spark: SparkSession, path: str, *apart_by: str, with_total: bool = False
) -> DataFrame:
    """Read windowed output as window bounds, label, shard, optional ``shard_total``, and line."""
    partition_fields = [
        "window_id string",
        "window_label string",
        *apart_by,
        "shard string",
    ]
    lines_df = read_written_lines(spark, path, *partition_fields)
    bounds = split("window_id", "_").cast("array<bigint>")
    shard_parts = split("shard", "-of-").cast("array<int>")
    return lines_df.select(
        timestamp_micros(bounds[0]).alias("window_start"),
        timestamp_micros(bounds[1]).alias("window_end"),
        *lines_df.drop("window_id", "shard", "line").columns,
        shard_parts[0].alias("shard"),
        *([shard_parts[1].alias("shard_total")] if with_total else []),
        "line",
    )


def _partition_by_output_file(
    lines_df: DataFrame,
    prefix: str,
    shards: int,
    time_zone: str,
    apart_by: Sequence[str],
) -> DataFrame:
    """Return the partition columns and ``line``, with each output file's rows in one partition."""
    if dict(lines_df.dtypes).get("window") == _ZONELESS_WINDOW_TYPE:
        bounds = [as_utc(col("window")[name]).alias(name) for name in ("start", "end")]
        lines_df = lines_df.withColumn("window", struct(*bounds))
    if dict(lines_df.dtypes).get("window") != _WINDOW_TYPE:
        raise ValueError(
            f"per-window output needs a column 'window' of type {_WINDOW_TYPE}"
        )
    if shards < 1:
        raise ValueError("shards must be at least 1")
    window = col("window")
    validated_id = coalesce(window_id(window), raise_error("a row has no window"))
    # Salt with the partition ID, which spreads duplicate lines and is stable across task retries.
    shard_index = pmod(xxhash64("line", spark_partition_id()), lit(shards))
    shard = concat(shard_index.cast("string"), lit(f"-of-{shards}"))
    # An explicit count stops AQE from coalescing small partitions into one task writing many files.
    num_partitions = get_shuffle_partitions(lines_df.sparkSession)
    return (
        lines_df.select(window, *apart_by, shard.alias("shard"), "line")
        .repartition(num_partitions, window, "shard")
        .select(
            validated_id.alias("window_id"),
            window_label(window, prefix, time_zone).alias("window_label"),
            *apart_by,
            "shard",
            "line",
        )
    )
