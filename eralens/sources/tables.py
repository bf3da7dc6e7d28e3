"""Schemas and readers for stored tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SCHEMAS = {
    # The release calendar.
    "dataset_releases": "release_id bigint, published_at timestamp",
    # One row per line of each text file in the release directories.
    "data_lines": (
        "line_id bigint, release_id bigint, file_path string, line_no bigint, line_text string"
    ),
    # One row per fetch of a zipped dataset.
    "dataset_archives": (
        "archive_id bigint, release_id bigint, archive_path string, fetched_at timestamp, "
        "zip_bytes binary"
    ),
    # Typed, unvalidated records written by other loaders.
    "feature_records": (
        "row_id bigint, release_id bigint, id string, era string, data_type string, "
        "features array<double>, target int"
    ),
    # Raw lines, one per message. Redelivered messages are exact duplicates.
    "line_feed": (
        "message_id bigint, sender_id bigint, event_time timestamp, arrival_time timestamp, "
        "line_text string"
    ),
    # Scores by key and feature, in long format.
    "keyed_scores": "score_key string, feature_index int, score double",
    # Rows already assigned to a time window.
    "windowed_scores": (
        "id string, era string, score double, window_start timestamp, window_end timestamp"
    ),
    # User events with timezone-naive timestamps.
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}

# Maximum micro-batch size when a stream processes a backlog.
BATCH_BYTES = 64 << 30


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a format-agnostic stream reader that picks up every new file, regardless of age."""
    # By default, a stream skips files over a week older than the newest, such as copied backlogs.
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="3650000d"
    )


def stream_files(
    spark: SparkSession, pattern: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files as they arrive, using the schema of ``table_name``."""
    return (
        stream_reader(spark, batch_bytes).schema(SCHEMAS[table_name]).parquet(pattern)
    )


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table in place as a stream."""
    # The braces turn the path into a glob; the streaming source rejects a literal path to one file.
    return stream_files(spark, f"{folder}/{{{table_name}.parquet}}", table_name)
