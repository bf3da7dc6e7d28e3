"""Streaming ingestion of raw messages and archives into typed tables.

The tables of one job are partitions of one file sink, ``<output>/table=<name>``. Spark commits a
micro-batch to all of them atomically; :func:`read_ingested` sees only committed files.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from eralens.operators.parsing import (
    QUARANTINE_TABLE,
    RECORDS_TABLE,
    parse_lines,
    route_to_tables,
)
from eralens.schema import FEATURE_COUNT
from eralens.sources.archives import read_archive_contents
from eralens.streaming.runner import start

LOAD_LOG = "load_log"

_ROUTED_SCHEMA = (
    "id string, era string, data_type string, features array<double>, target int, "
    "line_text string, cause string, table string"
)
MESSAGE_TABLES_SCHEMA = (
    f"message_id bigint, event_time timestamp, arrival_time timestamp, {_ROUTED_SCHEMA}"
)
ARCHIVE_TABLES_SCHEMA = (
    "archive_id bigint, member string, line_no bigint, member_count bigint, damage string, "
    f"{_ROUTED_SCHEMA}"
)


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``. State never expires, so duplicates may be arbitrarily late."""
    # Spark shuffles all duplicates of an id to the same task. Deduplicating before the shuffle
    # keeps a message that is resent in a loop from causing skew.
    return feed.mapInArrow(_deduplicate_batches, feed.schema).dropDuplicates(
        ["message_id"]
    )


def ingest_messages(
    feed: DataFrame,
    output: str,
    *,
    every: str | None = None,
    width: int = FEATURE_COUNT,
) -> StreamingQuery:
    """Ingest each message once, quarantining malformed ones with their raw line and cause."""
    metadata_cols = ["message_id", "event_time", "arrival_time"]
    messages = deduplicate_messages(feed.select(*metadata_cols, "line_text"))
    return _start_table_sink(
        route_to_tables(parse_lines(messages, width), metadata_cols), output, every
    )


def ingest_archives(
    archives: DataFrame,
    output: str,
    *,
    every: str | None = None,
    width: int = FEATURE_COUNT,
) -> StreamingQuery:
    """Ingest each arriving archive atomically and exactly once, and record it in the load log."""
    metadata_cols = ["archive_id", "member", "line_no", "member_count", "damage"]
    routed = route_to_tables(
        parse_lines(read_archive_contents(archives), width), metadata_cols
    )
    is_line = col("member").isNotNull()
    tables = routed.withColumns(
        {
            "cause": when(is_line, col("cause")),
            "table": when(is_line, col("table")).otherwise(LOAD_LOG),
        }
    )
    return _start_table_sink(tables, output, every)


def read_ingested(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read all tables of an ingest job. Filtering on the ``table`` column prunes partitions."""
    return spark.read.schema(schema).parquet(output)


def archive_load_report(ingested_df: DataFrame) -> DataFrame:
    """Return each archive's load ``status`` and its member, record and parse error counts."""
    return ingested_df.groupBy("archive_id").agg(
        when(count("damage") > 0, "damaged").otherwise("loaded").alias("status"),
        F.sum("member_count").alias("member_count"),
        count_if(col("table") == RECORDS_TABLE).alias("record_count"),
        count_if(col("table") == QUARANTINE_TABLE).alias("parse_errors"),
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["message_id"], return_index=True)
        yield batch.take(first_indices)


def _start_table_sink(df: DataFrame, output: str, every: str | None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet").partitionBy("table").option("path", output)
    )
    return start(writer, f"{output}/_stream", every)
