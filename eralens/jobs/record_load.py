"""Load text data files into a typed record table and a quarantine table.

Both are written together as the partitions ``table=records`` and ``table=quarantine``, so each
line is parsed once and a file's rows are updated atomically across both tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, count_if, lit, when, zeroifnull

from eralens.functions.vectors import is_finite
from eralens.operators.parsing import (
    QUARANTINE_TABLE,
    RECORDS_TABLE,
    parse_lines,
    route_to_tables,
)
from eralens.schema import FEATURE_COUNT, RECORD_FIELDS
from eralens.sources.listing import require_matching_files
from eralens.sources.text import create_paths_df, read_lines
from eralens.storage.store import TableStore

_LOADED_TABLE = "loaded"


def run_load(
    spark: SparkSession, pattern: str, store: TableStore, width: int = FEATURE_COUNT
) -> None:
    """Load files matching ``pattern``. If a file is now empty, its existing rows are deleted."""
    paths = create_paths_df(
        spark, [file.uri for file in require_matching_files(spark, pattern)]
    )
    load_files(read_lines(spark, pattern), store, width, paths=paths)


def load_files(
    lines: DataFrame,
    store: TableStore,
    width: int = FEATURE_COUNT,
    *,
    paths: DataFrame | None = None,
) -> None:
    """Upsert by ``file_path``, replacing all rows from the files in ``lines`` or ``paths``."""
    routed = route_to_tables(parse_lines(lines, width), ["file_path"])
    with store.commit() as commit:
        commit.upsert(
            _LOADED_TABLE, routed, ["file_path"], remove=paths, partition_by=["table"]
        )


def read_loaded_records(store: TableStore) -> DataFrame:
    """Read the valid records with their ``file_path``."""
    return (
        store.read(_LOADED_TABLE)
        .filter(col("table") == RECORDS_TABLE)
        .select(*RECORD_FIELDS, "file_path")
    )


def read_quarantined_lines(store: TableStore) -> DataFrame:
    """Read the raw quarantined lines with their ``file_path`` and ``cause``."""
    lines = store.read(_LOADED_TABLE).filter(col("table") == QUARANTINE_TABLE)
    return lines.select("line_text", "file_path", "cause")


def compute_control_totals(store: TableStore) -> DataFrame:
    """Compute per-file control totals over both tables for reconciliation with the source."""
    finite_sum = aggregate(
        "features", lit(0.0), lambda acc, x: when(is_finite(x), acc + x).otherwise(acc)
    )
    return (
        store.read(_LOADED_TABLE)
        .groupBy("file_path")
        .agg(
            count_if(col("table") == RECORDS_TABLE).alias("record_count"),
            count("target").alias("labelled_count"),
            count_if(col("table") == QUARANTINE_TABLE).alias("quarantined_count"),
            zeroifnull(F.sum(finite_sum)).alias("feature_total"),
        )
    )
