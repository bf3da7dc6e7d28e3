"""Compute each release's era means from zipped datasets without extracting them to storage."""

from pyspark.sql import DataFrame, SparkSession

from eralens.jobs.era_means import read_release_means, write_release_means
from eralens.jobs.summary import summarize_lines
from eralens.operators.fetches import (
    check_logged_fetches,
    filter_damaged_fetches,
    get_latest_valid_fetches,
)
from eralens.operators.parsing import parse_lines
from eralens.plans.workspace import settled
from eralens.schema import FEATURE_COUNT
from eralens.sources.archives import read_fetched_files, read_valid_fetch_lines
from eralens.storage.locations import require_new_output


def run_archive_means(
    fetch_log: DataFrame, archive_dir: str, output: str, width: int = FEATURE_COUNT
) -> int:
    """Write era means from each archive path's latest valid fetch; return the rejected line count.

    Each row of ``fetch_log`` describes the file ``<archive_dir>/<archive_id>.zip``. Writes
    ``means/release_id=<id>`` (era lines), ``rejected`` (rejected lines) and ``damaged`` (skipped
    fetches) under ``output``.
    """
    require_new_output(fetch_log.sparkSession, output)
    files = read_fetched_files(fetch_log.sparkSession, archive_dir)
    checked_fetches = settled(check_logged_fetches(fetch_log, files))
    filter_damaged_fetches(checked_fetches).write.parquet(f"{output}/damaged")

    latest_fetches = get_latest_valid_fetches(checked_fetches).select(
        "archive_id", "release_id"
    )
    lines = read_valid_fetch_lines(latest_fetches, archive_dir)
    lineage_cols = ["archive_id", "member", "line_no"]
    summary = summarize_lines(
        parse_lines(lines, width), ["release_id", "era"], lineage_cols, width
    )
    write_release_means(summary.means, f"{output}/means")
    return summary.report_rejected(f"{output}/rejected")


def read_archive_means(spark: SparkSession, output: str) -> DataFrame:
    """Read the job's means as one row per release, era and feature."""
    return read_release_means(spark, f"{output}/means")
