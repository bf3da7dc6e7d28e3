"""Resumable backfill of era means for all published releases.

Each release's era lines and ``_FINISHED`` marker, which records the error count and rejected lines
path, are staged under ``<output>/_staging`` and then renamed to ``<output>/release_id=<id>``.
Each release is therefore committed atomically on file systems with atomic directory renames.
"""

import json
import logging
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from eralens.jobs.era_means import read_release_means, write_release_means
from eralens.jobs.summary import summarize_lines
from eralens.operators.parsing import parse_lines
from eralens.schema import FEATURE_COUNT, RELEASE_FOLDER_PREFIX
from eralens.sources.text import data_file_pattern, relative_file_path, read_lines
from eralens.storage.locations import Location

log = logging.getLogger(__name__)

_PARTITION_PREFIX = "release_id="
_COMPLETION_MARKER = "_FINISHED"


def run_backfill(
    releases: DataFrame,
    input_dir: str,
    output: str,
    *,
    pass_bytes: int = 256 << 30,
    reported_path: Column | None = None,
    width: int = FEATURE_COUNT,
) -> list[int]:
    """Process the pending releases in ``releases`` and return the ids finished by this run.

    Data files are read recursively from ``<input_dir>/release_<id>``. A release with no lines
    stays pending for a later run. Small releases are batched up to ``pass_bytes`` and large ones
    run alone, so an interruption loses at most one batch. If given, ``reported_path`` is an
    expression over ``file_path`` that sets the path recorded for rejected lines.
    """
    spark = releases.sparkSession
    source = Location(spark, input_dir)
    target = Location(spark, output)
    target.make_folder()
    source_dirs = set(source.names())
    finished = get_finished_releases(spark, output)
    pending = (
        release_id
        for (release_id,) in releases.select("release_id")
        .distinct()
        .sort("release_id")
        .collect()
        if release_id not in finished
        and f"{RELEASE_FOLDER_PREFIX}{release_id}" in source_dirs
    )
    return [
        release_id
        for batch in _batch_releases(source, pending, pass_bytes)
        for release_id in _process_release_batch(
            spark, source, target, batch, reported_path, width
        )
    ]


def get_finished_releases(spark: SparkSession, output: str) -> dict[int, int]:
    """Return the rejected line count of each finished release, keyed by release id."""
    target = Location(spark, output)
    markers = (
        target / f"{name}/{_COMPLETION_MARKER}"
        for name in target.names()
        if name.startswith(_PARTITION_PREFIX)
    )
    payloads = (json.loads(marker.read_text()) for marker in markers)
    return {payload["release_id"]: payload["parse_errors"] for payload in payloads}


def read_backfill(spark: SparkSession, output: str) -> DataFrame:
    """Read the means of all finished releases, joined with each release's ``parse_errors``."""
    finished = get_finished_releases(spark, output)
    arrow_table = pa.table(
        {"release_id": list(finished), "parse_errors": list(finished.values())}
    )
    error_counts = spark.createDataFrame(
        arrow_table, "release_id bigint, parse_errors bigint"
    )
    return read_release_means(spark, output).join(error_counts, "release_id")


def _batch_releases(
    source: Location, pending: Iterable[int], pass_bytes: int
) -> Iterator[list[int]]:
    batch, batch_bytes = [], 0
    for release_id in pending:
        byte_count = (source / f"{RELEASE_FOLDER_PREFIX}{release_id}").byte_count()
        if batch and batch_bytes + byte_count > pass_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(release_id)
        batch_bytes += byte_count
    if batch:
        yield batch


def _process_release_batch(
    spark: SparkSession,
    source: Location,
    target: Location,
    release_ids: Sequence[int],
    reported_path: Column | None,
    width: int,
) -> list[int]:
    dir_glob = (
        f"{source.pattern}/{RELEASE_FOLDER_PREFIX}{{{','.join(map(str, release_ids))}}}"
    )
    try:
        lines = read_lines(spark, data_file_pattern(dir_glob))
    except FileNotFoundError:
        return []
    raw_release_id = regexp_extract(
        relative_file_path(source), f"^{re.escape(RELEASE_FOLDER_PREFIX)}([^/]+)", 1
    )
    parsed = parse_lines(
        lines.withColumn("release_id", raw_release_id.cast("bigint")), width
    )
    if reported_path is not None:
        parsed = parsed.withColumn("file_path", reported_path)
    summary = summarize_lines(
        parsed, ["release_id", "era"], ["release_id", "file_path"], width
    )

    staging_dir = (target / "_staging").fresh_child("pass-")
    rejected_dir = (target / "_rejected").fresh_child("pass-")
    write_release_means(summary.means, staging_dir.uri)
    summary.rejected.write.parquet(rejected_dir.uri)
    zero_counts = summary.means.select("release_id", lit(0).alias("copies"))
    by_release = zero_counts.unionByName(
        summary.rejected.select(*zero_counts.columns)
    ).groupBy("release_id")
    error_counts = dict(sorted(by_release.sum("copies").collect()))

    for release_id, parse_errors in error_counts.items():
        partition = f"{_PARTITION_PREFIX}{release_id}"
        payload = {
            "release_id": release_id,
            "parse_errors": parse_errors,
            "rejected": rejected_dir.uri,
        }
        (staging_dir / f"{partition}/{_COMPLETION_MARKER}").write_text(
            json.dumps(payload)
        )
        (staging_dir / partition).move_to(target / partition)
        log.info("finished release %s with %s parse errors", release_id, parse_errors)
    return list(error_counts)
