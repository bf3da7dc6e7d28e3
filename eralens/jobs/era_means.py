"""The main job: parse data lines and write one text line of feature means per era."""

from pyspark.sql import Column, DataFrame, SparkSession

from eralens.functions.records import group_key
from eralens.jobs.summary import summarize_lines
from eralens.operators.formatting import parse_vector_lines, vector_lines
from eralens.operators.means import explode_means
from eralens.operators.parsing import parse_lines
from eralens.schema import FEATURE_COUNT
from eralens.sinks.text import read_written_lines, write_lines
from eralens.sources.text import read_lines
from eralens.storage.locations import require_new_output


def run_era_means(
    spark: SparkSession,
    pattern: str,
    output: str,
    *,
    rejected_output: str | None = None,
    key_name: str = "era",
    reported_path: Column | None = None,
    width: int = FEATURE_COUNT,
) -> int:
    """Write ``era,mean0,mean1,...`` for files matching ``pattern``; return the rejected line count.

    Rejected lines are written to ``rejected_output`` (default ``<output>.rejected``). If given,
    ``reported_path`` is an expression over ``file_path`` that sets the path recorded for them.
    """
    require_new_output(spark, output)
    rejected_output = rejected_output or f"{output.rstrip('/')}.rejected"
    require_new_output(spark, rejected_output)

    parsed = parse_lines(read_lines(spark, pattern), width).withColumn(
        "key", group_key(key_name)
    )
    if reported_path is not None:
        parsed = parsed.withColumn("file_path", reported_path)
    summary = summarize_lines(parsed, ["key"], ["file_path"], width)
    write_lines(vector_lines(summary.means, "key", "means"), output)
    return summary.report_rejected(rejected_output)


def write_release_means(means: DataFrame, path: str) -> None:
    """Write era lines partitioned by release, as ``<path>/release_id=<id>``."""
    lines = vector_lines(means, "era", "means").select("release_id", "line")
    lines.write.partitionBy("release_id").text(path)


def read_era_means(spark: SparkSession, path: str, *partition_fields: str) -> DataFrame:
    """Read era lines back as ``era``, ``feature_index`` and ``mean``."""
    return explode_means(
        parse_vector_lines(
            read_written_lines(spark, path, *partition_fields), "era", "means"
        )
    )


def read_release_means(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitions written by :func:`write_release_means`."""
    return read_era_means(spark, path, "release_id bigint")
