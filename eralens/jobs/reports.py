"""The labelled era report: ``era: E, mean_factor_scores: [m0, m1, ...]``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, window

from eralens.functions.records import has_all_features
from eralens.jobs.summary import summarize_lines
from eralens.operators.formatting import era_report_fields, labelled_lines
from eralens.operators.means import compute_feature_means
from eralens.operators.parsing import parse_lines
from eralens.plans.workspace import settled
from eralens.schema import FEATURE_COUNT
from eralens.sinks.text import write_labelled, write_lines
from eralens.storage.locations import require_new_output


def run_era_report(
    records: DataFrame, output: str, width: int = FEATURE_COUNT
) -> DataFrame:
    """Write one line per era from complete records; return ``era``, ``means`` and ``line``.

    The means are materialized once, so the returned values exactly match the written files.
    """
    require_new_output(records.sparkSession, output)
    means = compute_feature_means(records.filter(has_all_features(width)), width=width)
    report = settled(labelled_lines(means.select("era", "means"), era_report_fields()))
    write_lines(report, output)
    return report


def run_daily_report(
    feed: DataFrame, output: str, width: int = FEATURE_COUNT
) -> DataFrame:
    """Write a separate era report for each UTC day of ``event_time``.

    Returns the reported rows: ``window``, ``era``, ``record_count`` and ``means``. Malformed lines
    are counted and written to ``<output>.rejected``.
    """
    require_new_output(feed.sparkSession, output)
    # Windowing drops null timestamps, so use arrival time to ensure malformed lines are reported.
    timestamp = when(col("cause").isNull(), col("event_time")).otherwise(
        col("arrival_time")
    )
    parsed = parse_lines(feed, width).withColumn("time", timestamp)
    parsed = parsed.withColumn("window", window("time", "1 day"))
    summary = summarize_lines(parsed, ["window", "era"], ["message_id"], width)
    write_labelled(summary.means, output, era_report_fields(), windowed=True)
    summary.report_rejected(f"{output.rstrip('/')}.rejected")
    return summary.means
