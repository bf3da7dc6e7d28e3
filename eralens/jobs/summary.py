"""Shared aggregation for raw-line jobs: average the valid lines and quarantine the invalid ones."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from eralens.operators.means import build_total_aggregates, totals_to_means
from eralens.operators.parsing import (
    QUARANTINE_TABLE,
    RECORDS_TABLE,
    with_failing_field,
)
from eralens.plans.workspace import written
from eralens.schema import REJECTION_CAUSES, FEATURE_COUNT

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LineSummary:
    """Means of the valid lines, plus the rejected lines with error details and a ``copies`` count."""

    means: DataFrame
    rejected: DataFrame

    def report_rejected(self, path: str) -> int:
        """Write the rejected lines as Parquet, log the counts by cause and return the total."""
        observation, cause = Observation(), col("cause")
        metrics = [
            F.sum(when(cause == name, col("copies"))).alias(name)
            for name in REJECTION_CAUSES
        ]
        self.rejected.observe(observation, *metrics).write.parquet(path)
        counts_by_cause = {
            name: count for name, count in observation.get.items() if count
        }
        log.info("dropped lines by cause: %s; see %s", counts_by_cause, path)
        return sum(counts_by_cause.values())


def summarize_lines(
    parsed_df: DataFrame,
    keys: Sequence[str],
    lineage_cols: Sequence[str],
    width: int = FEATURE_COUNT,
) -> LineSummary:
    """Compute the means per key and the rejected lines in one scan and one shuffle.

    Rejected lines are aggregated as separate groups, with ``lineage_cols`` identifying their
    source, so the input is neither cached nor parsed twice. The result is written in two
    partitions so the small set of means can be read without scanning the rejected lines.
    """
    reject_key = when(
        col("cause").isNotNull(), struct(*lineage_cols, "line_text", "cause")
    )
    grouped = parsed_df.groupBy(*keys, reject_key.alias("reject"))
    totals_df = grouped.agg(
        *build_total_aggregates("features", width), F.count("*").alias("copies")
    )
    partition_col = when(col("reject").isNull(), RECORDS_TABLE).otherwise(
        QUARANTINE_TABLE
    )
    totals_df = written(totals_df.withColumn("part", partition_col), "part")
    is_rejected = col("part") == QUARANTINE_TABLE
    return LineSummary(
        means=totals_to_means(
            totals_df.filter(~is_rejected).drop("reject", "copies", "part")
        ),
        rejected=with_failing_field(
            totals_df.filter(is_rejected).select("reject.*", "copies"), width
        ),
    )
