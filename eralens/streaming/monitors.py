"""Streaming data quality monitors. State is one row per hour or day, so it needs no eviction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform, window
from pyspark.sql.streaming import StreamingQuery

from eralens.functions.vectors import vector_sum
from eralens.operators.means import compute_feature_means, compute_feature_totals
from eralens.operators.parsing import build_cause_counts, parse_lines
from eralens.operators.projection import (
    explode_features,
    filter_era_records,
    filter_finite_records,
)
from eralens.plans.workspace import written
from eralens.schema import REJECTION_CAUSES, FEATURE_COUNT
from eralens.storage.store import Commit, TableStore
from eralens.streaming.runner import add_totals, start_record_sink, start_upserts

HOURLY_ERRORS = "hourly_parse_errors"
DAILY_DRIFT = "daily_drift"

_DRIFT_TOTALS = "daily_drift_totals"


def monitor_parse_errors(
    feed: DataFrame,
    store: TableStore,
    *,
    alert_one_in: int = 10,
    every: str | None = None,
    width: int = FEATURE_COUNT,
) -> StreamingQuery:
    """Publish rejection counts by cause, the error rate and an ``alert`` per UTC hour of arrival.

    The alert is raised when more than one line in ``alert_one_in`` is rejected.
    """
    error_count = sum(col(cause) for cause in REJECTION_CAUSES)
    hourly_stats = (
        parse_lines(feed, width)
        .groupBy(window("arrival_time", "1 hour"))
        .agg(F.count("*").alias("line_count"), *build_cause_counts())
        .select(
            col("window.start").alias("hour_start"),
            "line_count",
            *REJECTION_CAUSES,
            (error_count / col("line_count")).alias("error_rate"),
            (error_count * alert_one_in > col("line_count")).alias("alert"),
        )
    )
    return start_upserts(hourly_stats, store, HOURLY_ERRORS, ["hour_start"], every)


def monitor_drift(
    feed: DataFrame,
    store: TableStore,
    baseline: DataFrame,
    *,
    threshold: float = 0.05,
    every: str | None = None,
    width: int = FEATURE_COUNT,
) -> StreamingQuery:
    """Publish the observed and expected mean of each feature per UTC day.

    The expected mean comes from the era means of the ``baseline`` records. It is weighted by the
    day's era distribution, so a change in that distribution is not reported as drift. Records are
    pre-aggregated by day and era, so only totals are joined to the baseline.
    """
    era_means = compute_feature_means(
        filter_era_records(baseline, width), width=width
    ).select("era", "means")
    era_means, count = written(era_means), col("record_count")
    agg_exprs = [F.sum(count).alias("record_count")]
    agg_exprs += [vector_sum(name, width).alias(name) for name in ("sums", "expected")]

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        keys = [window("event_time", "1 day"), "era"]
        era_totals = compute_feature_totals(
            filter_finite_records(batch, width), keys, width
        ).join(era_means, "era")
        era_totals = era_totals.withColumn(
            "expected", transform("means", lambda mean: mean * count)
        )
        daily_totals = add_totals(
            commit,
            _DRIFT_TOTALS,
            era_totals.groupBy("window").agg(*agg_exprs),
            ["window"],
            agg_exprs,
        )
        commit.upsert(
            DAILY_DRIFT, _compute_feature_drift(daily_totals, threshold), ["day_start"]
        )

    parsed = parse_lines(feed, width).select("event_time", "era", "features", "cause")
    return start_record_sink(parsed, store, process_batch, every)


def _compute_feature_drift(daily_totals: DataFrame, threshold: float) -> DataFrame:
    observed = col("observed") / col("record_count")
    expected = col("expected")[col("feature_index")] / col("record_count")
    return explode_features(daily_totals, "sums", "observed").select(
        col("window.start").alias("day_start"),
        "feature_index",
        "record_count",
        observed.alias("observed_mean"),
        expected.alias("expected_mean"),
        (F.abs(observed - expected) > threshold).alias("drifted"),
    )
