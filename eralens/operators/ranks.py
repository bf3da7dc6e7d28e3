"""Exact rank-based feature statistics.

Each slice of the sorted values is reduced to partial aggregates. A window over the slices then
supplies cumulative offsets, so no task has to hold an entire era or split.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from eralens.functions.records import has_binary_target
from eralens.plans.columns import map_slices
from eralens.schema import SCORED_SPLITS, TRAINING_SPLIT

_SLICE_SCORES_SCHEMA = (
    "distinct_count bigint, size bigint, ones bigint, mean double, value_spread double, "
    "value_lean double, rank_spread double, rank_lean double"
)
_CDF_GAPS_SCHEMA = "data_type string, train_mean double, split_mean double, net double, low double, high double"


def compute_target_correlations(records: DataFrame, key: str = "era") -> DataFrame:
    """Compute each feature's correlations and ROC AUC against a binary target, per key.

    ``pearson`` and ``spearman`` are null if the feature or the target is constant. ``auc`` is the
    probability that a positive record ranks above a negative one. Ties get their average rank.
    """
    class_conditions = [col("target") == 0, col("target") == 1]
    slice_stats = map_slices(
        records.filter(has_binary_target()),
        key,
        class_conditions,
        _score_slice,
        _SLICE_SCORES_SCHEMA,
    )

    slice_size = col("size")
    positive_count = col("ones")
    feature_window = Window.partitionBy(key, "feature_index")
    total_count = F.sum(slice_size).over(feature_window)
    offsets = {
        "value_offset": col("mean")
        - F.sum(slice_size * col("mean")).over(feature_window) / total_count,
        "rank_offset": F.sum(slice_size).over(feature_window.orderBy("slice_no"))
        - (slice_size + total_count) / 2,
    }
    pos_neg_pairs = F.sum(positive_count).cast("double") * F.sum(
        slice_size - positive_count
    )

    def sum_cross_products(score: str) -> Column:
        return F.sum(col(f"{score}_lean") + positive_count * col(f"{score}_offset"))

    def compute_correlation(score: str) -> Column:
        sum_of_squares = F.sum(
            col(f"{score}_spread") + slice_size * col(f"{score}_offset") ** 2
        )
        denominator = sqrt(sum_of_squares * pos_neg_pairs / F.sum(slice_size))
        return when(
            F.sum("distinct_count") > 1,
            try_divide(sum_cross_products(score), denominator),
        )

    return (
        slice_stats.withColumns(offsets)
        .groupBy(key, "feature_index")
        .agg(
            F.sum(slice_size).alias("record_count"),
            compute_correlation("value").alias("pearson"),
            compute_correlation("rank").alias("spearman"),
            (0.5 + try_divide(sum_cross_products("rank"), pos_neg_pairs)).alias("auc"),
        )
    )


def compute_distribution_shifts(
    records: DataFrame,
    baseline: str = TRAINING_SPLIT,
    splits: Sequence[str] = SCORED_SPLITS,
) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance from ``baseline`` to each split."""
    records = records.filter(col("data_type").isin(baseline, *splits)).withColumn(
        "base", lit(baseline)
    )
    class_conditions = [col("data_type") == name for name in (baseline, *splits)]
    sizes = tuple(records.agg(*map(count_if, class_conditions)).first())
    slice_stats = map_slices(
        records,
        "base",
        class_conditions,
        partial(_compare_slice, splits, sizes),
        _CDF_GAPS_SCHEMA,
    )

    cumulative_window = Window.partitionBy("data_type", "feature_index").orderBy(
        "slice_no"
    )
    max_cdf_gap = greatest(col("start") + col("high"), -col("start") - col("low"))
    return (
        slice_stats.withColumn(
            "start", F.sum("net").over(cumulative_window) - col("net")
        )
        .groupBy("data_type", "feature_index")
        .agg(
            F.sum("train_mean").alias("train_mean"),
            F.sum("split_mean").alias("split_mean"),
            least(F.max(max_cdf_gap), lit(1.0)).alias("ks_distance"),
        )
    )


def _score_slice(values: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
    """Yield a slice's centered sums of squares and target cross products, for values and ranks."""
    positive_counts = counts[1]
    value_counts = counts.sum(axis=0)
    slice_size = value_counts.sum()
    mean = value_counts @ values / slice_size
    centered = values - mean, value_counts.cumsum() - (value_counts + slice_size) / 2
    sums = [
        total
        for scores in centered
        for total in (value_counts @ scores**2, positive_counts @ scores)
    ]
    yield len(values), int(slice_size), int(positive_counts.sum()), mean, *sums


def _compare_slice(
    splits: Sequence[str], sizes: Sequence[int], values: np.ndarray, counts: np.ndarray
) -> Iterator[tuple]:
    """Yield, per split, the slice's contribution to both means and its net, min and max CDF gap."""
    baseline_size, *split_sizes = sizes
    for name, split_size, split_counts in zip(splits, split_sizes, counts[1:]):
        if baseline_size and split_size:
            cdf_gaps = (
                split_counts.cumsum() / split_size - counts[0].cumsum() / baseline_size
            )
            partial_means = (
                counts[0] @ values / baseline_size,
                split_counts @ values / split_size,
            )
            yield name, *partial_means, cdf_gaps[-1], cdf_gaps.min(), cdf_gaps.max()
