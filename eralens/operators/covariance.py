"""Covariances, correlations and principal components, computed in a single scan of the records.

A set of vectors is summarized by its count, its mean, and a triangular factor R of the centered
vectors, where R'R is the scatter matrix. These summaries merge exactly (tall-skinny QR) and avoid
the catastrophic cancellation that affects sums of squares when the data has large outliers.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    min_by,
    octet_length,
    repeat,
    unhex,
    when,
    zeroifnull,
)

from eralens.plans.matrices import map_matrices, map_summaries, merge_summaries

_SUMMARY_SCHEMA = "record_count bigint, mean binary, factor binary"


def compute_covariance_summaries(
    df: DataFrame, keys: Sequence[str], vector_col: str = "features"
) -> DataFrame:
    """Compute ``record_count`` per key, along with ``mean`` and ``factor`` as packed doubles.

    A column that is constant within a key is exactly zero in that key's factor.
    """
    partials = map_matrices(df, keys, vector_col, _summarize_points, _SUMMARY_SCHEMA)
    return merge_summaries(partials, keys, _combine_summaries, _SUMMARY_SCHEMA)


def compute_correlation_matrix(records: DataFrame) -> DataFrame:
    """Compute the covariance, correlation and within-era correlation of every feature pair.

    A correlation is null if either feature has zero variance.
    """
    era_summaries = compute_covariance_summaries(records, ["era"])
    # Zeroing the era means before merging leaves only the within-era variance.
    zero_mean = unhex(repeat(lit("00"), octet_length("mean")))
    variants = era_summaries.withColumn(
        "within", explode(lit([False, True]))
    ).withColumn("mean", when(col("within"), zero_mean).otherwise(col("mean")))
    merged = merge_summaries(
        variants.drop("era"), ["within"], _combine_summaries, _SUMMARY_SCHEMA
    ).agg(
        zeroifnull(F.max("record_count")).alias("record_count"),
        min_by("factor", "within").alias("overall"),
        max_by("factor", "within").alias("within_era"),
    )
    schema = (
        "feature_a int, feature_b int, covariance double, correlation double, "
        "within_era_correlation double"
    )
    return map_summaries(merged, [], _compute_pairwise_stats, schema)


def compute_principal_components(records: DataFrame, count: int = 5) -> DataFrame:
    """Compute the leading eigenvectors of the sample covariance matrix, with one row per loading.

    Features are not scaled. Each eigenvector's sign is chosen so that its largest loading by
    magnitude is positive. Returns no rows if all features have zero variance.
    """
    schema = "component int, feature_index int, loading double, eigenvalue double, variance_share double"
    return map_summaries(
        compute_covariance_summaries(records, []),
        [],
        partial(_extract_components, count),
        schema,
    )


def as_square(factor: np.ndarray) -> np.ndarray:
    """Reshape a packed factor into a square matrix."""
    return factor.reshape(math.isqrt(len(factor)), -1)


def _summarize_points(
    points: np.ndarray,
    counts: np.ndarray | None = None,
    factors: Iterable[np.ndarray] = (),
) -> Iterator[tuple]:
    """Summarize raw records, or merge partial summaries given their means, counts and factors."""
    counts = np.ones(len(points)) if counts is None else counts
    # Averaging offsets from the first point keeps the mean of a constant column exact.
    mean = points[0] + counts @ (points - points[0]) / counts.sum()
    offsets = (points - mean) * np.sqrt(counts)[:, None]
    r_factor = np.linalg.qr(np.vstack([offsets, *factors]), mode="r")
    factor = np.zeros((len(mean), len(mean)))
    factor[: len(r_factor)] = r_factor
    yield int(counts.sum()), mean.tobytes(), factor.tobytes()


def _combine_summaries(summaries: Iterable[tuple]) -> Iterator[tuple]:
    counts, means, factors = zip(*summaries)
    return _summarize_points(np.array(means), np.array(counts), map(as_square, factors))


def _compute_pairwise_stats(
    count: int, overall: np.ndarray, within: np.ndarray
) -> Iterator[tuple]:
    if count < 2:
        return
    overall, within = (
        as_square(factor).T @ as_square(factor) for factor in (overall, within)
    )

    def compute_correlation(scatter: np.ndarray, a: int, b: int) -> float | None:
        scale = math.sqrt(scatter[a, a]) * math.sqrt(scatter[b, b])
        if not scale:
            return None
        return 1.0 if a == b else scatter[a, b] / scale

    for a, b in zip(*np.triu_indices(len(overall))):
        covariance = overall[a, b] / (count - 1)
        yield a, b, covariance, compute_correlation(overall, a, b), compute_correlation(
            within, a, b
        )


def _extract_components(
    wanted: int, count: int, mean: np.ndarray, factor: np.ndarray
) -> Iterator[tuple]:
    if not factor.any():
        return
    _, singular_values, eigenvectors = np.linalg.svd(as_square(factor))
    variances = singular_values**2 / (count - 1)
    for component, (variance, eigenvector) in enumerate(
        zip(variances, eigenvectors[:wanted]), 1
    ):
        sign = np.sign(eigenvector[np.abs(eigenvector).argmax()])
        for index, loading in enumerate(sign * eigenvector):
            yield component, index, loading, variance, variance / variances.sum()
