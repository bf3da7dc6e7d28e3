"""Per-era ridge regression on the target."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col

from eralens.functions.records import has_binary_target
from eralens.operators.covariance import as_square, compute_covariance_summaries
from eralens.plans.matrices import map_summaries


def fit_ridge_by_era(records: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit ridge regressions on the binary target and return a ``weight`` per era and feature.

    ``penalty`` is the L2 regularization strength; the ``intercept`` is not regularized. Records are
    scanned once, and each era is then fitted from its covariance summary.
    """
    examples_df = records.filter(has_binary_target()).select(
        "era", array_append("features", col("target").cast("double")).alias("example")
    )
    output_schema = (
        "feature_index int, weight double, intercept double, record_count bigint"
    )
    summaries_df = compute_covariance_summaries(examples_df, ["era"], "example")
    return map_summaries(
        summaries_df, ["era"], partial(_solve_ridge, penalty), output_schema
    )


def _solve_ridge(
    penalty: float, count: int, mean: np.ndarray, factor: np.ndarray
) -> Iterator[tuple]:
    width = len(mean) - 1
    # The L2 penalty is equivalent to one extra observation per feature with a target of zero.
    augmented = np.vstack(
        [as_square(factor), np.sqrt(penalty) * np.eye(width, width + 1)]
    )
    r_factor = np.linalg.qr(augmented, mode="r")
    weights = np.linalg.solve(r_factor[:width, :width], r_factor[:width, width]) + 0.0
    intercept = mean[width] - mean[:width] @ weights
    for index, weight in enumerate(weights):
        yield index, weight, intercept, count
