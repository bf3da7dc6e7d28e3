"""Detect multivariate feature drift by classifying training records against later ones.

Each class is modelled as a Gaussian, fitted in a single scan. The two fits yield three increasingly
expressive classifiers:

- ``marginal`` uses only per-feature means and variances, like a comparison of means.
- ``linear`` uses the pooled covariance, so it detects shifts relative to the feature correlations.
- ``quadratic`` allows each class its own covariance.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from eralens.functions.records import is_held_out
from eralens.operators.covariance import as_square, compute_covariance_summaries
from eralens.operators.ranks import compute_target_correlations
from eralens.plans.matrices import as_matrix
from eralens.plans.workspace import settled
from eralens.schema import TRAINING_SPLIT

CLASSIFIERS = ("marginal", "linear", "quadratic")

# Shrink each class covariance toward the pooled covariance with the weight of this many records.
_PRIOR_RECORDS = 500

_REPORT_SCHEMA = (
    "feature_index int, mean_shift double, joint_shift double, divergence double, "
    "shift_rank int, marginal_auc double, linear_auc double, quadratic_auc double"
)


class _Gaussian(NamedTuple):
    mean: np.ndarray
    covariance: np.ndarray

    def without(self, index: int) -> "_Gaussian":
        mask = np.arange(len(self.mean)) != index
        return _Gaussian(self.mean[mask], self.covariance[np.ix_(mask, mask)])

    def surprise(self, points: np.ndarray) -> np.ndarray:
        """Return each point's squared Mahalanobis distance from the mean."""
        offsets = points - self.mean
        return np.einsum("ij,ij->i", offsets @ np.linalg.inv(self.covariance), offsets)


def measure_split_shift(
    records: DataFrame,
    base_split: str = TRAINING_SPLIT,
    later_splits: Sequence[str] = ("test", "live"),
) -> DataFrame:
    """Return one row per feature measuring drift from ``base_split`` to ``later_splits``.

    ``mean_shift`` is the feature's marginal shift in standard deviations, and ``joint_shift`` is
    the same for its residual given the other features. ``divergence``, which determines
    ``shift_rank``, is the drop in symmetric Kullback-Leibler divergence when the feature is removed.
    ROC AUCs are measured on held-out records; 0.5 means no drift was detected.

    The result is empty if either class has no records to fit on.
    """
    labelled_df = records.filter(
        col("data_type").isin(base_split, *later_splits)
    ).select(
        "features",
        (col("data_type") != base_split).alias("is_later"),
        is_held_out().alias("held_out"),
    )
    summaries = sorted(
        compute_covariance_summaries(
            labelled_df.filter(~col("held_out")), ["is_later"]
        ).collect()
    )
    if len(summaries) < 2:
        return records.sparkSession.createDataFrame([], _REPORT_SCHEMA)

    counts = [row.record_count for row in summaries]
    means = [np.frombuffer(row.mean) for row in summaries]
    scatter_matrices = [
        f.T @ f for f in (as_square(np.frombuffer(row.factor)) for row in summaries)
    ]
    pooled_cov = sum(scatter_matrices) / sum(counts)
    # Regularize the diagonal: constant or duplicated features would make the matrix singular.
    pooled_cov += np.diag(
        np.where(pooled_cov.diagonal() > 0, 1e-6 * pooled_cov.diagonal(), 1.0)
    )
    class_covs = [
        (s + _PRIOR_RECORDS * pooled_cov) / (n + _PRIOR_RECORDS)
        for s, n in zip(scatter_matrices, counts)
    ]
    models = {
        "marginal": [_Gaussian(mean, np.diag(pooled_cov.diagonal())) for mean in means],
        "linear": [_Gaussian(mean, pooled_cov) for mean in means],
        "quadratic": list(map(_Gaussian, means, class_covs)),
    }
    aucs = _compute_aucs(labelled_df.filter("held_out"), models)
    report = _build_report(*models["quadratic"], pooled_cov, aucs)
    return records.sparkSession.createDataFrame(report, _REPORT_SCHEMA)


def _compute_aucs(
    labelled_df: DataFrame, models: dict[str, list[_Gaussian]]
) -> dict[str, float]:
    """Return each classifier's ROC AUC, with later records as positives and ties counting half."""

    @arrow_udf("array<double>")
    def score(vectors: pa.Array) -> pa.Array:
        points = as_matrix(vectors)
        scores = [
            base.surprise(points) - later.surprise(points)
            for base, later in models.values()
        ]
        return pa.array(np.column_stack(scores).tolist())

    target = col("is_later").cast("int").alias("target")
    scored_df = labelled_df.select(
        "held_out", score("features").alias("features"), target
    )
    auc_rows = compute_target_correlations(settled(scored_df), "held_out").collect()
    return {list(models)[row.feature_index]: row.auc for row in auc_rows}


def _divergence(a: _Gaussian, b: _Gaussian) -> float:
    def kl_divergence(p: _Gaussian, q: _Gaussian) -> float:
        trace_term = np.trace(np.linalg.solve(q.covariance, p.covariance))
        return (trace_term + q.surprise(p.mean[None])[0] - len(p.mean)) / 2

    return kl_divergence(a, b) + kl_divergence(b, a)


def _build_report(
    base: _Gaussian, later: _Gaussian, pooled_cov: np.ndarray, aucs: dict
) -> pa.Table:
    shift = later.mean - base.mean
    precision = np.linalg.inv(pooled_cov)
    feature_indices = np.arange(len(shift))
    remaining_divergence = np.array(
        [_divergence(base.without(i), later.without(i)) for i in feature_indices]
    )
    return pa.table(
        {
            "feature_index": feature_indices,
            "mean_shift": shift / np.sqrt(pooled_cov.diagonal()),
            "joint_shift": precision @ shift / np.sqrt(precision.diagonal()),
            "divergence": _divergence(base, later) - remaining_divergence,
            "shift_rank": remaining_divergence.argsort(stable=True).argsort() + 1,
            **{f"{name}_auc": [aucs.get(name)] * len(shift) for name in CLASSIFIERS},
        }
    )
