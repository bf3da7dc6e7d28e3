"""Regularized logistic regression on the target, fitted with Newton's method.

There are few enough features to compute the full Hessian in each pass. Fitting converges in about
six passes where a quasi-Newton method needs dozens, and multiple models share each pass.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    concat,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
)

from eralens.functions.records import parse_era_number, has_binary_target, is_held_out
from eralens.plans.joins import prepare_lookup
from eralens.plans.matrices import as_matrix, repeated_sums
from eralens.schema import FEATURE_COUNT

PENALTY = 0.0005

# Scales each feature's quadratic term: its squared distance from the midpoint of [0, 1].
_CURVATURE_SCALE = 3.0

_CONVERGED_DECREMENT = 1e-17
_ROUNDING_TOLERANCE = 1e-13
_MAX_PASSES = 500
_MIN_PROBABILITY = 1e-12


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. ``bend_weights`` holds the quadratic weights and is empty if it is linear."""

    intercept: float
    weights: list[float]
    bend_weights: list[float]
    objective: float
    training_count: int

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    @classmethod
    def from_json(cls, text: str) -> LogisticModel:
        return cls(**json.loads(text))

    def margins(self, points: np.ndarray) -> np.ndarray:
        """Return the log odds of target 1, summed row by row so identical rows get equal scores."""
        coefficients = np.array([self.intercept, *self.weights, *self.bend_weights])
        return (
            _build_design_matrix(points, bool(self.bend_weights)) * coefficients
        ).sum(axis=1)


class ModelCandidate(NamedTuple):
    """Settings for a model trained on the folds below ``below_fold``, excluding ``left_out``.

    ``sparsity`` is an additional elastic net penalty on the sum of ``|w| + w * w`` over the weights.
    """

    below_fold: int = 1
    curved: bool = False
    left_out: int = -1
    sparsity: float = 0.0


def fit_candidates(
    records: DataFrame,
    candidates: Sequence[ModelCandidate],
    fold: Column,
    penalty: float = PENALTY,
    width: int = FEATURE_COUNT,
) -> dict[ModelCandidate, LogisticModel]:
    """Fit each candidate by minimizing mean log loss plus ``penalty`` times the squared weights.

    The intercept is not regularized, and only records with a target of 0 or 1 are used. Candidates
    whose training data is missing a class are omitted from the result.
    """
    example = concat("features", array(col("target"), fold).cast("array<double>"))
    examples_df = records.filter(has_binary_target()).select(example.alias("example"))
    optimizers = [
        _NewtonOptimizer(candidate, penalty, width) for candidate in candidates
    ]
    with repeated_sums(examples_df, "example", width + 2) as sum_blocks:
        for _ in range(_MAX_PASSES):
            active = [opt for opt in optimizers if not opt.finished]
            if not active:
                return {opt.candidate: opt.model for opt in optimizers if opt.model}
            sums = sum_blocks(
                partial(
                    _compute_loss_and_derivatives,
                    [(opt.candidate, opt.trial) for opt in active],
                )
            )
            for opt, trial_sums in zip(active, sums):
                opt.update(trial_sums)
    raise ArithmeticError(
        f"a logistic fit has not converged after {_MAX_PASSES} passes"
    )


def fit_linear_model(
    records: DataFrame, width: int = FEATURE_COUNT
) -> LogisticModel | None:
    """Fit a linear model on all records, or return ``None`` if a class is missing."""
    return fit_candidates(records, [ModelCandidate()], lit(0), width=width).get(
        ModelCandidate()
    )


def fit_best_model(
    records: DataFrame, width: int = FEATURE_COUNT
) -> LogisticModel | None:
    """Return a model with quadratic terms if they improve held-out log loss, else a linear model.

    The improvement must exceed its standard error. The returned model is trained on all records.
    """
    held_out = is_held_out()
    candidates = [
        ModelCandidate(num_folds, quadratic)
        for num_folds in (1, 2)
        for quadratic in (False, True)
    ]
    models = fit_candidates(records, candidates, held_out.cast("int"), width=width)
    linear_trial, quadratic_trial, linear_model, quadratic_model = map(
        models.get, candidates
    )
    if linear_trial is None:
        return linear_model
    improvement = log_loss(predict_margin(linear_trial)) - log_loss(
        predict_margin(quadratic_trial)
    )
    exceeds_std_error = avg(improvement) > try_divide(
        stddev_samp(improvement), sqrt(F.count("*"))
    )
    use_quadratic = (
        records.filter(has_binary_target() & held_out).agg(exceeds_std_error).first()[0]
    )
    return quadratic_model if use_quadratic else linear_model


def predict_margin(model: LogisticModel) -> Column:
    """Return the model's log odds for the ``features`` column."""
    return predict_margin_by_fold({0: model}, lit(0))


def predict_probability(model: LogisticModel) -> Column:
    """Return the predicted probability of target 1, clipped to lie strictly between 0 and 1."""
    probability = 1 / (1 + exp(-predict_margin(model)))
    return least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )


def log_loss(log_odds: Column) -> Column:
    """Return the log loss of ``log_odds`` against the ``target`` column, avoiding overflow."""
    neg_margin = log_odds * (1 - 2 * col("target"))
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))


def evaluate_walk_forward(
    records: DataFrame, num_folds: int = 5, width: int = FEATURE_COUNT
) -> DataFrame:
    """Return each numbered era's ``log_loss`` under a linear model trained on all earlier folds.

    Eras are split into ``num_folds`` consecutive folds of roughly equal length. The first fold is
    used only for training.
    """
    labelled_df = records.filter(has_binary_target()).select(
        "era", "features", "target"
    )
    eras_df = (
        labelled_df.select("era")
        .distinct()
        .withColumn("era_no", parse_era_number())
        .dropna()
    )
    rank = row_number().over(Window.orderBy("era_no")) - 1
    fold = floor(num_folds * rank / F.count("*").over(Window.partitionBy())).cast("int")
    with_fold_df = labelled_df.join(
        prepare_lookup(eras_df.withColumn("fold", fold)), "era"
    )

    candidates = [ModelCandidate(fold_id) for fold_id in range(1, num_folds)]
    fitted_models = fit_candidates(with_fold_df, candidates, col("fold"), width=width)
    models = {candidate.below_fold: model for candidate, model in fitted_models.items()}
    training_counts = [
        models[fold_id].training_count if fold_id in models else 0
        for fold_id in range(num_folds)
    ]
    return (
        with_fold_df.filter(col("fold").isin(list(models)))
        .withColumn("loss", log_loss(predict_margin_by_fold(models, col("fold"))))
        .groupBy("era_no", "fold")
        .agg(
            get(lit(training_counts), col("fold")).cast("long").alias("training_count"),
            F.count("*").alias("record_count"),
            avg("loss").alias("log_loss"),
        )
    )


def predict_margin_by_fold(models: dict[int, LogisticModel], fold: Column) -> Column:
    """Return each record's log odds using the model for its fold."""

    @arrow_udf("double")
    def score(vectors: pa.Array, fold_ids: pa.Array) -> pa.Array:
        points = as_matrix(vectors)
        margins = np.full(len(vectors), np.nan)
        for fold_id, model in models.items():
            in_fold = fold_ids.to_numpy() == fold_id
            margins[in_fold] = model.margins(points[in_fold])
        return pa.array(margins)

    return score("features", fold)


def _build_design_matrix(points: np.ndarray, quadratic: bool) -> np.ndarray:
    quadratic_terms = (
        [_CURVATURE_SCALE * (points.clip(0, 1) - 0.5) ** 2] if quadratic else []
    )
    return np.column_stack([np.ones(len(points)), points, *quadratic_terms])


def _compute_loss_and_derivatives(
    trials: list[tuple[ModelCandidate, np.ndarray]], block: np.ndarray
) -> np.ndarray:
    """Return a matrix per trial: counts and loss in row 0, gradient in row 1, then the Hessian."""
    max_size = max(3, *(len(coefficients) for _, coefficients in trials))
    sums = np.zeros((len(trials), 2 + max_size, max_size))
    for trial_sums, (candidate, coefficients) in zip(sums, trials):
        rows = block[
            (block[:, -1] < candidate.below_fold) & (block[:, -1] != candidate.left_out)
        ]
        design = _build_design_matrix(rows[:, :-2], candidate.curved)
        target = rows[:, -2]
        sign = 1 - 2 * target
        loss = np.logaddexp(0, sign * (design @ coefficients))
        error_prob = -np.expm1(-loss)
        weighted_design = design * np.sqrt(error_prob * (1 - error_prob))[:, None]
        size = len(coefficients)
        trial_sums[0, :3] = len(rows), target.sum(), loss.sum()
        trial_sums[1, :size] = (sign * error_prob) @ design
        trial_sums[2 : 2 + size, :size] = weighted_design.T @ weighted_design
    return sums


class _NewtonOptimizer:
    """Newton's method state for one candidate.

    The caller evaluates the loss and derivatives at ``trial`` and passes them to ``update``.
    """

    def __init__(self, candidate: ModelCandidate, penalty: float, width: int):
        self.candidate = candidate
        self.model: LogisticModel | None = None
        self.finished = False
        self.trial = self._best = np.zeros(1 + width * (1 + candidate.curved))
        self._penalties = np.r_[
            0, np.full(len(self.trial) - 1, penalty + candidate.sparsity)
        ]
        self._costs = np.r_[0, np.full(len(self.trial) - 1, candidate.sparsity)]
        self._width = width

    def update(self, sums: np.ndarray) -> None:
        count, positive_count, loss = sums[0, :3]
        if positive_count in (0, count):
            self.finished = True
            return
        objective = (
            loss / count
            + self._penalties @ self.trial**2
            + self._costs @ abs(self.trial)
        )
        if self.model and objective > self.model.objective + _ROUNDING_TOLERANCE:
            self.trial = (self.trial + self._best) / 2
            return

        self._best, size = self.trial, len(self.trial)
        intercept, *weights = self._best.tolist()
        self.model = LogisticModel(
            intercept,
            weights[: self._width],
            weights[self._width :],
            float(objective),
            int(count),
        )
        gradient = sums[1, :size] / count + 2 * self._penalties * self._best
        hessian = sums[2 : 2 + size, :size] / count + np.diag(2 * self._penalties)
        if self.candidate.sparsity:
            linear_term = hessian @ self._best - gradient
            step = self._best - _minimize_l1_quadratic(
                hessian, linear_term, self._costs, self._best
            )
        else:
            step = _solve_scaled_system(hessian, gradient)
        self.trial = self._best - step
        self.finished = step @ hessian @ step < _CONVERGED_DECREMENT


def _solve_scaled_system(hessian: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    # Scale to a unit diagonal so a feature with extreme outliers does not dominate the others.
    scale = np.sqrt(hessian.diagonal())
    return np.linalg.lstsq(hessian / np.outer(scale, scale), rhs / scale)[0] / scale


def _minimize_l1_quadratic(
    hessian: np.ndarray,
    linear_term: np.ndarray,
    l1_penalties: np.ndarray,
    x0: np.ndarray,
) -> np.ndarray:
    """Minimize ``x @ hessian @ x / 2 - linear_term @ x + l1_penalties @ abs(x)``.

    A coordinate descent sweep selects the signs. The problem is then solved exactly for those
    signs, removing any weight that reaches zero along the way from the active set.
    """
    x = x0.copy()
    for _ in range(_MAX_PASSES):
        for index, row in enumerate(hessian):
            partial_residual = linear_term[index] - row @ x + row[index] * x[index]
            x[index] = (
                np.sign(partial_residual)
                * max(abs(partial_residual) - l1_penalties[index], 0)
                / row[index]
            )
        while True:
            active = (x != 0) | (l1_penalties == 0)
            solution = np.zeros_like(x)
            solution[active] = _solve_scaled_system(
                hessian[np.ix_(active, active)],
                (linear_term - l1_penalties * np.sign(x))[active],
            )
            sign_changes = np.flatnonzero(l1_penalties * solution * x < 0)
            if not len(sign_changes):
                break
            step_sizes = x[sign_changes] / (x - solution)[sign_changes]
            x += step_sizes.min() * (solution - x)
            x[sign_changes[step_sizes.argmin()]] = 0
        x = solution
        if (abs(linear_term - hessian @ x) <= l1_penalties + _ROUNDING_TOLERANCE)[
            ~active
        ].all():
            return x
    raise ArithmeticError("a sparse fit has not settled on its weights")
