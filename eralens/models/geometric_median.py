"""Compute each era's geometric median: the point minimizing total distance to its records.

The search runs Weiszfeld's algorithm on slightly smoothed distances, which avoids a special case
when the median coincides with a record. Each pass also tries larger steps and momentum steps to
speed up progress where the objective is flat. It stops when a lower bound from the dual problem
certifies that the point is within tolerance.

The search is initialized from a small sample of each era. Every pass then scans all records as
packed blocks in their existing partitions, and only partial sums are shuffled.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from eralens.plans.joins import prepare_lookup
from eralens.plans.matrices import (
    cached_blocks,
    map_summaries,
    merge_summaries,
    pack,
    packed_length,
    reduce_summaries,
)
from eralens.plans.workspace import written
from eralens.schema import FEATURE_COUNT

# Approximate number of records sampled per era for initialization.
_SAMPLE_ROWS = 4096

# One row per trial point: multipliers for the Weiszfeld step and the sum of the last two moves.
_TRIAL_COEFFICIENTS = np.array([[1, 0], [2, 0], [16, 0], [1, 1], [1, 4], [1, 32]])

_MIN_SMOOTHING = 1e-11
_MAX_STEPS = 1000
_MAX_PASSES = 200

_SEARCH_STATE_SCHEMA = (
    "record_count bigint, center array<double>, mean_distance double, proven boolean, "
    "previous array<double>, step array<double>, drift array<double>"
)


class _SearchState(NamedTuple):
    """The current best estimate and the search directions for the next iteration."""

    record_count: int
    center: ArrayLike
    mean_distance: float
    proven: bool
    previous: ArrayLike
    step: ArrayLike
    drift: ArrayLike

    def trials(self) -> np.ndarray:
        return self.center + _TRIAL_COEFFICIENTS @ [self.step, self.drift]


def compute_geometric_medians(
    records: DataFrame, tolerance: float = 1e-4, width: int = FEATURE_COUNT
) -> DataFrame:
    """Return a ``center`` per era that minimizes ``mean_distance`` to a relative ``tolerance``."""
    with cached_blocks(records, ["era"], "features") as blocks_df:
        states_df = written(_initialize_searches(records, blocks_df, width, tolerance))
        for _ in range(_MAX_PASSES):
            unconverged_df = states_df.filter(~col("proven"))
            if unconverged_df.isEmpty():
                return states_df.select(
                    "era", "record_count", "center", "mean_distance"
                )
            updated_df = _run_search_pass(blocks_df, unconverged_df, tolerance)
            states_df = written(updated_df.unionByName(states_df.filter("proven")))
    raise ArithmeticError(
        f"a geometric median is still unproven after {_MAX_PASSES} passes"
    )


def _initialize_searches(
    records: DataFrame, blocks_df: DataFrame, width: int, tolerance: float
) -> DataFrame:
    """Initialize each era's search state from the geometric median of a sample.

    Convergence carries over only if the sample covers the whole era. The sample is selected by a
    hash of ``row_id`` and sorted, so the result is independent of partitioning and row order.
    """

    def solve_sample(sample_rows: Iterable[tuple]) -> Iterator[_SearchState]:
        era_sizes, sample_blocks = zip(*sample_rows)
        points = np.concatenate(sample_blocks).reshape(-1, width)
        state = _solve(points[np.lexsort(points.T)], tolerance)
        yield state._replace(proven=state.proven and len(points) == era_sizes[0])

    era_size = (F.sum(packed_length("block")) / width).cast("long").alias("size")
    with_size_df = records.join(
        prepare_lookup(blocks_df.groupBy("era").agg(era_size)), "era"
    )
    sample_df = with_size_df.filter(pmod(xxhash64("row_id"), "size") < _SAMPLE_ROWS)
    return reduce_summaries(
        pack(sample_df, ["era", "size"], "features"),
        ["era"],
        solve_sample,
        _SEARCH_STATE_SCHEMA,
    )


def _run_search_pass(
    blocks_df: DataFrame, states_df: DataFrame, tolerance: float
) -> DataFrame:
    def evaluate_block(block: np.ndarray, *fields: object) -> Iterator[tuple]:
        state = _SearchState(*fields)
        yield (
            _evaluate_trial_points(
                block.reshape(-1, len(state.center)), state, tolerance
            ).tobytes(),
        )

    def merge_sums(partial_sums: Iterable[tuple]) -> Iterator[tuple]:
        yield (sum(sums for (sums,) in partial_sums).tobytes(),)

    def update_state(sums: np.ndarray, *fields: object) -> Iterator[_SearchState]:
        yield _advance_search(
            _SearchState(*fields), sums.reshape(len(_TRIAL_COEFFICIENTS), -1), tolerance
        )

    states_df = prepare_lookup(states_df)
    partial_sums_df = map_summaries(
        blocks_df.join(states_df, "era"), ["era"], evaluate_block, "sums binary"
    )
    totals_df = merge_summaries(partial_sums_df, ["era"], merge_sums, "sums binary")
    return map_summaries(
        totals_df.join(states_df, "era"), ["era"], update_state, _SEARCH_STATE_SCHEMA
    )


def _solve(points: np.ndarray, tolerance: float) -> _SearchState:
    center = np.median(points, axis=0)
    mean_distance = np.linalg.norm(points - center, axis=1).mean()
    zero_step = np.zeros_like(center)
    state = _SearchState(
        len(points), center, mean_distance, False, center, zero_step, zero_step
    )
    for _ in range(_MAX_STEPS):
        state = _advance_search(
            state, _evaluate_trial_points(points, state, tolerance), tolerance
        )
        if state.proven:
            break
    return state


def _evaluate_trial_points(
    points: np.ndarray, state: _SearchState, tolerance: float
) -> np.ndarray:
    """Return, per trial point, the sums over ``points`` that :func:`_advance_search` needs."""
    smoothing = max(state.mean_distance * tolerance, _MIN_SMOOTHING)
    rows = []
    for trial in state.trials():
        offsets = points - trial
        squared_distances = np.einsum("ij,ij->i", offsets, offsets)
        smoothed_distances = np.sqrt(squared_distances + smoothing**2)
        weights = 1 / smoothed_distances
        totals = (
            smoothed_distances.sum(),
            len(points),
            np.sqrt(squared_distances).sum(),
            squared_distances @ weights,
        )
        rows.append([*totals, weights.sum(), *(weights @ offsets)])
    return np.array(rows)


def _advance_search(
    state: _SearchState, sums: np.ndarray, tolerance: float
) -> _SearchState:
    """Move to the best trial point and check convergence against the dual lower bound."""
    best_index = sums[:, 0].argmin()
    if not np.isfinite(sums[best_index]).all():
        raise OverflowError("the distances between an era's records overflow")
    (count, total_distance, dual_total, total_weight), neg_gradient = (
        sums[best_index, 1:5],
        sums[best_index, 5:],
    )
    center = state.trials()[best_index]
    step = neg_gradient / total_weight

    gradient_norm = np.linalg.norm(neg_gradient) / count
    lower_bound = (dual_total - gradient_norm * total_distance) / (1 + gradient_norm)
    within_tolerance = (
        total_distance <= lower_bound * (1 + tolerance) + 10 * _MIN_SMOOTHING * count
    )
    # Also stop if the step is within floating-point precision, as with nearly identical records.
    converged = bool(
        within_tolerance or (np.abs(step) <= np.spacing(np.abs(center))).all()
    )
    momentum = center - state.previous
    return _SearchState(
        int(count),
        center,
        total_distance / count,
        converged,
        state.center,
        step,
        momentum,
    )
