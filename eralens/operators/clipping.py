"""Sigma-clipped feature means per era, for eras of any size."""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from eralens.plans.columns import dispatch_by_group_size, map_columns
from eralens.plans.joins import prepare_lookup
from eralens.plans.matrices import cached_blocks, map_summaries, merge_summaries
from eralens.plans.workspace import written
from eralens.schema import FEATURE_COUNT

_CLIPPED_MEANS_SCHEMA = "kept_count bigint, dropped_count bigint, mean double"
_CLIP_STATE_SCHEMA = "record_count bigint, kept binary, is_final boolean"

# Added to the clipping threshold so that rounding error never drops values of a constant feature.
_TOLERANCE = 1e-9


class _Kept(NamedTuple):
    """Per-feature statistics of the retained values, which always form a contiguous range."""

    size: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray) -> "_Kept":
        return cls(*packed.reshape(len(cls._fields), -1))

    def pack(self) -> bytes:
        return np.array(self).tobytes()

    def survives(self, values: np.ndarray, deviations: float) -> np.ndarray:
        is_inlier = (
            np.abs(values - self.mean)
            <= deviations * np.sqrt(self.variance) + _TOLERANCE
        )
        return is_inlier & (values >= self.low) & (values <= self.high)


def compute_clipped_means(
    records: DataFrame,
    deviations: float = 3.0,
    passes: int = 10,
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Compute sigma-clipped means per era and feature, with ``kept_count`` and ``dropped_count``.

    Each pass drops values more than ``deviations`` population standard deviations from the mean
    of the retained values. Clipping stops when a pass drops nothing or the ``passes`` limit is hit.
    """
    if deviations < 1:
        raise ValueError(
            "clipping at less than one standard deviation could drop every value"
        )
    clip_column = partial(_clip_column, deviations, passes)
    return dispatch_by_group_size(
        records,
        "era",
        bounded=lambda df: map_columns(df, "era", clip_column, _CLIPPED_MEANS_SCHEMA),
        unbounded=lambda df: _clip_distributed(df, deviations, passes, width),
    )


def _clip_column(deviations: float, passes: int, values: np.ndarray) -> Iterator[tuple]:
    inliers = values
    for _ in range(passes):
        is_inlier = (
            np.abs(inliers - inliers.mean()) <= deviations * inliers.std() + _TOLERANCE
        )
        if is_inlier.all():
            break
        inliers = inliers[is_inlier]
    yield len(inliers), len(values) - len(inliers), inliers.mean()


def _clip_distributed(
    records: DataFrame, deviations: float, passes: int, width: int
) -> DataFrame:
    """Run each clipping pass map-side over cached blocks, shuffling only their moments."""

    def summarize_block(
        block: np.ndarray, previous_stats: np.ndarray | None = None
    ) -> Iterator[tuple]:
        points = block.reshape(-1, width)
        is_inlier = np.ones(points.shape, bool)
        if previous_stats is not None:
            is_inlier = _Kept.unpack(previous_stats).survives(points, deviations)
        yield len(points), _pool_moments(
            is_inlier, points, 0, points, points
        ).pack(), None

    def merge_stats(partials: Iterable[tuple]) -> Iterator[tuple]:
        counts, packed_stats, _ = zip(*partials)
        stats = _pool_moments(
            *np.stack([_Kept.unpack(packed) for packed in packed_stats], axis=1)
        )
        is_final = stats.survives(np.array([stats.low, stats.high]), deviations).all()
        yield sum(counts), stats.pack(), is_final

    def compute_era_stats(blocks: DataFrame) -> DataFrame:
        partials = map_summaries(blocks, ["era"], summarize_block, _CLIP_STATE_SCHEMA)
        return merge_summaries(partials, ["era"], merge_stats, _CLIP_STATE_SCHEMA)

    with cached_blocks(records, ["era"], "features") as blocks:
        era_stats = written(compute_era_stats(blocks))
        for _ in range(passes):
            unconverged = era_stats.filter("NOT is_final").select("era", "kept")
            if unconverged.isEmpty():
                break
            clipped = compute_era_stats(blocks.join(prepare_lookup(unconverged), "era"))
            era_stats = written(clipped.unionByName(era_stats.filter("is_final")))
    return map_summaries(
        era_stats.drop("is_final"),
        ["era"],
        _unpack_clipped_means,
        f"feature_index int, {_CLIPPED_MEANS_SCHEMA}",
    )


def _pool_moments(
    sizes: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
) -> _Kept:
    """Pool statistics across matrix rows, each describing a group of values or a single value."""
    is_nonempty = sizes > 0
    size = sizes.sum(axis=0)
    low = lows.min(axis=0, where=is_nonempty, initial=np.inf)
    high = highs.max(axis=0, where=is_nonempty, initial=-np.inf)
    mean = np.einsum("ij,ij->j", sizes, means) / np.maximum(size, 1)
    second_moments = variances + np.where(is_nonempty, means - mean, 0) ** 2
    variance = np.einsum("ij,ij->j", sizes, second_moments) / np.maximum(size, 1)
    return _Kept(size, mean, variance, low, high)


def _unpack_clipped_means(record_count: int, packed: np.ndarray) -> Iterator[tuple]:
    stats = _Kept.unpack(packed)
    for index, (size, mean) in enumerate(zip(stats.size.astype(int), stats.mean)):
        yield index, size, record_count - size, mean
