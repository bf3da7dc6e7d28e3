"""Exact feature medians per era, for eras of any size.

Large eras use an iterative search based on Floyd-Rivest selection. Each pass counts the values on
either side of a bracketing interval and samples those inside it, then uses the sample to choose a
much narrower bracket. Sampling only guides the search: a median is accepted only once exact counts
confirm it.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, listagg, lit

from eralens.plans.columns import (
    dispatch_by_group_size,
    pack_column_chunks,
    map_columns,
)
from eralens.plans.joins import prepare_lookup
from eralens.plans.limits import MAX_COLUMN_VALUES
from eralens.plans.matrices import map_summaries, packed_length
from eralens.plans.workspace import cached, written

_GROUP_KEYS = ["era", "feature_index"]
_MEDIANS_SCHEMA = "record_count bigint, median_value double, median_deviation double"
_COUNT_COLUMNS = ("below_low", "up_to_low", "below_high", "up_to_high")
_PROBE_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _COUNT_COLUMNS), "drawn binary"]
)
_BRACKET_SCHEMA = "low double, high double, share double, median double"

# A smaller sample would not reliably narrow the bracket.
_MIN_SAMPLE_SIZE = 100


def compute_feature_medians(records: DataFrame) -> DataFrame:
    """Compute exact ``median_value`` and ``median_deviation`` (unscaled MAD) per era and feature."""
    return dispatch_by_group_size(
        records,
        "era",
        bounded=lambda df: map_columns(
            df, "era", _compute_column_medians, _MEDIANS_SCHEMA
        ),
        unbounded=_compute_medians_distributed,
    )


def _compute_column_medians(values: np.ndarray) -> Iterator[tuple]:
    median = np.median(values)
    yield len(values), median, np.median(np.abs(values - median))


def _compute_medians_distributed(records: DataFrame) -> DataFrame:
    with cached(pack_column_chunks(records, ["era"])) as chunks:
        column_stats = chunks.groupBy(*_GROUP_KEYS).agg(
            F.sum(packed_length("piece")).alias("record_count")
        )
        medians = _search_medians(
            chunks, column_stats.withColumn("center", lit(None).cast("double"))
        )
        deviations = _search_medians(
            chunks, medians.withColumn("center", col("median"))
        )
    return deviations.withColumnsRenamed(
        {"center": "median_value", "median": "median_deviation"}
    )


def _search_medians(chunks: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Add the ``median`` of each column, or of its absolute deviations from ``center`` if set."""
    sample_size = max(MAX_COLUMN_VALUES.of(chunks.sparkSession) // 16, _MIN_SAMPLE_SIZE)
    passthrough_cols = [*_GROUP_KEYS, "record_count", "center"]
    brackets = column_stats.select(*passthrough_cols).withColumns(
        {
            "low": lit(-math.inf),
            "high": lit(math.inf),
            "share": sample_size / col("record_count"),
            "median": lit(None).cast("double"),
        }
    )
    is_unresolved = col("median").isNull()
    while not brackets.filter(is_unresolved).isEmpty():
        lookup = prepare_lookup(brackets.filter(is_unresolved))
        inputs = chunks.join(lookup.drop("record_count", "median"), _GROUP_KEYS)
        probes = (
            map_summaries(inputs, _GROUP_KEYS, _probe, _PROBE_SCHEMA)
            .groupBy(*_GROUP_KEYS)
            .agg(
                array(*map(F.sum, _COUNT_COLUMNS)).alias("counts"),
                listagg("drawn").alias("drawn"),
            )
            .join(lookup, _GROUP_KEYS)
            .select(
                *passthrough_cols,
                col("record_count").alias("size"),
                "low",
                "high",
                "counts",
                "drawn",
            )
        )
        narrowed = map_summaries(
            probes,
            passthrough_cols,
            partial(_narrow_bracket, sample_size),
            _BRACKET_SCHEMA,
        )
        brackets = written(narrowed.unionByName(brackets.filter(~is_unresolved)))
    return brackets.select(*passthrough_cols, "median")


def _probe(
    piece: np.ndarray, center: float | None, low: float, high: float, share: float
) -> Iterator[tuple]:
    values = piece if center is None else np.abs(piece - center)
    masks = values < low, values <= low, values < high, values <= high
    candidates = values[masks[2] & ~masks[1]]
    sample = candidates[np.random.random(len(candidates)) < share]
    yield *map(np.count_nonzero, masks), sample.tobytes()


def _narrow_bracket(
    draw_size: int,
    size: int,
    low: float,
    high: float,
    counts: list[int],
    drawn: np.ndarray,
) -> Iterator[tuple]:
    below_low, up_to_low, below_high, up_to_high = counts
    candidate_count = max(below_high - up_to_low, 0)
    margin = 0 if len(drawn) == candidate_count else 2 * math.isqrt(len(drawn)) + 1
    pivots = np.r_[low, np.sort(drawn), high]

    def estimate_bounds(rank: int) -> tuple[float, float, bool]:
        """Return estimated bounds for the value at ``rank``, and whether they are exact."""
        if rank <= below_low:
            return -math.inf, low, False
        if rank <= up_to_low:
            return low, low, True
        if rank <= below_high:
            sample_rank = (rank - up_to_low) * len(drawn) // candidate_count
            return (
                *pivots.take([sample_rank - margin, sample_rank + margin], mode="clip"),
                margin == 0,
            )
        if rank <= up_to_high:
            return high, high, True
        return high, math.inf, False

    new_low, _, low_is_exact = estimate_bounds((size + 1) // 2)
    _, new_high, high_is_exact = estimate_bounds(size // 2 + 1)
    median = (new_low + new_high) / 2 if low_is_exact and high_is_exact else None

    samples_in_bracket = np.count_nonzero((drawn > new_low) & (drawn < new_high))
    expected_count = candidate_count * (samples_in_bracket + 1) / (len(drawn) + 1)
    expected_count += up_to_low * (new_low < low) + (size - below_high) * (
        new_high > high
    )
    yield new_low, new_high, draw_size / max(expected_count, 1), median
