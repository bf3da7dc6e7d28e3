"""Expressions and aggregates over ``array<double>`` feature vectors."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_size,
    coalesce,
    exists,
    expr,
    get,
    isnull,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from eralens.schema import FEATURE_COUNT


def is_finite(value: Column) -> Column:
    """False for NaN and infinite values. Spark orders NaN above every other double."""
    return F.abs(value) < math.inf


def all_finite(vector: Column) -> Column:
    """True if the vector is non-empty with no null, NaN or infinite elements; else false or null.

    ``array_contains`` returns null if there is a null element and no match, which detects nulls
    without a higher-order function. Using one would disable codegen for the whole filter.
    """
    return (array_max(vector) < math.inf) & ~array_contains(vector, -math.inf)


def has_nulls(vector: Column) -> Column:
    """True if any element is null. Only vectors that fail the ``all_finite`` check are scanned."""
    return when(all_finite(vector), False).otherwise(exists(vector, isnull))


def get_feature(index: int, width: int = FEATURE_COUNT) -> Column:
    """Return the element of ``features`` at zero-based ``index``, or null if it is missing."""
    if not 0 <= index < width:
        raise IndexError(f"feature position {index} is outside 0 to {width - 1}")
    return get("features", index)


def feature_indices(width: int = FEATURE_COUNT) -> Column:
    """Return an array of all feature indices."""
    return sequence(lit(0), lit(width - 1))


def vector_sum(column: str, width: int = FEATURE_COUNT) -> Column:
    """Aggregate a vector column into its element-wise sum.

    Scalar sums allow hash aggregation and partial aggregation before the shuffle. With one shared
    count they need half the buffers of averages and stay within whole-stage codegen.
    """
    sums = ", ".join(f"sum(get(`{column}`, {index}))" for index in range(width))
    return expr(f"array({sums})")


def running_vector_sum(
    column: str, window: WindowSpec, width: int = FEATURE_COUNT
) -> Column:
    """Return the element-wise sum of a vector column over a window."""
    return array(*(F.sum(get(column, index)).over(window) for index in range(width)))


def divide_vector(vector: Column | str, divisor: Column) -> Column:
    """Divide each element by ``divisor``, or return null if it is zero."""
    return when(divisor != 0, transform(vector, lambda value: value / divisor))


def subtract_vectors(left: Column | str, right: Column | str) -> Column:
    """Return the element-wise difference ``left - right``."""
    return zip_with(left, right, lambda a, b: a - b)


def euclidean_distance(left: str, right: str, width: int = FEATURE_COUNT) -> Column:
    """Return the Euclidean distance between two vector columns, unrolled to allow codegen."""
    diffs = (
        f"(get(`{left}`, {index}) - get(`{right}`, {index}))" for index in range(width)
    )
    return sqrt(expr(" + ".join(f"{diff} * {diff}" for diff in diffs)))


def vector_fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash to shuffle in place of a vector that is only needed for comparison.

    Vectors that are equal by value share a fingerprint: NaN equals NaN, negative zero equals
    zero and null equals null. Spark's hash skips nulls, so their positions are hashed as well.
    """
    length = coalesce(array_size(vector), lit(-1))
    null_mask = when(has_nulls(vector), transform(vector, isnull))
    return struct(
        xxhash64(lit(1), length, null_mask, vector).alias("high"),
        xxhash64(lit(2), length, null_mask, vector).alias("low"),
    )
