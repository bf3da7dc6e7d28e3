"""Row filters, column projections and derived columns."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct

from eralens.functions.records import group_key, has_finite_features
from eralens.functions.vectors import get_feature
from eralens.schema import FEATURE_COUNT


def filter_finite_records(records: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Keep records with exactly ``width`` finite features, as required for statistics."""
    return records.filter(has_finite_features(width))


def filter_era_records(records: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Keep records with finite features and a non-null era."""
    return filter_finite_records(records, width).filter(col("era").isNotNull())


def get_value_range(df: DataFrame, column: Column) -> tuple[int, int]:
    """Return the min and max of an integer column, or ``(0, 0)`` if it has no values."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return min_value or 0, max_value or 0


def split_by_range(df: DataFrame, column: Column, num_splits: int) -> list[DataFrame]:
    """Split a DataFrame into ``num_splits`` equal-width ranges of a non-null integer column."""
    min_value, max_value = get_value_range(df, column)
    bounds = [
        min_value + (max_value + 1 - min_value) * i // num_splits
        for i in range(num_splits + 1)
    ]
    return [
        df.filter(column.between(start, end - 1)) for start, end in pairwise(bounds)
    ]


def select_fields(
    records: DataFrame,
    fields: Sequence[str],
    feature_indices: Sequence[int] = (),
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Select ``fields``, then ``feature_<i>`` for each index. Raise if an index is out of range."""
    return records.select(
        *fields, *(get_feature(i, width).alias(f"feature_{i}") for i in feature_indices)
    )


def explode_group_keys(records: DataFrame, key_names: Sequence[str]) -> DataFrame:
    """Explode each record into one row per key name, adding ``key_name`` and its ``group_key``."""
    key_structs = [
        struct(lit(name).alias("key_name"), group_key(name).alias("group_key"))
        for name in key_names
    ]
    return records.select("*", inline(array(*key_structs)))


def pair_with_feature(
    records: DataFrame,
    key_names: Sequence[str],
    feature_index: int,
    keep: Sequence[str] = (),
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Pair each group key with one feature as ``feature_value``, retaining the ``keep`` columns."""
    feature_value = get_feature(feature_index, width).alias("feature_value")
    keyed = explode_group_keys(records.select("*", feature_value), key_names)
    return keyed.select(*keep, "key_name", "group_key", "feature_value")


def compute_fields(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Select one column per entry. Expressions may reference the row's ``window`` or call a UDF."""
    return df.select(*(expr.alias(name) for name, expr in fields.items()))


def explode_features(df: DataFrame, vector_col: str, value_col: str) -> DataFrame:
    """Explode a vector column into one row per element, as ``feature_index`` and ``value_col``."""
    other_cols = [column for column in df.columns if column != vector_col]
    return df.select(
        *other_cols, posexplode(vector_col).alias("feature_index", value_col)
    )
