"""Full outer cogroups of keyed inputs, and vectors assembled from them.

Inputs are unioned and grouped rather than joined, which avoids join fan-out. The unioned data is in
long format, with the columns ``score_key``, ``feature_index`` (the input's index) and ``score``.
A bag holds all scores for one key and input, including duplicates.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    format_string,
    lit,
    map_from_entries,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from eralens.functions.vectors import feature_indices
from eralens.plans.workspace import settled
from eralens.schema import FEATURE_COUNT

_BAG_KEYS = ("score_key", "feature_index")


def cogroup(inputs: Mapping[str, DataFrame], key_col: str, value_col: str) -> DataFrame:
    """Return one row per key found in any input, with an array column of values for each input.

    All values for a key are collected into one row, so this is best suited to inputs with few rows
    per key, such as aggregates.
    """
    unioned = union_inputs(list(inputs.values()), key_col, value_col)
    return unioned.groupBy(col("score_key").alias(key_col)).agg(
        *(
            collect_list(when(col("feature_index") == index, col("score"))).alias(name)
            for index, name in enumerate(inputs)
        )
    )


def union_inputs(
    inputs: Sequence[DataFrame], key_col: str, value_col: str
) -> DataFrame:
    """Union keyed inputs into long format, tagging each row with the index of its input."""
    indexed_inputs = (
        df.select(key_col, lit(index), value_col).toDF(*_BAG_KEYS, "score")
        for index, df in enumerate(inputs)
    )
    return reduce(DataFrame.union, indexed_inputs)


def collect_score_bags(scores: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Collect the ``scores`` for every key and input in ascending order, along with their count.

    The bag is empty if the input lacks the key. A hot key is distributed across its inputs, but
    each bag must fit in one row; :func:`count_scores` returns the same data without that limit.
    """
    grouped = _filter_valid_scores(scores, width).groupBy(*_BAG_KEYS)
    bags = settled(grouped.agg(sort_array(collect_list("score")).alias("scores")))
    missing_indices = array_except(
        feature_indices(width), collect_list("feature_index")
    ).alias("lacking")
    per_key = bags.groupBy("score_key").agg(missing_indices)
    empty_bags = per_key.select("score_key", explode("lacking"), array())
    return bags.union(empty_bags).withColumn(
        "score_count", size("scores").cast("bigint")
    )


def count_scores(scores: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Count occurrences of each distinct score per key and input. Scales to bags of any size."""
    return (
        _filter_valid_scores(scores, width)
        .groupBy(*_BAG_KEYS, "score")
        .agg(count("*").alias("copies"))
    )


def assemble_vectors(
    scores: DataFrame, width: int = FEATURE_COUNT, *, strict: bool = False
) -> DataFrame:
    """Assemble one ``vector`` per key, requiring exactly one value from each input.

    A key with missing values (``empty_inputs``) or multiple values (``crowded_inputs``) gets a null
    vector, or fails the job if ``strict`` is set. Values are never deduplicated or imputed.
    """
    per_input = _aggregate_bags(scores, first("score"), width)
    per_key = per_input.groupBy("score_key").agg(
        _collect_index_map().alias("values"),
        (width - count("*")).cast("int").alias("empty_inputs"),
        count_if(col("score_count") > 1).cast("int").alias("crowded_inputs"),
    )
    is_valid = (col("empty_inputs") == 0) & (col("crowded_inputs") == 0)
    if strict:
        error_message = format_string(
            "key '%s' has %d empty and %d crowded inputs",
            "score_key",
            "empty_inputs",
            "crowded_inputs",
        )
        per_key = per_key.filter(
            when(is_valid, True).otherwise(raise_error(error_message))
        )
    vector = when(is_valid, _map_to_dense_array(col("values"), width))
    return per_key.select(
        "score_key", vector.alias("vector"), "empty_inputs", "crowded_inputs"
    )


def compute_mean_vectors(scores: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Compute the ``means`` vector and ``score_count`` per key, with nulls for missing inputs."""
    per_input = _aggregate_bags(scores, avg("score"), width)
    per_key = per_input.groupBy("score_key").agg(
        _collect_index_map().alias("values"), F.sum("score_count").alias("score_count")
    )
    return per_key.select(
        "score_key",
        _map_to_dense_array(col("values"), width).alias("means"),
        "score_count",
    )


def _filter_valid_scores(scores: DataFrame, width: int) -> DataFrame:
    return scores.select(*_BAG_KEYS, "score").filter(
        col("score_key").isNotNull()
        & col("score").isNotNull()
        & col("feature_index").between(0, width - 1)
    )


def _aggregate_bags(scores: DataFrame, agg_expr: Column, width: int) -> DataFrame:
    """Aggregate each bag to one value, so that even a hot key has at most ``width`` rows."""
    bags = _filter_valid_scores(scores, width).groupBy(*_BAG_KEYS)
    return bags.agg(agg_expr.alias("value"), count("*").alias("score_count"))


def _collect_index_map() -> Column:
    return map_from_entries(collect_list(struct("feature_index", "value")))


def _map_to_dense_array(values: Column, width: int) -> Column:
    return transform(feature_indices(width), lambda index: values[index])
