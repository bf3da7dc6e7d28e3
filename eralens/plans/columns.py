"""Query plans for statistics that need all values of a feature, optionally sorted.

If a count shows that a feature's values fit within ``MAX_COLUMN_VALUES``, they are gathered in one
task as packed doubles. Otherwise Spark counts and range-sorts the distinct values.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from eralens.plans.joins import prepare_lookup
from eralens.plans.limits import MAX_COLUMN_VALUES
from eralens.plans.matrices import map_matrices, reduce_summaries
from eralens.plans.workspace import settled

Plan = Callable[[DataFrame], DataFrame]
Statistic = Callable[..., Iterable[tuple]]


def dispatch_by_group_size(
    records: DataFrame, key: str, *, bounded: Plan, unbounded: Plan
) -> DataFrame:
    """Apply ``unbounded`` to oversized groups and ``bounded`` to the rest, then union the results."""
    limit = MAX_COLUMN_VALUES.of(records.sparkSession)
    oversized_keys = settled(
        records.groupBy(key).count().filter(col("count") > limit).select(key)
    )
    if oversized_keys.isEmpty():
        return bounded(records)
    oversized_keys = prepare_lookup(oversized_keys.toDF("_key"))
    join_condition = col(key).eqNullSafe(col("_key"))
    bounded_result = bounded(records.join(oversized_keys, join_condition, "left_anti"))
    return bounded_result.unionByName(
        unbounded(records.join(oversized_keys, join_condition, "left_semi"))
    )


def pack_column_chunks(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the values of each key and ``feature_index`` into binary chunks, one ``piece`` per row."""

    def serialize_columns(matrix: np.ndarray) -> Iterator[tuple]:
        return enumerate(column.tobytes() for column in np.ascontiguousarray(matrix.T))

    return map_matrices(
        records, keys, "features", serialize_columns, "feature_index int, piece binary"
    )


def map_columns(
    records: DataFrame, key: str, statistic: Statistic, schema: str
) -> DataFrame:
    """Call ``statistic`` with all values of each key and feature. Groups must be bounded in size.

    ``statistic`` must yield tuples matching the DDL string ``schema``.
    """

    def reduce_chunks(rows: Iterable[tuple]) -> Iterable[tuple]:
        return statistic(*_concat_chunks(((0, chunk) for (chunk,) in rows), 1))

    chunks = pack_column_chunks(records, [key])
    return reduce_summaries(chunks, [key, "feature_index"], reduce_chunks, schema)


def map_slices(
    records: DataFrame,
    key: str,
    class_conditions: Sequence[Column],
    statistic: Statistic,
    schema: str,
) -> DataFrame:
    """Sort the values of each key and feature, and call ``statistic`` on bounded slices of them.

    ``slice_no`` increases with the values, and equal values share a slice. ``statistic`` receives a
    slice's sorted distinct values and a count matrix with one row per entry in ``class_conditions``,
    and must yield tuples matching the DDL string ``schema``. Every record must match a condition.
    """
    class_no = coalesce(
        *(when(condition, i) for i, condition in enumerate(class_conditions))
    )
    class_count = len(class_conditions)
    group_cols = [key, "feature_index"]

    def map_single_slice(df: DataFrame) -> DataFrame:
        return reduce_summaries(
            pack_column_chunks(df, [key, "class_no"]).withColumn("slice_no", lit(0)),
            [*group_cols, "slice_no"],
            lambda chunks: statistic(*_count_values_by_class(chunks, class_count)),
            schema,
        )

    def map_multiple_slices(df: DataFrame) -> DataFrame:
        feature_values = df.select(
            key, "class_no", posexplode("features").alias(group_cols[1], "value")
        )
        class_counts = [count_if(col("class_no") == i) for i in range(class_count)]
        value_counts = feature_values.groupBy(*group_cols, "value").agg(
            array(*class_counts).alias("counts")
        )
        # Any contiguous range of sorted rows is a valid slice, numbered by its first row's id.
        packed_row = concat(array(monotonically_increasing_id(), "value"), "counts")
        sorted_counts = value_counts.sort(*group_cols, "value").withColumn(
            "tally", packed_row
        )

        def summarize_slice(matrix: np.ndarray) -> Iterator[tuple]:
            for result in statistic(matrix[:, 1], matrix[:, 2:].T):
                yield int(matrix[0, 0]), *result

        return settled(
            map_matrices(
                sorted_counts,
                group_cols,
                "tally",
                summarize_slice,
                f"slice_no long, {schema}",
            )
        )

    records = records.select(key, class_no.alias("class_no"), "features")
    return dispatch_by_group_size(
        records, key, bounded=map_single_slice, unbounded=map_multiple_slices
    )


def _concat_chunks(chunks: Iterable[tuple], class_count: int) -> Iterator[np.ndarray]:
    buffers = [bytearray() for _ in range(class_count)]
    for class_no, chunk in chunks:
        buffers[class_no] += chunk.data
    return map(np.frombuffer, buffers)


def _count_values_by_class(
    chunks: Iterable[tuple], class_count: int
) -> tuple[np.ndarray, np.ndarray]:
    counts_by_class = [
        np.unique(values, return_counts=True)
        for values in _concat_chunks(chunks, class_count)
    ]
    values = np.unique(
        np.concatenate([class_values for class_values, _ in counts_by_class])
    )
    counts = np.zeros((class_count, len(values)))
    for row, (class_values, value_counts) in zip(counts, counts_by_class):
        row[values.searchsorted(class_values)] = value_counts
    return values, counts
