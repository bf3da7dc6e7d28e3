"""Helpers to distribute the merge of large partial aggregates, such as sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

BRANCH_COLUMN = "_branch"

_TASKS_PER_BRANCH = 256
_SPLITS_PER_COALESCED_TASK = 16


def with_merge_branch(df: DataFrame) -> DataFrame:
    """Add ``BRANCH_COLUMN``, an extra grouping key for the first stage of a tree aggregation.

    Adjacent partitions share a value. Every task emits a partial aggregate per key, so without
    this stage one reducer would receive all of a key's partials, however many tasks there are.
    """
    return df.withColumn(BRANCH_COLUMN, floor(spark_partition_id() / _TASKS_PER_BRANCH))


def coalesce_input_splits(df: DataFrame) -> DataFrame:
    """Coalesce input splits into fewer partitions, as long as several tasks per core remain.

    A sketch only saves space when its input is far larger than its capacity.
    """
    target_partitions = df.rdd.getNumPartitions() // _SPLITS_PER_COALESCED_TASK
    return df.coalesce(
        max(target_partitions, 4 * df.sparkSession.sparkContext.defaultParallelism)
    )
