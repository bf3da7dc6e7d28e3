"""Process feature vectors as NumPy matrices on executors, for linear algebra and iterative fits."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length, shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eralens.plans.merging import BRANCH_COLUMN, with_merge_branch
from eralens.plans.workspace import cached

# Approximate number of rows a task buffers at a time, regardless of partition size.
_CHUNK_ROWS = 65_536

# Rows per packed block: few enough that an iteration over one block stays in the CPU cache.
_BLOCK_ROWS = 4096

# Spark counts a block as one row, so a default Arrow batch would send tens of blocks to Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

_RESULT_ROWS = 1024

# Maximum partial sums collected to the driver; above this, they are pre-aggregated on executors.
_FAN_IN = 256

_BINARY_TYPES = (pa.binary(), pa.large_binary())

Kernel = Callable[[np.ndarray], np.ndarray]
Combiner = Callable[[Iterable[tuple]], Iterable[tuple]]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a matrix with one row per vector.

    The column must be non-empty and contain equal-length vectors without nulls.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def map_matrices(
    rows: DataFrame,
    keys: Sequence[str],
    vector: str,
    summarize_fn: Callable[[np.ndarray], Iterable[tuple]],
    result_ddl: str,
    chunk_rows: int = _CHUNK_ROWS,
) -> DataFrame:
    """Compute partial aggregates of the vectors per key, in bounded chunks and without a shuffle.

    ``summarize_fn`` takes a matrix and yields tuples matching the schema ``result_ddl``. A key can
    span many chunks, so the caller must merge the partial results.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for table in _coalesce_batches(batches, chunk_rows):
            matrix = as_matrix(table[vector])
            yield [
                (*group_key, *result)
                for group_key, row_indices in _group_indices_by_key(table, list(keys))
                for result in summarize_fn(matrix[row_indices])
            ]

    return _map_to_tuples(
        rows.select(*keys, vector), len(keys), process_batches, result_ddl
    )


def map_summaries(
    rows: DataFrame,
    keys: Sequence[str],
    map_fn: Callable[..., Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``map_fn`` to each row of blocks or summaries, preserving the key columns.

    ``map_fn`` takes the non-key columns as arguments, with binary columns decoded to arrays of
    doubles, and yields tuples matching the schema ``result_ddl``.
    """
    key_count = len(keys)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for batch in batches:
            yield [
                (*row[:key_count], *result)
                for row in _batch_to_tuples(batch)
                for result in map_fn(*row[key_count:])
            ]

    return _map_to_tuples(
        _move_keys_first(rows, keys), key_count, process_batches, result_ddl
    )


def reduce_summaries(
    rows: DataFrame, keys: Sequence[str], combine_fn: Combiner, result_ddl: str
) -> DataFrame:
    """Like :func:`map_summaries`, but call ``combine_fn`` once per key with an iterator of rows.

    The caller must ensure that the number of rows per key is bounded. Spark sorts the rows by
    key, spilling to disk if needed, so a task holds only one key in memory at a time.
    """
    key_count = len(keys)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence[tuple]]:
        sorted_rows = (row for batch in batches for row in _batch_to_tuples(batch))
        combined_rows = (
            (*group_key, *result)
            for group_key, group in itertools.groupby(
                sorted_rows, lambda row: row[:key_count]
            )
            for result in combine_fn(row[key_count:] for row in group)
        )
        return itertools.batched(combined_rows, _RESULT_ROWS)

    rows = _move_keys_first(rows, keys)
    shuffled = (
        rows.repartition(*keys).sortWithinPartitions(*keys)
        if keys
        else rows.repartition(1)
    )
    return _map_to_tuples(shuffled, key_count, process_batches, result_ddl)


def merge_summaries(
    rows: DataFrame, keys: Sequence[str], combine_fn: Combiner, result_ddl: str
) -> DataFrame:
    """Merge partial aggregates from any number of tasks with a two-stage :func:`reduce_summaries`.

    ``combine_fn`` must yield one row with the same schema as its input rows.
    """
    partials = reduce_summaries(
        with_merge_branch(rows), [*keys, BRANCH_COLUMN], combine_fn, result_ddl
    )
    return reduce_summaries(partials.drop(BRANCH_COLUMN), keys, combine_fn, result_ddl)


def pack(rows: DataFrame, keys: Sequence[str], vector: str) -> DataFrame:
    """Serialize each key's vectors into a binary ``block`` column for fast repeated reads."""

    def serialize_blocks(matrix: np.ndarray) -> Iterator[tuple]:
        for start in range(0, len(matrix), _BLOCK_ROWS):
            yield (matrix[start : start + _BLOCK_ROWS].tobytes(),)

    # Without grouping keys, a chunk does not need to be larger than a block.
    chunk_rows = _CHUNK_ROWS if keys else _BLOCK_ROWS
    return map_matrices(
        rows, keys, vector, serialize_blocks, "block binary", chunk_rows
    )


@contextmanager
def cached_blocks(
    rows: DataFrame, keys: Sequence[str], vector: str
) -> Iterator[DataFrame]:
    """Cache the result of :func:`pack` for passes that load only a few blocks at a time.

    Lowers the Arrow batch size inside the ``with`` block, unless the session already sets it.
    """
    conf = rows.sparkSession.conf
    is_batch_size_set = conf.get(_BATCH_SETTING, None) is not None
    if not is_batch_size_set:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        with cached(pack(rows, keys, vector)) as blocks:
            yield blocks
    finally:
        if not is_batch_size_set:
            conf.unset(_BATCH_SETTING)


def packed_length(column: str) -> Column:
    """Return the number of doubles packed in each value of a binary column."""
    return shiftright(octet_length(column), 3)


@contextmanager
def repeated_sums(
    rows: DataFrame, vector: str, width: int
) -> Iterator[Callable[[Kernel], np.ndarray]]:
    """Cache the vectors for an iterative fit and yield a function that runs one pass over them.

    Each pass applies a kernel to every block on the executors and returns the sum of the results.
    Tasks emit only arrays of the kernel's fixed output size.
    """
    with cached_blocks(rows, [], vector) as blocks:
        partition_count = blocks.rdd.getNumPartitions()

        def sum_over_blocks(kernel: Kernel) -> np.ndarray:
            zero = kernel(np.empty((0, width)))
            sums = _sum_per_task(blocks, lambda block: kernel(block.reshape(-1, width)))
            if partition_count > _FAN_IN:
                sums = _sum_per_task(sums.repartition(_FAN_IN), lambda block: block)
            return sum(
                (np.frombuffer(r.block).reshape(zero.shape) for r in sums.collect()),
                zero,
            )

        yield sum_over_blocks


def _unpack_doubles(block: pa.Scalar) -> np.ndarray:
    """Return a zero-copy view of a binary value as doubles, or an empty array if it is null."""
    return np.frombuffer(block.as_buffer()) if block.is_valid else np.empty(0)


def _move_keys_first(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(*keys, *(name for name in rows.columns if name not in keys))


def _batch_to_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    columns = [
        (
            map(_unpack_doubles, column)
            if column.type in _BINARY_TYPES
            else column.to_pylist()
        )
        for column in batch.columns
    ]
    return zip(*columns)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    """Concatenate Arrow batches into bounded-size tables, so each table has more rows per key."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= chunk_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _group_indices_by_key(
    table: pa.Table, keys: list[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct key in the table with its row indices."""
    row_indices = np.arange(table.num_rows)
    if not keys:
        yield (), row_indices
        return
    indexed_table = table.select(keys).append_column("_position", pa.array(row_indices))
    groups = indexed_table.group_by(keys, use_threads=False).aggregate(
        [("_position", "list")]
    )
    group_keys = zip(*(groups[key].to_pylist() for key in keys))
    for group_key, group_indices in zip(group_keys, groups["_position_list"]):
        yield group_key, group_indices.values.to_numpy()


def _sum_per_task(blocks: DataFrame, kernel: Kernel) -> DataFrame:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            kernel(_unpack_doubles(block))
            for batch in batches
            for block in batch["block"]
        )
        first = next(results, None)
        if first is not None:
            yield pa.record_batch(
                {"block": [sum(results, first).astype(float).tobytes()]}
            )

    return blocks.mapInArrow(sum_partition, "block binary")


def _map_to_tuples(
    rows: DataFrame,
    key_count: int,
    process_batches: Callable[[Iterable[pa.RecordBatch]], Iterator[Sequence[tuple]]],
    result_ddl: str,
) -> DataFrame:
    schema = StructType(
        rows.schema.fields[:key_count] + StructType.fromDDL(result_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result_rows in filter(None, process_batches(batches)):
            yield pa.record_batch(list(zip(*result_rows)), schema=arrow_schema)

    return rows.mapInArrow(map_partition, schema)
