"""Joins against lookup tables that are usually small but have no guaranteed size bound."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from eralens.plans.limits import MAX_BROADCAST_BYTES
from eralens.plans.workspace import settled

_SLOT_BYTES = 8


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize the small side of a join, estimate its size, and choose the join strategy.

    Tables within the broadcast limit are broadcast to avoid shuffling the large side. Larger
    tables use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    df = settled(df)
    size_bytes = df.agg(
        F.sum(_estimate_size_bytes(struct(*df.columns), df.schema))
    ).collect()[0][0]
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES.of(df.sparkSession):
        return broadcast(df)
    return df.hint("merge")


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes in Spark's row format."""
    slot_bytes = lit(_SLOT_BYTES).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        array_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_size_bytes(x, element_type),
        )
        return coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(slot_bytes + octet_length(value), slot_bytes)
    return slot_bytes
