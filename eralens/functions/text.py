"""Column expressions that format values for text output."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    ceil,
    coalesce,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    lit,
    printf,
    regexp_replace,
    size,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType

NULL_LITERAL = "null"

# Outside this range, JVMs before version 19 sometimes print extra digits, such as
# 1.9999999999999998E23 for 2E23, so we search for the shortest representation explicitly.
_SMALL_MAGNITUDE = 1e-7
_LARGE_MAGNITUDE = 1e16


def format_double(value: Column) -> Column:
    """Format a double as its shortest round-trip string in Java notation: 0.5, 3.0, 2.5E-4, NaN."""
    magnitude = F.abs(value)
    is_extreme = ((magnitude >= _LARGE_MAGNITUDE) & (magnitude < math.inf)) | (
        (magnitude > 0) & (magnitude < _SMALL_MAGNITUDE)
    )
    scientific = concat(
        when(value < 0, "-").otherwise(""), _format_shortest_scientific(magnitude)
    )
    return when(is_extreme, scientific).otherwise(value.cast("string"))


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value as text: strings unchanged, arrays as ``[a, b]`` and null as ``"null"``."""
    if isinstance(data_type, DoubleType):
        text = format_double(value)
    elif isinstance(data_type, ArrayType):
        items = array_join(
            _format_array_items(value, data_type.elementType), ", ", NULL_LITERAL
        )
        text = concat(lit("["), items, lit("]"))
    else:
        text = value.cast("string")
    return coalesce(text, lit(NULL_LITERAL))


def format_vector_line(key: Column, vector: Column) -> Column:
    """Format ``key,v0,v1,...`` without quoting or rounding. An empty vector yields only the key."""
    values = array_join(_format_array_items(vector, DoubleType()), ",", NULL_LITERAL)
    return concat_ws(
        ",", coalesce(key, lit(NULL_LITERAL)), when(size(vector) > 0, values)
    )


def _format_array_items(items: Column, item_type: DataType) -> Column:
    formatted = transform(items, lambda item: format_value(item, item_type))
    if not isinstance(item_type, DoubleType):
        return formatted
    is_cast_safe = (array_min(items) >= _SMALL_MAGNITUDE) & (
        array_max(items) < _LARGE_MAGNITUDE
    )
    return when(is_cast_safe, items.cast("array<string>")).otherwise(formatted)


def _format_shortest_scientific(magnitude: Column) -> Column:
    """Format a positive double in scientific notation at the lowest precision that round-trips."""
    formats = expr(
        "transform(sequence(1, 15), digits -> concat('%.', string(digits), 'E'))"
    )
    rounded = transform(formats, lambda fmt: printf(fmt, magnitude))
    full_precision = format_string("%.16E", magnitude)
    # Doubles are spaced further apart above a power of two than below it, so rounding up can
    # round-trip where rounding to nearest does not.
    mantissa = ceil(substring(full_precision, 1, 18).cast("decimal(17, 16)"), 15)
    rounded_up = concat(mantissa.cast("string"), substr(full_precision, lit(19)))
    candidates = concat(rounded, array(rounded_up, full_precision))
    shortest = get(
        F.filter(candidates, lambda text: text.cast("double") == magnitude), 0
    )
    return regexp_replace(shortest, r"E\+?(-?)0?", "E$1")
