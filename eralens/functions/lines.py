"""The grammar of a data line: ``id,era,data_type,<features>[,target]``, without quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    expr,
    lit,
    octet_length,
    substring,
    when,
)

# Padding is any character up to U+0020.
_PADDING_CHARS = "".join(map(chr, range(0x21)))

# Accepted numeric formats for features and targets.
_DECIMAL_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_HEX_FLOAT_PATTERN = (
    r"0[xX](?:[0-9a-fA-F]++\.?[0-9a-fA-F]*+|\.[0-9a-fA-F]++)[pP][+-]?[0-9]++"
)
_NUMBER_PATTERN = (
    rf"[+-]?(?:(?:{_DECIMAL_PATTERN}|{_HEX_FLOAT_PATTERN})[fFdD]?|NaN|Infinity)"
)
_INTEGER_PATTERN = r"[+-]?[0-9]++"


def _allow_padding(pattern: str) -> str:
    return rf"[\x00-\x20]*+{pattern}[\x00-\x20]*+"


def trim_padding(field: Column) -> Column:
    """Strip leading and trailing padding. Spark's built-in ``trim`` does not remove tabs."""
    is_trimmed = (field >= "!") & (substring(field, -1, 1) >= "!")
    return when(is_trimmed, field).otherwise(btrim(field, lit(_PADDING_CHARS)))


def strip_trailing_empty_fields(line_col: str) -> Column:
    """Remove trailing empty fields from each line. A field containing a space is kept."""
    stripped = expr(f"trim(TRAILING ',' FROM `{line_col}`)")
    return when(col(line_col).endswith(","), stripped).otherwise(col(line_col))


def is_number(field: Column) -> Column:
    """True if the field is a valid feature value, ignoring padding."""
    return field.rlike(rf"\A{_allow_padding(_NUMBER_PATTERN)}\z")


def all_numeric(fields: Column) -> Column:
    """True if every field in the array is a valid feature value, ignoring padding."""
    # Match the joined fields once; a higher-order function would disable codegen for the parser.
    joined = concat(array_join(fields, ","), lit(","))
    return joined.rlike(rf"\A(?:{_allow_padding(_NUMBER_PATTERN)},)*+\z")


def parse_integer(field: Column) -> Column:
    """Parse the field as a 32-bit integer in ASCII digits, returning null if it is invalid."""
    # The cast alone is too lenient, except for single characters, the common case for targets.
    is_valid = (octet_length(field) == 1) | field.rlike(
        rf"\A{_allow_padding(_INTEGER_PATTERN)}\z"
    )
    return when(is_valid, field.try_cast("int"))
