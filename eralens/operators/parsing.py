"""Parsing raw lines into typed records.

Each line is split on commas, trailing empty fields are dropped, and each field is trimmed. With
50 features, a line is rejected with the first of these causes that applies:

- ``too_few_fields``: fewer than 53 fields, as in a blank or null line.
- ``bad_feature``: one of fields 4 to 53 is not a number, as in a header.
- ``bad_target``: exactly 54 fields, and the last is not a 32-bit integer.

The target is null if the line has 53 fields, or 55 or more.
"""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    least,
    lit,
    nullifzero,
    size,
    split,
    struct,
    transform,
    when,
)

from eralens.functions.lines import (
    all_numeric,
    parse_integer,
    is_number,
    trim_padding,
    strip_trailing_empty_fields,
)
from eralens.functions.vectors import all_finite
from eralens.schema import (
    BAD_FEATURE,
    BAD_TARGET,
    REJECTION_CAUSES,
    FEATURE_COUNT,
    KEY_FIELDS,
    RECORD_FIELDS,
    TOO_FEW_FIELDS,
)

RECORDS_TABLE = "records"
QUARANTINE_TABLE = "quarantine"

_FIRST_FEATURE_INDEX = len(KEY_FIELDS)


def parse_lines(lines: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Parse ``line_text`` in a batch or streaming DataFrame; all other columns pass through.

    Adds ``cause`` (null for accepted lines), the record fields (null for rejected lines), and
    ``field_count`` (capped at one field past the target).
    """
    *steps, output_expr = _build_parser_columns(width)
    return reduce(DataFrame.withColumns, steps, lines).select(
        *lines.columns, output_expr
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed.filter(col("cause").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse."""
    return parsed.filter(col("cause").isNotNull())


def with_failing_field(
    rejected_lines: DataFrame, width: int = FEATURE_COUNT
) -> DataFrame:
    """Add columns describing the first invalid field in each rejected ``line_text``.

    ``field_no`` is 1-based, ``fault`` is ``missing``, ``not_a_number`` or ``not_an_integer``,
    and ``field_text`` is the trimmed field, or null if it is missing.
    """
    min_fields = _FIRST_FEATURE_INDEX + width
    field_no = col("field_no")
    fields = split(
        coalesce(strip_trailing_empty_fields("line_text"), lit("")), ",", min_fields + 2
    )
    # A blank line has one empty field, but a line of only commas has none after stripping.
    field_count = when(col("line_text").rlike(r"\A,++\z"), 0).otherwise(size("_fields"))
    numeric_flags = transform(
        F.slice("_fields", _FIRST_FEATURE_INDEX + 1, width), is_number
    )
    first_non_numeric = (
        nullifzero(array_position(numeric_flags, False)) + _FIRST_FEATURE_INDEX
    )
    first_invalid = coalesce(
        first_non_numeric, least(field_count, lit(min_fields)) + 1
    ).cast("int")
    fault = when(field_no > field_count, "missing").when(
        field_no <= min_fields, "not_a_number"
    )
    return (
        rejected_lines.withColumn("_fields", fields)
        .withColumn("field_no", first_invalid)
        .withColumn("fault", fault.otherwise("not_an_integer"))
        .withColumn(
            "field_text",
            when(field_no <= field_count, trim_padding(get("_fields", field_no - 1))),
        )
        .drop("_fields")
    )


def parse_records(lines: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Parse lines and drop the malformed ones."""
    return filter_accepted(parse_lines(lines, width))


def route_to_tables(parsed: DataFrame, lineage_cols: Sequence[str]) -> DataFrame:
    """Tag each line with its destination ``table``. Only quarantined lines keep their raw text."""
    is_rejected = col("cause").isNotNull()
    return parsed.select(
        *lineage_cols,
        *RECORD_FIELDS,
        when(is_rejected, col("line_text")).alias("line_text"),
        "cause",
        when(is_rejected, QUARANTINE_TABLE).otherwise(RECORDS_TABLE).alias("table"),
    )


def build_cause_counts() -> list[Column]:
    """Build one count aggregate per rejection cause, aliased to the cause name."""
    return [count_if(col("cause") == cause).alias(cause) for cause in REJECTION_CAUSES]


def count_errors(parsed: DataFrame) -> DataFrame:
    """Return one row of total, accepted and rejected line counts, with a breakdown by cause."""
    return parsed.agg(
        count("*").alias("line_count"),
        count_if(col("cause").isNull()).alias("accepted_count"),
        count("cause").alias("parse_errors"),
        *build_cause_counts(),
    )


@cache
def _build_parser_columns(width: int) -> tuple:
    """Build the sequential split, cast and validation steps, followed by the output expression."""
    min_fields = _FIRST_FEATURE_INDEX + width
    line = coalesce(strip_trailing_empty_fields("line_text"), lit(""))
    split_step = {"_fields": split(line, ",", min_fields + 2)}

    field_count = size("_fields")
    raw_features = F.slice("_fields", _FIRST_FEATURE_INDEX + 1, width)
    # Every failed cast incurs an exception, so short-circuit on the first feature to skip headers.
    first_is_numeric = (
        get("_fields", _FIRST_FEATURE_INDEX).try_cast("double").isNotNull()
    )
    cast_step = {
        "_values": when(
            (field_count >= min_fields) & first_is_numeric,
            raw_features.try_cast("array<double>"),
        ),
        "_target": when(
            field_count == min_fields + 1, parse_integer(get("_fields", min_fields))
        ),
    }

    # The cast matches the number grammar for finite values, but also accepts strings like nan and inf.
    is_numeric = when(all_finite(col("_values")), True).otherwise(
        all_numeric(raw_features)
    )
    validation_step = {
        "_cause": when(field_count < min_fields, TOO_FEW_FIELDS)
        .when(~is_numeric, BAD_FEATURE)
        .when((field_count == min_fields + 1) & col("_target").isNull(), BAD_TARGET)
    }

    keys = [
        trim_padding(get("_fields", position))
        for position in range(_FIRST_FEATURE_INDEX)
    ]
    values = zip(RECORD_FIELDS, [*keys, col("_values"), col("_target")])
    record_cols = [
        when(col("_cause").isNull(), value).alias(name) for name, value in values
    ]
    output_struct = struct(
        *record_cols, col("_cause").alias("cause"), field_count.alias("field_count")
    )
    # The generator blocks predicate pushdown. With a plain projection, Spark would duplicate the
    # split and cast expressions in every pushed-down filter.
    return split_step, cast_step, validation_step, inline(array(output_struct))
