"""Column expressions for arrays and text spans. All run in the JVM, without Python UDFs."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_MATCHES_TYPE = (
    "array<struct<value:string,start:int,end:int,byte_start:int,byte_end:int>>"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_indices(items: Column) -> Column:
    """Return the zero-based indices of an array."""
    return transform(items, lambda _, index: index)


def sorted_distinct(items: Column) -> Column:
    """Sort and deduplicate an array. For structs, ``array_distinct`` would compare all pairs."""
    return let(
        sort_array(items),
        lambda ordered: F.filter(
            ordered, lambda item, i: ~item.eqNullSafe(get(ordered, i - 1))
        ),
    )


def total(values: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive scan in O(n log n) by doubling. Appending to an array would be O(n^2)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    def scan(items: Column) -> Column:
        last_step = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), items, scan_step)

    return let(values, scan)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches. ``pattern`` must never match the empty string.

    Each match has a ``value``, ``start`` and ``end`` in code points, and ``byte_start`` and
    ``byte_end``. Offsets are zero-based and ends are exclusive. Null text has no matches.
    """

    def compute_end_offsets(segments: Column) -> Column:
        return zip_with(
            prefix_scan(transform(segments, lambda segment: length(segment))),
            prefix_scan(transform(segments, lambda segment: octet_length(segment))),
            lambda char_end, byte_end: struct(
                char_end.alias("points"), byte_end.alias("octets")
            ),
        )

    def build_match(value: Column, end: Column) -> Column:
        return struct(
            value.alias("value"),
            (end["points"] - length(value)).alias("start"),
            end["points"].alias("end"),
            (end["octets"] - octet_length(value)).alias("byte_start"),
            end["octets"].alias("byte_end"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        segments = zip_with(gaps, values, lambda gap, value: concat(gap, value))
        matches = zip_with(values, let(segments, compute_end_offsets), build_match)
        return when(size(values) > 0, matches).otherwise(array().cast(_MATCHES_TYPE))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans: structs whose first fields are ``start`` and ``end``.

    The result is sorted, and any other fields come from the first span of each merged run.
    """

    def merge(ordered: Column, max_ends: Column) -> Column:
        def is_run_start(i: Column) -> Column:
            return coalesce(get(ordered, i)["start"] > get(max_ends, i - 1), lit(True))

        return zip_with(
            F.filter(ordered, lambda _, i: is_run_start(i)),
            F.filter(max_ends, lambda _, i: is_run_start(i + 1)),
            lambda first_span, end: first_span.withField("end", end),
        )

    return let(
        sort_array(spans),
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest), lambda ends: merge(ordered, ends)
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each sorted, disjoint byte span with ``replacement(span)``, returning binary."""

    def splice(data: Column, byte_spans: Column) -> Column:
        def get_text_before(i: Column, stop: Column) -> Column:
            start = coalesce(get(byte_spans, i - 1)["end"], lit(0))
            return substring(data, start + 1, stop - start).cast("string")

        parts = transform(
            byte_spans,
            lambda span, i: concat(
                get_text_before(i, span["start"]), replacement(span)
            ),
        )
        return concat(
            array_join(parts, ""), get_text_before(size(byte_spans), length(data))
        )

    replaced = let(
        text.cast("binary"),
        lambda data: let(spans, lambda byte_spans: splice(data, byte_spans)),
    )
    return replaced.cast("binary")
