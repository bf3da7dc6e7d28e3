"""Event-time sessionization and forward as-of joins, without sorting a key's rows in one task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from eralens.functions.times import to_micros, shift_timestamp
from eralens.operators.means import merge_totals, build_total_aggregates
from eralens.operators.projection import get_value_range
from eralens.schema import FEATURE_COUNT

_JOIN_BUCKET_DURATION = timedelta(minutes=1)


def get_time_bounds(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return a batch's min and max timestamps as literals for Parquet predicate pushdown."""
    min_micros, max_micros = get_value_range(df, unix_micros(time_col))
    return timestamp_micros(lit(min_micros)), timestamp_micros(lit(max_micros))


def build_partial_sessions(
    records: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    width: int = FEATURE_COUNT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate feature totals per key, ``by`` group and fixed time bucket of length ``gap``.

    Rows in one bucket are less than ``gap`` apart, so they always belong to the same session. Even
    a hot key is reduced to one partial session per bucket.
    """
    time_bucket = floor(unix_micros(time_col) / to_micros(gap)).alias("_slot")
    return (
        records.groupBy(key, time_bucket, *by)
        .agg(
            F.min(time_col).alias("session_start"),
            shift_timestamp(F.max(time_col), gap).alias("session_end"),
            *build_total_aggregates("features", width),
        )
        .drop("_slot")
    )


def merge_sessions(
    partial_sessions: DataFrame,
    key: str,
    *extra_aggs: Column,
    width: int = FEATURE_COUNT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's overlapping partial or complete sessions. Adjacent sessions stay separate.

    Each session has one row per ``by`` group, and every row has the bounds of the whole session.
    """
    time_window = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = partial_sessions.withColumn(
        "_opens", col("session_start") >= max_previous_end
    ).withColumn("_session_no", count_if("_opens").over(time_window))
    if by:
        session_window = Window.partitionBy(key, "_session_no")
        bounds = {
            "session_start": F.min("session_start"),
            "session_end": F.max("session_end"),
        }
        sessionized = sessionized.withColumns(
            {name: agg.over(session_window) for name, agg in bounds.items()}
        )
    return merge_totals(
        sessionized,
        [key, "_session_no", *by],
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *extra_aggs,
        width=width,
    ).drop("_session_no")


def join_next_event(
    left: DataFrame, right: DataFrame, key: str, time_col: str, tolerance: timedelta
) -> DataFrame:
    """As-of join each ``left`` row to the next ``right`` row with the same key within ``tolerance``.

    Adds ``answer``, a struct of the matched row's timestamp and remaining columns, which break ties
    in column order. It is null if there is no match. Equal timestamps count as a match.

    To avoid a range join, each timestamp searches forward within its own short time bucket, then
    falls back to the earliest ``right`` event in any later bucket.
    """
    event_struct = struct(
        time_col, *(name for name in right.columns if name not in (key, time_col))
    )
    timeline = (
        right.select(key, time_col, event_struct.alias("answer"))
        .unionByName(left.select(key, time_col), allowMissingColumns=True)
        .groupBy(key, time_col)
        .agg(F.min("answer").alias("answer"))
        .withColumn(
            "slot", floor(unix_micros(time_col) / to_micros(_JOIN_BUCKET_DURATION))
        )
    )

    key_window = Window.partitionBy(key).orderBy(desc("slot"))
    buckets = (
        timeline.groupBy(key, "slot")
        .agg(F.min("answer").alias("answer"))
        .select(
            key,
            "slot",
            F.min("answer")
            .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("after_slot"),
        )
    )
    bucket_window = Window.partitionBy(key, "slot").orderBy(desc(time_col))
    next_events = timeline.join(buckets, [key, "slot"]).select(
        key,
        time_col,
        coalesce(F.min("answer").over(bucket_window), "after_slot").alias("answer"),
    )
    matches = next_events.filter(
        col("answer")[time_col] <= shift_timestamp(time_col, tolerance)
    )
    return left.join(matches, [key, time_col], "left")
