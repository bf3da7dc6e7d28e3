"""Timestamp, window and label expressions, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    floor,
    lit,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    unix_micros,
    unix_seconds,
    when,
)

# Window labels show wall-clock time in this zone and format, without an offset.
LABEL_ZONE = "America/Los_Angeles"
LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(instant: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval would be affected by DST."""
    return timestamp_micros(unix_micros(instant) + to_micros(duration))


def elapsed_units(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated toward zero."""
    return call_function(
        "div", unix_micros(end) - unix_micros(start), lit(to_micros(unit))
    )


def day_number(instant: Column | str) -> Column:
    """Return the timestamp's UTC date as days since the Unix epoch."""
    return floor(unix_seconds(instant) / timedelta(days=1).total_seconds())


def as_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timezone-naive timestamp as UTC. A cast would use the session time zone."""
    since_epoch = timestamp_ntz - lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_seconds(since_epoch.cast("decimal(20, 6)"))


def interval_window(start_col: str, end_col: str) -> Column:
    """Combine two timestamp columns into the struct used by ``window`` and ``session_window``."""
    return struct(col(start_col).alias("start"), col(end_col).alias("end"))


def format_timestamp(instant: Column, zone: str = LABEL_ZONE) -> Column:
    """Format a timestamp as local time in ``zone``, truncated to milliseconds.

    ``to_csv`` is the only formatter that accepts a time zone. ``date_format`` uses the session
    time zone and shifts times that fall in that zone's DST gap.
    """
    text = to_csv(struct(instant), {"timestampFormat": LABEL_FORMAT, "timeZone": zone})
    return when(instant.isNotNull(), text)


def window_label(window: Column, prefix: str, zone: str = LABEL_ZONE) -> Column:
    """Format a window as ``prefix-START-END``. Labels can collide when DST ends."""
    return concat_ws(
        "-",
        lit(prefix),
        format_timestamp(window["start"], zone),
        format_timestamp(window["end"], zone),
    )
