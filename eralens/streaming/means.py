"""Era means updated incrementally as files or messages arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from eralens.functions.times import shift_timestamp
from eralens.operators.means import (
    merge_totals,
    build_total_aggregates,
    totals_to_means,
)
from eralens.operators.parsing import filter_accepted, parse_lines, rejected
from eralens.schema import FEATURE_COUNT, RECORD_FIELDS
from eralens.storage.store import Commit, TableStore
from eralens.streaming.ingest import deduplicate_messages
from eralens.streaming.runner import start_record_sink, start_upserts

LATE_MESSAGES = "late_messages"

_RUNNING_MEANS = "era_means"
_DAILY_TOTALS = "daily_era_totals"


def start_era_means_stream(
    lines: DataFrame,
    store: TableStore,
    *,
    every: str | None = None,
    width: int = FEATURE_COUNT,
) -> StreamingQuery:
    """Start the main job as a stream. The state is one row per era and one per rejection cause."""
    keys = ["era", "cause"]
    grouped = parse_lines(lines, width).groupBy(*keys)
    totals = grouped.agg(
        *build_total_aggregates("features", width), count("cause").alias("parse_errors")
    )
    return start_upserts(totals_to_means(totals), store, _RUNNING_MEANS, keys, every)


def read_running_era_means(store: TableStore) -> DataFrame:
    """Return ``record_count`` and ``means`` per era, over all files processed so far."""
    return filter_accepted(store.read(_RUNNING_MEANS)).drop("cause", "parse_errors")


def read_running_parse_errors(store: TableStore) -> DataFrame:
    """Return the number of lines rejected so far for each ``cause``."""
    return rejected(store.read(_RUNNING_MEANS)).select("cause", "parse_errors")


def follow_daily_means(
    feed: DataFrame,
    store: TableStore,
    *,
    allowance: timedelta = timedelta(hours=1),
    every: str | None = None,
    width: int = FEATURE_COUNT,
) -> StreamingQuery:
    """Maintain era means per UTC day of ``event_time`` over deduplicated messages.

    A message that arrives more than ``allowance`` after its day's end goes to a side table and is
    excluded from the means. Lateness depends only on the message's own timestamps. A watermark
    would make it depend on what else had arrived, and would discard the late messages.
    """
    parsed = parse_lines(deduplicate_messages(feed), width)
    columns = ["message_id", "event_time", "arrival_time", *RECORD_FIELDS]
    keys = ["window_start", "era"]
    is_late = col("is_late")

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        messages = batch.withColumn("day", window("event_time", "1 day")).select(
            col("day.start").alias("window_start"),
            *columns,
            (col("arrival_time") > shift_timestamp("day.end", allowance)).alias(
                "is_late"
            ),
        )
        commit.append(LATE_MESSAGES, messages.filter(is_late).drop("is_late"))
        totals = (
            messages.withColumn("timely", when(~is_late, col("features")))
            .groupBy(*keys)
            .agg(
                *build_total_aggregates("timely", width),
                count_if(is_late).alias("late_count"),
            )
        )
        if commit.has(_DAILY_TOTALS):
            stored_totals = commit.read(_DAILY_TOTALS, matching=messages.select(*keys))
            late_count = F.sum("late_count").alias("late_count")
            totals = merge_totals(
                totals.unionByName(stored_totals), keys, late_count, width=width
            )
        commit.upsert(_DAILY_TOTALS, totals, keys)

    return start_record_sink(
        parsed.select(*columns, "cause"), store, process_batch, every
    )


def read_daily_era_means(store: TableStore) -> DataFrame:
    """Return on-time ``record_count`` and ``means``, plus ``late_count``, per day and era."""
    return totals_to_means(store.read(_DAILY_TOTALS))
