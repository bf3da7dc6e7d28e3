"""Streams that maintain one row per record or message and accept arbitrarily late data.

Their state is as large as their output, so it is kept in the stored tables rather than duplicated
in Spark's state store. A micro-batch reads either none of it or only nearby day partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from eralens.functions.records import has_id
from eralens.functions.times import day_number, elapsed_units, shift_timestamp
from eralens.jobs.upserts import LATEST_RECORDS_TABLE, upsert_latest
from eralens.operators.parsing import parse_lines
from eralens.operators.timelines import join_next_event, get_time_bounds
from eralens.schema import FEATURE_COUNT, RECORD_FIELDS
from eralens.storage.store import Commit, TableStore
from eralens.streaming.runner import start_record_sink

TARGET_MATCHES = "target_matches"

_RECORD_OCCURRENCES = "sightings"


def follow_latest_records(
    feed: DataFrame,
    store: TableStore,
    *,
    every: str | None = None,
    width: int = FEATURE_COUNT,
) -> StreamingQuery:
    """Upsert the latest message per id by ``event_time``, breaking ties by highest ``message_id``."""
    parsed = parse_lines(feed, width).select(
        "message_id", "event_time", *RECORD_FIELDS, "cause"
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        upsert_latest(
            commit,
            LATEST_RECORDS_TABLE,
            batch.filter(has_id()),
            ["event_time", "message_id"],
        )

    return start_record_sink(parsed, store, process_batch, every)


def follow_target_arrivals(
    feed: DataFrame,
    store: TableStore,
    *,
    patience: timedelta = timedelta(hours=72),
    every: str | None = None,
    width: int = FEATURE_COUNT,
) -> StreamingQuery:
    """Match each unlabelled message to the next one with the same id and a target.

    An unmatched message is stored with nulls. Its row is updated when a match arrives, and again
    if a late message turns out to be an earlier match.
    """
    parsed = parse_lines(feed, width).select(
        "id", "event_time", "message_id", "target", "cause"
    )
    event_time = col("event_time")

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        is_first_batch = not commit.has(_RECORD_OCCURRENCES)
        occurrences = batch.filter(has_id() & event_time.isNotNull()).distinct()
        occurrences = occurrences.withColumn("day", day_number(event_time))
        appended_df = commit.append(
            _RECORD_OCCURRENCES, occurrences, partition_by=["day"]
        ).drop("day")
        messages = candidates = appended_df
        if not is_first_batch:
            # Only messages with the same ids and within the time tolerance need rematching.
            min_time, max_time = get_time_bounds(appended_df, "event_time")
            time_range = shift_timestamp(min_time, -patience), shift_timestamp(
                max_time, patience
            )
            day_filter = col("day").between(*map(day_number, time_range))
            history_df = commit.read(
                _RECORD_OCCURRENCES,
                matching=appended_df.select("id"),
                within=day_filter,
            )
            candidates = history_df.filter(event_time.between(*time_range)).drop("day")
            messages = candidates.filter(event_time <= max_time).distinct()
        commit.upsert(
            TARGET_MATCHES,
            _match_targets(messages, candidates, patience),
            ["message_id"],
        )

    return start_record_sink(parsed, store, process_batch, every)


def _match_targets(
    messages: DataFrame, candidates: DataFrame, patience: timedelta
) -> DataFrame:
    has_target = col("target").isNotNull()
    unlabelled_df = messages.filter(~has_target).drop("target")
    labelled_df = candidates.filter(has_target)
    return join_next_event(
        unlabelled_df, labelled_df, "id", "event_time", patience
    ).select(
        "message_id",
        "id",
        col("answer.message_id").alias("target_message_id"),
        "answer.target",
        elapsed_units(
            "event_time", "answer.event_time", timedelta(milliseconds=1)
        ).alias("wait_ms"),
    )
