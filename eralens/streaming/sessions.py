"""Per-sender sessionization in which late-arriving messages can extend or merge sessions.

Spark's built-in session windows would have to drop late rows or rewrite all sessions on every
trigger. Instead, sessions are stored in a table and each micro-batch upserts only the affected
ones. The table is partitioned by session end day, so a micro-batch can prune the partitions
before its earliest message.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, collect_list, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from eralens.functions.times import day_number, shift_timestamp
from eralens.operators.means import totals_to_means
from eralens.operators.parsing import parse_lines
from eralens.operators.timelines import (
    merge_sessions,
    build_partial_sessions,
    get_time_bounds,
)
from eralens.plans.workspace import cached
from eralens.schema import FEATURE_COUNT
from eralens.storage.store import Commit, TableStore
from eralens.streaming.runner import start_record_sink

SESSION_GAP = timedelta(minutes=30)

_SESSIONS = "sessions"
_KEYS = ["sender_id", "session_start"]
_END_DAY = "end_day"
_VERSION_SCHEMA = "struct<session_start:timestamp,session_end:timestamp,batch:bigint>"


def follow_sender_sessions(
    feed: DataFrame,
    store: TableStore,
    *,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
    width: int = FEATURE_COUNT,
) -> StreamingQuery:
    """Group each sender's records into sessions that end after ``gap`` of inactivity."""
    parsed_df = parse_lines(feed, width).select(
        "sender_id", "event_time", "features", "cause"
    )
    return start_record_sink(
        parsed_df,
        store,
        lambda batch_df, commit: update_sessions(commit, batch_df, gap, width),
        every,
    )


def read_sender_sessions(store: TableStore) -> DataFrame:
    """Return all sessions, including open ones, with their bounds, ``record_count`` and ``means``."""
    return totals_to_means(store.read(_SESSIONS)).select(
        "sender_id", "session_start", "session_end", "record_count", "means"
    )


def update_sessions(
    commit: Commit,
    records: DataFrame,
    gap: timedelta,
    width: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Merge records into the stored sessions, grouping each session's totals by the ``by`` columns.

    Returns the new and updated sessions. ``absorbed`` lists the bounds and ``batch`` of the stored
    sessions that each one replaces.
    """
    records = records.dropna(subset=["sender_id", "event_time"])
    with cached(
        build_partial_sessions(records, "sender_id", "event_time", gap, width, by)
    ) as partials_df:
        combined_df = partials_df.withColumn("version", lit(None).cast(_VERSION_SCHEMA))
        if commit.has(_SESSIONS):
            combined_df = combined_df.unionByName(
                _read_candidate_sessions(commit, partials_df, gap).select(
                    combined_df.columns
                )
            )
        merged_df = merge_sessions(
            combined_df,
            "sender_id",
            collect_list("version").alias("absorbed"),
            bool_or(col("version").isNull()).alias("grew"),
            width=width,
            by=by,
        )
        merged_df = merged_df.withColumn(
            "batch", lit(commit.stream_batch).cast("bigint")
        )
        if not commit.has(_SESSIONS):
            return _store_sessions(commit, merged_df.drop("grew"))
        merged_df = merged_df.withColumn(
            "grew", bool_or("grew").over(Window.partitionBy(_KEYS))
        )
        with cached(merged_df.filter("grew").drop("grew")) as changed_df:
            replaced_df = changed_df.select("sender_id", inline("absorbed"))
            return _store_sessions(commit, changed_df, replaced_df)


def _store_sessions(
    commit: Commit, sessions_df: DataFrame, replaced_df: DataFrame | None = None
) -> DataFrame:
    """Upsert sessions and delete the ones they replace.

    Sessions only grow, so neither an upsert nor a delete goes to an earlier day's partition.
    """
    end_day = day_number("session_end").alias(_END_DAY)
    deletes_df = None if replaced_df is None else replaced_df.select(*_KEYS, end_day)
    upserts_df = sessions_df.select("*", end_day)
    stored_df = commit.upsert(
        _SESSIONS, upserts_df, _KEYS, remove=deletes_df, partition_by=[_END_DAY]
    )
    return stored_df.drop(_END_DAY)


def _read_candidate_sessions(
    commit: Commit, partials_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Read the stored sessions that may overlap the given partial sessions.

    A partial session always ends less than ``2 * gap`` after it starts.
    """
    min_start, max_start = get_time_bounds(partials_df, "session_start")
    partition_filter = col(_END_DAY) >= day_number(min_start)
    return (
        commit.read(
            _SESSIONS, matching=partials_df.select("sender_id"), within=partition_filter
        )
        .filter(
            (col("session_end") > min_start)
            & (col("session_start") < shift_timestamp(max_start, 2 * gap))
        )
        .withColumn("version", struct("session_start", "session_end", "batch"))
    )
