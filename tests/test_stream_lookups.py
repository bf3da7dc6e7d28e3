"""Test that a micro-batch reads only the day partitions it can affect.

The messages and the file corruption are synthetic.
"""

from datetime import UTC, datetime, timedelta

import pytest

from eralens.sources.tables import SCHEMAS, stream_files
from eralens.storage.store import TableStore
from eralens.streaming import records, sessions
from eralens.streaming.runner import await_termination
from tests.support import create_df, collect_rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Land ``(message_id, minutes since epoch, line)`` messages and run a job to completion."""

    def run(job, *messages):
        rows = [
            (message_id, 7, EPOCH + timedelta(minutes=minutes), EPOCH, line)
            for message_id, minutes, line in messages
        ]
        landing_dir = str(tmp_path / "landing")
        create_df(spark, rows, SCHEMAS["line_feed"]).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
        await_termination(
            job(stream_files(spark, landing_dir, "line_feed"), store, width=1)
        )

    return run


def run_with_unreadable_files(paths, action):
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"not Parquet")
    action()
    for path, content in original_contents.items():
        path.write_bytes(content)


def session_minutes(store):
    return sorted(
        ((row["session_start"] - EPOCH) // timedelta(minutes=1), row["record_count"])
        for row in collect_rows(sessions.read_sender_sessions(store))
    )


def test_earlier_session_partitions_are_pruned(deliver, store, tmp_path):
    job = sessions.follow_sender_sessions
    line = "a,e,t,1"
    deliver(job, (1, -100, line), (2, 9 * MINUTES_PER_DAY, line))
    old_files = tmp_path.glob("store/sessions/*/end_day=-1/*.parquet")
    run_with_unreadable_files(
        old_files, lambda: deliver(job, (3, 9 * MINUTES_PER_DAY + 10, line))
    )
    assert session_minutes(store) == [(-100, 1), (9 * MINUTES_PER_DAY, 2)]


def test_session_spanning_midnight_is_not_split(deliver, store):
    for message_id, minutes in enumerate((-45, -20, -70, 5)):
        deliver(sessions.follow_sender_sessions, (message_id, minutes, "a,e,t,1"))
    assert session_minutes(store) == [(-70, 4)]


def test_partitions_outside_match_window_are_pruned(deliver, store, tmp_path):
    job = records.follow_target_arrivals
    deliver(
        job,
        (1, 0, "a,e,t,1"),
        (2, 6 * MINUTES_PER_DAY, "a,e,t,1"),
        (3, 20 * MINUTES_PER_DAY, "a,e,t,1,0"),
    )
    out_of_window_files = [
        p for day in (0, 20) for p in tmp_path.glob(f"store/*/*/day={day}/*.parquet")
    ]
    run_with_unreadable_files(
        out_of_window_files, lambda: deliver(job, (4, 9 * MINUTES_PER_DAY, "a,e,t,1,1"))
    )
    matches_df = store.read(records.TARGET_MATCHES).select(
        "message_id", "target_message_id"
    )
    assert sorted(matches_df.collect()) == [(1, None), (2, 4)]


def test_target_matches_from_0_to_72_hours_inclusive(deliver, store):
    millisecond = 1 / 60_000
    delays = [-millisecond, 0, 3 * MINUTES_PER_DAY, 3 * MINUTES_PER_DAY + millisecond]
    unlabelled_messages = [(i, 0, f"id{i},e,t,1") for i in range(len(delays))]
    target_messages = [
        (10 + i, delay, f"id{i},e,t,1,1") for i, delay in enumerate(delays)
    ]
    deliver(records.follow_target_arrivals, *unlabelled_messages)
    deliver(records.follow_target_arrivals, *target_messages)
    matches_df = store.read(records.TARGET_MATCHES).select("message_id", "wait_ms")
    assert sorted(matches_df.collect()) == [
        (0, None),
        (1, 0),
        (2, 259_200_000),
        (3, None),
    ]
