"""Test streams with incremental input, a restart after each file and one replayed micro-batch.

The malformed lines are synthetic.
"""

import os
import re
import shutil
import time
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from eralens.jobs.training import filter_training_records
from eralens.jobs.upserts import LATEST_RECORDS_TABLE
from eralens.models.logistic import fit_linear_model
from eralens.operators.means import explode_means
from eralens.queries import sql_parts as sql
from eralens.queries import streams, text
from eralens.sinks.text import read_windowed
from eralens.sources.restore import replay_feed
from eralens.sources.tables import read_table, stream_files
from eralens.sources.text import stream_lines
from eralens.storage.store import TableStore
from eralens.streaming import (
    ingest,
    means,
    monitors,
    records,
    reports,
    scoring,
    sessions,
)
from eralens.streaming.runner import await_termination, get_malformed_line_count
from tests.handmade import START, write_table
from tests.support import (
    assert_same_rows,
    group_rows,
    write_lines,
    collect_rows,
    run_duckdb_query,
)


def uncommit_last_batch(root_dir):
    """Simulate a stop between writing a batch's output and committing it to the checkpoint."""
    latest_commit = max(
        root_dir.rglob("commits/[0-9]*"), key=lambda path: int(path.name)
    )
    for path in latest_commit.parent.glob(f"*{latest_commit.name}*"):
        path.unlink()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def store(spark, output):
    return TableStore(spark, output)


@pytest.fixture
def run_in_installments(spark, settings, handmade_tables, tmp_path):
    """Run a job once per table file. Each file's mtime is 30 days before the previous file's."""

    def run(start_query, table="line_feed"):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for i, part_file in enumerate(
            sorted(Path(handmade_tables, f"{table}.parquet").iterdir())
        ):
            if i == 2:
                uncommit_last_batch(tmp_path)
            mtime = time.time() - timedelta(days=30 * i).total_seconds()
            os.utime(shutil.copy(part_file, landing_dir), (mtime, mtime))
            with settings({"spark.sql.streaming.numRecentProgressUpdates": 2}):
                await_termination(
                    start_query(stream_files(spark, str(landing_dir), table))
                )

    return run


@pytest.fixture
def malformed_in_feed(handmade_tables):
    return run_duckdb_query(
        handmade_tables, f"SELECT count(cause) n FROM {sql.parsed_lines('line_feed')}"
    )[0]["n"]


@pytest.fixture
def assert_matches(handmade_tables):
    def check(result_df, expected_sql):
        expected = run_duckdb_query(handmade_tables, expected_sql)
        assert_same_rows(result_df.select(*expected[0]), expected)

    return check


def test_messages_are_ingested_exactly_once(
    spark, run_in_installments, assert_matches, output
):
    run_in_installments(lambda feed_df: ingest.ingest_messages(feed_df, output))
    ingested_df = ingest.read_ingested(spark, output, ingest.MESSAGE_TABLES_SCHEMA)
    assert_matches(ingested_df, streams.INGESTED_MESSAGES_SQL)
    assert_matches(
        ingested_df.filter("table = 'quarantine'"),
        f"SELECT DISTINCT message_id, line_text FROM {sql.parsed_lines('line_feed')} WHERE cause NOTNULL",
    )


def test_archives_are_ingested_exactly_once(
    spark, handmade_tables, run_in_installments, output
):
    run_in_installments(
        lambda archives_df: ingest.ingest_archives(archives_df, output),
        "dataset_archives",
    )
    report_df = ingest.archive_load_report(
        ingest.read_ingested(spark, output, ingest.ARCHIVE_TABLES_SCHEMA)
    )
    assert_same_rows(report_df, streams.stream_archive_ingest(spark, handmade_tables))


def test_hourly_error_counts_survive_restarts(
    run_in_installments, assert_matches, store
):
    run_in_installments(lambda feed_df: monitors.monitor_parse_errors(feed_df, store))
    assert_matches(store.read(monitors.HOURLY_ERRORS), streams.HOURLY_ERRORS_SQL)


def test_daily_drift_survives_restarts(
    spark, handmade_tables, run_in_installments, assert_matches, store
):
    baseline_df = read_table(spark, handmade_tables, "feature_records")
    run_in_installments(
        lambda feed_df: monitors.monitor_drift(feed_df, store, baseline_df)
    )
    assert_matches(store.read(monitors.DAILY_DRIFT), streams.DAILY_DRIFT_SQL)


def test_daily_means_and_late_messages_survive_restarts(
    run_in_installments, assert_matches, store
):
    run_in_installments(lambda feed_df: means.follow_daily_means(feed_df, store))
    assert_matches(means.read_daily_era_means(store), streams.TIMELY_DAILY_MEANS_SQL)
    late_groups = store.read(means.LATE_MESSAGES).groupBy("window_start", "era")
    assert_matches(
        late_groups.agg(F.count("*").alias("late_count")),
        f"""SELECT window_start, era, late_count
            FROM ({streams.TIMELY_DAILY_MEANS_SQL}) WHERE late_count > 0""",
    )


def test_upsert_keeps_latest_version_across_restarts(
    run_in_installments, assert_matches, store, malformed_in_feed
):
    run_in_installments(lambda feed_df: records.follow_latest_records(feed_df, store))
    assert_matches(store.read(LATEST_RECORDS_TABLE), streams.LATEST_MESSAGES_SQL)
    assert get_malformed_line_count(store) == malformed_in_feed


def test_superseded_session_reports_are_removed(
    spark, run_in_installments, assert_matches, output
):
    run_in_installments(lambda feed_df: reports.write_session_reports(feed_df, output))
    assert_matches(
        reports.read_session_reports(spark, output), streams.SESSION_REPORTS_SQL
    )
    assert any(Path(f"{output}.checkpoint/replaced").iterdir())


def test_saved_model_scores_messages_exactly_once(
    spark, handmade_tables, run_in_installments, store
):
    records_df = read_table(spark, handmade_tables, "feature_records")
    training_dfs = iter([records_df, records_df.limit(0), records_df.limit(0)])
    run_in_installments(
        lambda feed_df: scoring.monitor_model(feed_df, store, next(training_dfs))
    )

    model = fit_linear_model(filter_training_records(records_df))
    base_rate = (
        filter_training_records(records_df)
        .filter("target in (0, 1)")
        .agg(avg("target"))
        .first()[0]
    )
    messages_sql = f"""SELECT DISTINCT message_id, features, target, {sql.window_start("arrival_time", 24)} d
                   FROM {sql.accepted_lines("line_feed")} WHERE {sql.HAS_FINITE_FEATURES}"""

    def compute_expected_scores(day, rows):
        logits = (
            np.array([row["features"] for row in rows]) @ model.weights
            + model.intercept
        )
        labelled = [
            (x, row["target"])
            for x, row in zip(logits, rows)
            if row["target"] in (0, 1)
        ]
        losses = [
            (np.logaddexp(0, x * (1 - 2 * y)), -np.log(abs(1 - y - base_rate)))
            for x, y in labelled
        ]
        loss, baseline_loss = (
            np.mean(losses, axis=0).tolist() if labelled else (None, None)
        )
        mean_probability = float(np.exp(-np.logaddexp(0, -logits)).mean())
        return dict(
            zip(
                result_df.columns,
                (day, len(rows), mean_probability, len(labelled), loss, baseline_loss),
            )
        )

    result_df = scoring.read_daily_scores(store)
    rows_by_day = group_rows(run_duckdb_query(handmade_tables, messages_sql), "d")
    assert_same_rows(
        result_df,
        [compute_expected_scores(day, rows) for day, rows in rows_by_day.items()],
    )
    assert store.read(scoring.SCORED_MESSAGES).count() == sum(
        map(len, rows_by_day.values())
    )


def test_target_match_window_is_exactly_72_hours(spark, store, tmp_path):
    deadline = START + timedelta(hours=72)
    messages = [(START, "a,e,t,1"), (deadline, "a,e,t,1,0"), (START, "b,e,t,1")]
    messages.append((deadline + timedelta(microseconds=1), "b,e,t,1,1"))
    rows = [
        (message_id, 1, sent_at, sent_at, line)
        for message_id, (sent_at, line) in enumerate(messages)
    ]
    write_table(tmp_path / "feed.parquet", "line_feed", rows)
    feed_df = stream_files(spark, f"{tmp_path}/*.parquet", "line_feed")
    await_termination(records.follow_target_arrivals(feed_df, store, width=1))
    matches = sorted(store.read(records.TARGET_MATCHES).collect())
    assert matches == [(0, "a", 1, 0, 72 * 3_600_000), (2, "b", None, None, None)]


def test_sessions_survive_restarts(run_in_installments, assert_matches, store):
    run_in_installments(lambda feed_df: sessions.follow_sender_sessions(feed_df, store))
    assert_matches(sessions.read_sender_sessions(store), streams.SENDER_SESSIONS_SQL)


def test_records_awaiting_targets_survive_restarts(
    run_in_installments, assert_matches, store
):
    run_in_installments(lambda feed_df: records.follow_target_arrivals(feed_df, store))
    assert_matches(store.read(records.TARGET_MATCHES), streams.TARGET_MATCHES_SQL)


def test_lookback_is_sufficient_for_batches_in_arrival_order(
    spark, sample_tables, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    assert (
        list(
            replay_feed(read_table(spark, sample_tables, "line_feed"), landing_dir, 6)
        )[-1]
        == 6
    )
    feed_df = stream_files(spark, landing_dir, "line_feed", batch_bytes=1)
    session_store, match_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("s", "m")
    )
    session_query = sessions.follow_sender_sessions(feed_df, session_store)
    await_termination(records.follow_target_arrivals(feed_df, match_store))
    await_termination(session_query)

    assert session_store.snapshot().stream_batch >= 5
    expected = run_duckdb_query(sample_tables, streams.SENDER_SESSIONS_SQL)
    assert_same_rows(sessions.read_sender_sessions(session_store), expected)
    expected = run_duckdb_query(sample_tables, streams.TARGET_MATCHES_SQL)
    assert_same_rows(match_store.read(records.TARGET_MATCHES), expected)


def test_windowed_lines_are_written_exactly_once(
    spark, run_in_installments, assert_matches, output, malformed_in_feed
):
    fields = {name: col(name) for name in ("id", "era", "target")}
    run_in_installments(
        lambda feed_df: reports.write_windowed_records(
            feed_df, output, fields, "6 hours"
        )
    )
    assert_matches(read_windowed(spark, output), streams.WINDOWED_RECORD_LINES_SQL)
    assert (
        get_malformed_line_count(reports.progress_store(spark, output))
        == malformed_in_feed
    )


def parse_latest_reports(firings):
    line_pattern = re.compile(
        r"era: (.*), record_count: (\d+), mean_factor_scores: \[(.*)\]"
    )
    for row in firings:
        era, count, means_text = line_pattern.fullmatch(row["line"]).groups()
        if row["is_latest"]:
            yield {
                "window_start": row["window_start"],
                "era": era,
                "window_label": row["window_label"],
                "record_count": int(count),
                "means": [float(mean) for mean in means_text.split(", ")],
            }


def test_latest_firing_matches_batch_report(spark, sample_tables):
    firings = collect_rows(streams.stream_provisional_reports(spark, sample_tables))
    assert any(row["is_early"] and not row["is_latest"] for row in firings)
    assert_same_rows(
        parse_latest_reports(firings),
        run_duckdb_query(sample_tables, text.DAILY_REPORT_SQL),
    )


def test_firings_are_stored_exactly_once(handmade_tables, run_in_installments, store):
    run_in_installments(
        lambda feed_df: reports.write_provisional_reports(feed_df, store)
    )
    firings = collect_rows(reports.read_provisional_reports(store))
    assert_same_rows(
        parse_latest_reports(firings),
        run_duckdb_query(handmade_tables, text.DAILY_REPORT_SQL),
    )
    first_day_firings = group_rows(group_rows(firings, "window_start")[START], "firing")
    assert sorted(first_day_firings) == [1, 2, 3]
    for rows in first_day_firings.values():
        assert len({row["line"].partition(", mean")[0] for row in rows}) == len(rows)


def test_late_row_merges_two_stored_sessions(spark, store, tmp_path):
    def process_batch(name, *minutes):
        rows = [
            (m, 1, START + timedelta(minutes=m), START, f"a,e,t,{m}") for m in minutes
        ]
        write_table(tmp_path / f"{name}.parquet", "line_feed", rows)
        feed_df = stream_files(spark, f"{tmp_path}/*.parquet", "line_feed")
        await_termination(sessions.follow_sender_sessions(feed_df, store, width=1))
        session_rows = sessions.read_sender_sessions(store).collect()
        return sorted((row.means[0], row.record_count) for row in session_rows)

    assert process_batch("early", 10, 50, 80) == [(10, 1), (50, 1), (80, 1)]
    assert process_batch("late", 30, 2) == [(23, 4), (80, 1)]
    assert process_batch("just before", -30, -2) == [(10, 6), (80, 1)]


def test_era_means_update_as_files_arrive(spark, store, tmp_path):
    def run_stream():
        lines_df = stream_lines(spark, f"{tmp_path}/in/**/*_data.csv", batch_bytes=1)
        await_termination(means.start_era_means_stream(lines_df, store, width=1))
        return sorted(explode_means(means.read_running_era_means(store)).collect())

    write_lines(tmp_path / "in/a_data.csv", "a,e1,t,1", "broken")
    write_lines(tmp_path / "in/notes.txt", "a,e1,t,100")
    assert run_stream() == [("e1", 1, 0, 1.0)]
    uncommit_last_batch(tmp_path)
    write_lines(tmp_path / "in/deep/b_data.csv", "a,e1,t,2", "a,e2,t,5")
    write_lines(tmp_path / "in/deep/c_data.csv", "", "a,e1,t,x")
    assert run_stream() == run_stream() == [("e1", 2, 0, 1.5), ("e2", 1, 0, 5.0)]
    error_counts = dict(means.read_running_parse_errors(store).collect())
    assert error_counts == {"too_few_fields": 2, "bad_feature": 1}


def test_stream_publishes_results_while_running(spark, store, tmp_path):
    feed_df = stream_files(spark, f"{tmp_path}/*.parquet", "line_feed")
    query = monitors.monitor_parse_errors(
        feed_df, store, every="200 milliseconds", width=1
    )
    try:
        for i, line in enumerate(["a,e,t,1", "broken"]):
            write_table(tmp_path / "draft", "line_feed", [(i, 1, START, START, line)])
            (tmp_path / "draft").rename(tmp_path / f"{i}.parquet")
            query.processAllAvailable()
            hourly_stats = store.read(monitors.HOURLY_ERRORS).first()
            assert (hourly_stats.line_count, hourly_stats.alert) == (i + 1, bool(i))
    finally:
        query.stop()


def test_rejects_store_with_missing_checkpoint(spark, store, tmp_path):
    with store.commit() as commit:
        commit.stream_batch = 0
    with pytest.raises(FileNotFoundError, match="numbered anew"):
        monitors.monitor_parse_errors(
            stream_files(spark, str(tmp_path), "line_feed"), store
        )
