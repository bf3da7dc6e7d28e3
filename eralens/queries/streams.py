"""Queries that run each streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window

from eralens.jobs.upserts import LATEST_RECORDS_TABLE
from eralens.operators.means import explode_means
from eralens.plans.workspace import create_scratch_dir
from eralens.queries import sql_parts as sql
from eralens.queries.inputs import new_output_path, restore_releases
from eralens.schema import RECORD_FIELDS
from eralens.sinks.text import read_windowed, write_labelled
from eralens.sources.restore import replay_feed
from eralens.sources.tables import read_table, stream_files, stream_table
from eralens.sources.text import data_file_pattern, stream_lines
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
from eralens.streaming.runner import await_termination

_DISTINCT_MESSAGES_SQL = "(SELECT DISTINCT * FROM line_feed)"


def stream_era_means(spark: SparkSession, tables: str) -> DataFrame:
    """Run the main era means job as a stream over the data files' landing directory."""
    store = TableStore(spark, new_output_path(spark))
    lines = stream_lines(spark, data_file_pattern(restore_releases(spark, tables)))
    await_termination(means.start_era_means_stream(lines, store))
    means_df = explode_means(means.read_running_era_means(store))
    return means_df.select("era", "feature_index", "record_count", "mean")


RUNNING_ERA_MEANS_SQL = (
    f"FROM {sql.mean_rows(sql.accepted_lines(sql.DATA_FILE_LINES), 'era')}"
)


def stream_record_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest deduplicated feed messages and return both the accepted and quarantined rows."""
    output_path = new_output_path(spark)
    await_termination(
        ingest.ingest_messages(stream_table(spark, tables, "line_feed"), output_path)
    )
    ingested_df = ingest.read_ingested(spark, output_path, ingest.MESSAGE_TABLES_SCHEMA)
    return ingested_df.select("message_id", "event_time", *RECORD_FIELDS, "cause")


INGESTED_MESSAGES_SQL = f"""
    WITH messages AS {sql.parsed_lines(_DISTINCT_MESSAGES_SQL)}
    SELECT message_id, event_time, id, era, data_type, features, target, cause
    FROM messages WHERE cause IS NULL
    UNION ALL BY NAME
    SELECT message_id, event_time, cause FROM messages WHERE cause IS NOT NULL
"""


def stream_archive_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest archives into the record table as they arrive and return a per-archive load report."""
    output_path = new_output_path(spark)
    await_termination(
        ingest.ingest_archives(
            stream_table(spark, tables, "dataset_archives"), output_path
        )
    )
    return ingest.archive_load_report(
        ingest.read_ingested(spark, output_path, ingest.ARCHIVE_TABLES_SCHEMA)
    )


def stream_parse_error_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Count feed parse errors by arrival hour and cause, alerting on error rates above 10%."""
    store = TableStore(spark, new_output_path(spark))
    await_termination(
        monitors.monitor_parse_errors(stream_table(spark, tables, "line_feed"), store)
    )
    return store.read(monitors.HOURLY_ERRORS)


HOURLY_ERRORS_SQL = f"""
    SELECT {sql.window_start("arrival_time", 1)} AS hour_start, count(*) AS line_count,
           count(*) FILTER (cause = 'too_few_fields') AS too_few_fields,
           count(*) FILTER (cause = 'bad_feature') AS bad_feature,
           count(*) FILTER (cause = 'bad_target') AS bad_target,
           count(cause) / count(*) AS error_rate, 10 * count(cause) > count(*) AS alert
    FROM {sql.parsed_lines("line_feed")} GROUP BY ALL
"""


def stream_daily_era_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily era means with one hour of allowed lateness; later messages go to a side table."""
    store = TableStore(spark, new_output_path(spark))
    await_termination(
        means.follow_daily_means(stream_table(spark, tables, "line_feed"), store)
    )
    daily_means_df = means.read_daily_era_means(store)
    return daily_means_df.select(
        "window_start", "era", "record_count", "late_count", "means"
    )


TIMELY_DAILY_MEANS_SQL = f"""
    WITH dated AS (
        SELECT era, features, {sql.window_start("event_time", 24)} AS window_start,
               arrival_time > {sql.add_hours("window_start", 25)} AS is_late
        FROM {sql.accepted_lines(_DISTINCT_MESSAGES_SQL)} WHERE event_time IS NOT NULL
    ), timely AS (FROM dated WHERE NOT is_late)
    SELECT window_start, era, coalesce(record_count, 0) AS record_count, late_count, means
    FROM (SELECT window_start, era, count(*) FILTER (is_late) AS late_count FROM dated GROUP BY ALL)
    LEFT JOIN {sql.mean_vectors("timely", "window_start, era")} USING (window_start, era)
"""


def stream_sender_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute feature means per sender session, using a 30-minute inactivity gap."""
    store = TableStore(spark, new_output_path(spark))
    await_termination(
        sessions.follow_sender_sessions(stream_table(spark, tables, "line_feed"), store)
    )
    return sessions.read_sender_sessions(store)


_SESSION_RECORDS_SQL = f"""(
    WITH spaced AS (
        SELECT sender_id, event_time, era, features,
               event_time < {sql.add_hours("lag(event_time) OVER in_time", 0.5)} AS continues
        FROM {sql.accepted_lines("line_feed")} WHERE sender_id IS NOT NULL AND event_time IS NOT NULL
        WINDOW in_time AS (PARTITION BY sender_id ORDER BY event_time)
    ), started AS (
        SELECT *, max(if(continues, NULL, event_time))
                      OVER (PARTITION BY sender_id ORDER BY event_time) AS session_start
        FROM spaced
    )
    SELECT *, {sql.add_hours("max(event_time) OVER whole", 0.5)} AS session_end
    FROM started WINDOW whole AS (PARTITION BY sender_id, session_start)
)"""

SENDER_SESSIONS_SQL = f"""
    FROM {sql.mean_vectors(_SESSION_RECORDS_SQL, "sender_id, session_start, session_end")}
"""


def session_window_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write each sender session's era report to separate files and read them back."""
    output_path = new_output_path(spark)
    await_termination(
        reports.write_session_reports(
            stream_table(spark, tables, "line_feed"), output_path
        )
    )
    return reports.read_session_reports(spark, output_path)


SESSION_REPORTS_SQL = f"""
    SELECT sender_id, session_start AS window_start, session_end AS window_end,
           {sql.window_label("session_start", "session_end")} AS window_label,
           era, means, 0 AS shard,
           (SELECT count(cause) FROM {sql.parsed_lines("line_feed")}) AS parse_errors
    FROM {sql.mean_vectors(_SESSION_RECORDS_SQL, "sender_id, session_start, session_end, era")}
"""


def stream_latest_records(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the feed into a table of each record's latest version by event time."""
    store = TableStore(spark, new_output_path(spark))
    await_termination(
        records.follow_latest_records(stream_table(spark, tables, "line_feed"), store)
    )
    return store.read(LATEST_RECORDS_TABLE)


LATEST_MESSAGES_SQL = f"""
    SELECT id, message_id, event_time, era, data_type, features, target
    FROM {sql.accepted_lines("line_feed")} WHERE id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY event_time DESC NULLS LAST, message_id DESC
    ) = 1
"""


def stream_baseline_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the feed's daily means with the baseline era means and flag feature drift."""
    store = TableStore(spark, new_output_path(spark))
    baseline_df = read_table(spark, tables, "feature_records")
    await_termination(
        monitors.monitor_drift(
            stream_table(spark, tables, "line_feed"), store, baseline_df
        )
    )
    return store.read(monitors.DAILY_DRIFT)


DAILY_DRIFT_SQL = f"""
    WITH usable AS (FROM {sql.accepted_lines("line_feed")} WHERE event_time IS NOT NULL AND {sql.HAS_FINITE_FEATURES})
    SELECT {sql.window_start("event_time", 24)} AS day_start, feature_index,
           count(*) AS record_count, avg(value) AS observed_mean, avg(mean) AS expected_mean,
           abs(observed_mean - expected_mean) > 0.05 AS drifted
    FROM {sql.unnest_features("usable")}
    JOIN {sql.mean_rows(sql.ERA_RECORDS, "era")} USING (era, feature_index)
    GROUP BY day_start, feature_index
"""


def stream_target_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """Match each record without a target to the first message that provides one within 72 hours."""
    store = TableStore(spark, new_output_path(spark))
    await_termination(
        records.follow_target_arrivals(stream_table(spark, tables, "line_feed"), store)
    )
    return store.read(records.TARGET_MATCHES)


TARGET_MATCHES_SQL = f"""
    WITH messages AS (FROM {sql.accepted_lines(_DISTINCT_MESSAGES_SQL)} WHERE id <> '' AND event_time IS NOT NULL)
    SELECT asked.message_id, asked.id, told.message_id AS target_message_id, told.target,
           (epoch_us(told.event_time) - epoch_us(asked.event_time)) // 1000 AS wait_ms
    FROM messages asked LEFT JOIN messages told
      ON told.id = asked.id AND told.target IS NOT NULL
     AND told.event_time BETWEEN asked.event_time AND {sql.add_hours("asked.event_time", 72)}
    WHERE asked.target IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY asked.message_id ORDER BY told.event_time, told.message_id
    ) = 1
"""


def windowed_stream_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Write the feed's records as labelled lines per six-hour window and read them back."""
    output_path = new_output_path(spark)
    feed = stream_table(spark, tables, "line_feed")
    fields = {name: col(name) for name in ("id", "era", "target")}
    await_termination(
        reports.write_windowed_records(feed, output_path, fields, "6 hours")
    )
    return read_windowed(spark, output_path)


# Omits the shard column because shard assignment is arbitrary.
WINDOWED_RECORD_LINES_SQL = f"""
    SELECT {sql.window_start("event_time", 6)} AS window_start,
           {sql.add_hours("window_start", 6)} AS window_end,
           {sql.window_label("window_start", "window_end")} AS window_label,
           {sql.split_on_line_breaks(sql.format_labelled_line(id="id", era="era", target="target"))} AS line
    FROM {sql.accepted_lines("line_feed")} WHERE event_time IS NOT NULL
"""


def sliding_event_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Stream events to files in 24-hour windows that slide every six hours and read them back."""
    output_path = new_output_path(spark)
    events = stream_table(spark, tables, "events")
    events = events.withColumn("window", window("ts", "24 hours", "6 hours"))
    fields = {name: col(name) for name in ("event_id", "user_id", "event_type")}
    await_termination(write_labelled(events, output_path, fields, windowed=True))
    return read_windowed(spark, output_path, with_total=True)


_EVENT_LINE_SQL = sql.format_labelled_line(
    event_id="event_id", user_id="user_id", event_type="event_type"
)

# Omits the shard column because shard assignment is arbitrary.
SLIDING_EVENT_LINES_SQL = f"""
    SELECT {sql.window_start("ts", 6)} - to_seconds(6 * 3600 * range) AS window_start,
           {sql.add_hours("window_start", 24)} AS window_end,
           {sql.window_label("window_start", "window_end")} AS window_label, 3 AS shard_total,
           {sql.split_on_line_breaks(_EVENT_LINE_SQL)} AS line
    FROM events, range(4) WHERE ts IS NOT NULL
"""


def stream_model_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Score the feed with a saved model and compare its daily log loss with a constant baseline."""
    store = TableStore(spark, new_output_path(spark))
    training_df = read_table(spark, tables, "feature_records")
    try:
        await_termination(
            scoring.monitor_model(
                stream_table(spark, tables, "line_feed"), store, training_df
            )
        )
    except scoring.MissingTargetClassError:
        return spark.createDataFrame([], scoring.DAILY_SCORES_SCHEMA)
    return scoring.read_daily_scores(store)


def stream_provisional_reports(
    spark: SparkSession, tables: str, installments: int = 3
) -> DataFrame:
    """Replay the feed, emitting provisional daily reports and updates as more data arrives.

    Returns the lines of every firing, with its number and whether it is the day's latest.
    """
    landing_dir = create_scratch_dir(spark)
    store = TableStore(spark, new_output_path(spark))
    for _ in replay_feed(
        read_table(spark, tables, "line_feed"), landing_dir, installments
    ):
        await_termination(
            reports.write_provisional_reports(
                stream_files(spark, landing_dir, "line_feed"), store
            )
        )
    return reports.read_provisional_reports(store)
