"""Streams that write text files per time window.

A micro-batch stages its files, commits the staging location and its malformed line count to a
table store, and renames the folder to ``<output>/batch=<n>``. On file systems with atomic folder
renames, the output therefore contains only complete batches, each exactly once.
"""

import posixpath
import uuid
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    inline,
    lit,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from eralens.functions.times import interval_window
from eralens.functions.vectors import vector_sum
from eralens.operators.formatting import (
    era_report_fields,
    labelled_lines,
    parse_era_report,
)
from eralens.operators.means import compute_feature_totals, totals_to_means
from eralens.operators.parsing import parse_lines
from eralens.operators.timelines import get_time_bounds
from eralens.schema import FEATURE_COUNT
from eralens.sinks.keyed_files import (
    contains_keyed_files,
    move_keyed,
    read_keyed,
    write_keyed,
)
from eralens.sinks.text import WINDOW_SHARDS, read_windowed, window_id, write_windowed
from eralens.storage.locations import Location
from eralens.storage.store import Commit, Snapshot, TableStore
from eralens.storage.task_files import tasks_can_open
from eralens.streaming.runner import (
    add_totals,
    get_malformed_line_count,
    start_record_sink,
)
from eralens.streaming.sessions import SESSION_GAP, update_sessions

_WINDOW_TOTALS = "window_totals"
_FIRINGS = "firings"
_SUPERSEDED = "superseded_sessions"
_REPORTS = "reports/out"
_STAGED = "staged"
_KEYED_FILES = "keyed_files"


def progress_store(spark: SparkSession, output: str) -> TableStore:
    """Open the ``<output>.checkpoint`` store, which holds a text stream's progress and error count."""
    return TableStore(spark, f"{output.rstrip('/')}.checkpoint")


class _BatchFiles:
    """Stages and publishes the per-window files of a stream's micro-batches."""

    def __init__(self, spark: SparkSession, store: TableStore, output: str):
        self._staging = store.root / "_staging"
        self._prefix = posixpath.basename(output)
        self.output = Location(spark, output)
        if store.snapshot().stream_batch < 0 and self.output.names():
            raise FileExistsError(
                f"{output} holds files that this stream did not write"
            )
        self.output.make_folder()

    def stage(self, commit: Commit, lines: DataFrame, **layout: object) -> None:
        write_windowed(
            lines, self._new_folder(commit).uri, prefix=self._prefix, **layout
        )

    def stage_keyed(
        self, commit: Commit, lines: DataFrame, key: str, shards: int
    ) -> None:
        write_keyed(lines, self._new_folder(commit), key, self._prefix, shards)

    def publish(self, snapshot: Snapshot) -> None:
        staging_folder = self._staging / snapshot.notes[_STAGED]
        if staging_folder.exists():
            staging_folder.move_to(self.output / f"batch={snapshot.stream_batch}")

    def _new_folder(self, commit: Commit) -> Location:
        name = commit.notes[_STAGED] = uuid.uuid4().hex
        return self._staging / name


def write_windowed_records(
    feed: DataFrame,
    output: str,
    fields: Mapping[str, Column],
    length: str,
    *,
    slide: str | None = None,
    shards: int = WINDOW_SHARDS,
    every: str | None = None,
    width: int = FEATURE_COUNT,
) -> StreamingQuery:
    """Write each record as a labelled line to the files of its event-time windows.

    Windows are tumbling unless ``slide`` is set. The query is stateless, so late data is kept.
    """
    store = progress_store(feed.sparkSession, output)
    files = _BatchFiles(feed.sparkSession, store, output)
    # Windowing drops rows with a null timestamp and may duplicate others, but errors must count once.
    is_valid = col("cause").isNull()
    epoch = timestamp_seconds(lit(0))
    windowed = (
        parse_lines(feed, width)
        .withColumn("_time", when(is_valid, col("event_time")).otherwise(epoch))
        .withColumn("window", F.window("_time", length, slide))
        .filter(is_valid | (col("window.start") == epoch))
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        files.stage(commit, batch, shards=shards)

    lines = labelled_lines(windowed, fields).select("window", "line", "cause")
    return start_record_sink(lines, store, process_batch, every, files.publish)


def write_session_reports(
    feed: DataFrame,
    output: str,
    *,
    gap: timedelta = SESSION_GAP,
    shards: int = 1,
    every: str | None = None,
    width: int = FEATURE_COUNT,
) -> StreamingQuery:
    """Write separate era report files for each sender's sessions, including open sessions.

    When a session is extended or merged, its files move to ``<output>.checkpoint/replaced``. A
    report has only one line per era, so one shard is enough for any session.

    A new output uses the :func:`write_keyed` layout if tasks can access its file system, and falls
    back to the much slower :func:`write_windowed` layout. The choice persists across restarts.
    """
    store = progress_store(feed.sparkSession, output)
    files = _BatchFiles(feed.sparkSession, store, output)
    replaced_folder = store.root / "replaced"
    replaced_folder.make_folder()
    window = interval_window("session_start", "session_end")

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        if not commit.has(_SUPERSEDED):
            commit.notes[_KEYED_FILES] = tasks_can_open(files.output.uri)
        changed = update_sessions(commit, batch, gap, width, ["era"])
        superseded = changed.select("sender_id", inline("absorbed")).distinct()
        commit.replace(
            _SUPERSEDED, superseded.withColumn("window_id", window_id(window))
        )
        reports = totals_to_means(changed).withColumn("window", window)
        lines = labelled_lines(reports, era_report_fields())
        if commit.notes.get(_KEYED_FILES):
            files.stage_keyed(commit, lines, "sender_id", shards)
        else:
            files.stage(commit, lines, shards=shards, apart_by=["sender_id"])

    def publish(snapshot: Snapshot) -> None:
        superseded = snapshot.read(_SUPERSEDED)
        if snapshot.notes.get(_KEYED_FILES):
            location_cols = {
                "window": window,
                "folder": format_string("batch=%d", "batch"),
            }
            move_keyed(
                superseded.withColumns(location_cols),
                files.output,
                replaced_folder,
                "sender_id",
            )
        else:
            _move_session_folders(superseded, files.output, replaced_folder)
        files.publish(snapshot)

    parsed = parse_lines(feed, width).select(
        "sender_id", "event_time", "era", "features", "cause"
    )
    return start_record_sink(parsed, store, process_batch, every, publish)


def read_session_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read the means per sender, session and era, with the job's total ``parse_errors``."""
    parse_errors = lit(get_malformed_line_count(progress_store(spark, output))).cast(
        "bigint"
    )
    if contains_keyed_files(spark, output):
        lines = read_keyed(spark, output, "sender_id")
    else:
        lines = read_windowed(spark, output, "sender_id bigint")
    return parse_era_report(lines).select(
        "sender_id",
        "window_start",
        "window_end",
        "window_label",
        "era",
        "means",
        "shard",
        parse_errors.alias("parse_errors"),
    )


def write_provisional_reports(
    feed: DataFrame,
    store: TableStore,
    *,
    length: str = "1 day",
    every: str | None = None,
    width: int = FEATURE_COUNT,
) -> StreamingQuery:
    """Write a window's full era report whenever a micro-batch adds records to the window.

    Trigger firings are numbered from 1 within their window and each has its own files, so earlier
    reports remain readable. Every line includes its record count.
    """
    files = _BatchFiles(feed.sparkSession, store, (store.root / _REPORTS).uri)
    fields = {
        "era": col("era"),
        "record_count": col("record_count"),
        **era_report_fields(),
    }
    agg_exprs = [
        F.sum("record_count").alias("record_count"),
        vector_sum("sums", width).alias("sums"),
    ]

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        totals = compute_feature_totals(
            batch, [F.window("event_time", length), "era"], width
        )
        changed = add_totals(
            commit, _WINDOW_TOTALS, totals, ["window", "era"], agg_exprs
        )
        _, last_arrival = get_time_bounds(
            batch.dropna(subset="event_time"), "arrival_time"
        )
        firings = commit.append(_FIRINGS, _next_firings(changed, commit, last_arrival))
        reports = totals_to_means(commit.read(_WINDOW_TOTALS)).join(firings, "window")
        files.stage(commit, labelled_lines(reports, fields), apart_by=["firing"])

    parsed = parse_lines(feed, width).select(
        "event_time", "arrival_time", "era", "features", "cause"
    )
    return start_record_sink(parsed, store, process_batch, every, files.publish)


def read_provisional_reports(store: TableStore) -> DataFrame:
    """Read the report lines of every firing, with ``fired_at`` taken from the feed's arrival time.

    ``is_early`` flags firings before the window closed; ``is_latest`` flags each window's latest.
    """
    firing = col("firing")
    firings = store.read(_FIRINGS).select(
        col("window.start").alias("window_start"),
        firing,
        "fired_at",
        (col("fired_at") < col("window.end")).alias("is_early"),
        (firing == F.max(firing).over(Window.partitionBy("window"))).alias("is_latest"),
    )
    lines = read_windowed(
        firings.sparkSession, (store.root / _REPORTS).pattern, "firing int"
    )
    return lines.join(firings, ["window_start", "firing"])


def _move_session_folders(
    sessions: DataFrame, output: Location, target: Location
) -> None:
    for session in sessions.toLocalIterator():
        window_folder = output / f"batch={session.batch}/window_id={session.window_id}"
        for label in window_folder.names():
            if (
                sender_folder := window_folder
                / f"{label}/sender_id={session.sender_id}"
            ).exists():
                sender_folder.move_to(
                    target / f"{session.sender_id}_{session.window_id}_{session.batch}"
                )


def _next_firings(changed: DataFrame, commit: Commit, fired_at: Column) -> DataFrame:
    """Assign the next firing number to each changed window."""
    windows = changed.select("window", lit(0).alias("firing"))
    if commit.has(_FIRINGS):
        windows = windows.union(commit.read(_FIRINGS).select("window", "firing"))
    return (
        windows.groupBy("window")
        .agg(
            (F.max("firing") + 1).alias("next"),
            (F.min("firing") == 0).alias("has_changed"),
        )
        .filter("has_changed")
        .select("window", col("next").alias("firing"), fired_at.alias("fired_at"))
    )
