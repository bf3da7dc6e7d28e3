"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from eralens.jobs import (
    archive_means,
    backfill,
    era_means,
    record_load,
    reports,
    training,
    upserts,
)
from eralens.jobs.repair import run_repair
from eralens.jobs.unpack import run_unpack
from eralens.queries.catalog import all_queries
from eralens.schema import FEATURE_COUNT
from eralens.session import get_or_create_session
from eralens.sinks.text import WINDOW_SHARDS
from eralens.sources.archives import read_zip_files
from eralens.sources.listing import UnreadableFileError
from eralens.sources.tables import stream_files
from eralens.sources.text import stream_lines
from eralens.storage.locations import require_new_output
from eralens.storage.store import TableStore
from eralens.streaming import ingest, means, monitors, records, scoring, sessions
from eralens.streaming.reports import (
    progress_store,
    write_provisional_reports,
    write_session_reports,
    write_windowed_records,
)
from eralens.streaming.runner import await_termination, get_malformed_line_count

Options = argparse.Namespace

# Streaming jobs that read the line feed and write their results to a table store.
_FEED_STREAM_JOBS = {
    "stream-error-rate": monitors.monitor_parse_errors,
    "stream-daily-means": means.follow_daily_means,
    "stream-sessions": sessions.follow_sender_sessions,
    "stream-latest": records.follow_latest_records,
    "stream-targets": records.follow_target_arrivals,
    "stream-reports": write_provisional_reports,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("eralens").setLevel(logging.INFO)
    try:
        options.run(get_or_create_session(f"eralens {options.command}"), options)
    except (FileNotFoundError, FileExistsError, UnreadableFileError) as error:
        raise SystemExit(f"eralens {options.command}: {error}") from error


def _cmd_era_means(spark: SparkSession, options: Options) -> None:
    """Write one line of feature means per era."""
    parse_errors = era_means.run_era_means(
        spark,
        options.input,
        options.output,
        rejected_output=options.rejected,
        key_name=options.key,
        width=options.features,
    )
    print(f"parse errors: {parse_errors}")


def _cmd_backfill(spark: SparkSession, options: Options) -> None:
    """Backfill era means for all pending releases."""
    releases = spark.read.parquet(options.releases)
    finished = backfill.run_backfill(
        releases, options.input, options.output, width=options.features
    )
    print(f"finished releases: {finished}")


def _cmd_load(spark: SparkSession, options: Options) -> None:
    """Load text files into the record and quarantine tables."""
    record_load.run_load(
        spark, options.input, TableStore(spark, options.output), options.features
    )


def _cmd_unpack(spark: SparkSession, options: Options) -> None:
    """Extract each zip file to its own directory, skipping example files."""
    archives = run_unpack(read_zip_files(spark, options.input), options.output)
    print(f"unpacked archives: {archives.filter('changed').count()}")


def _cmd_archive_means(spark: SparkSession, options: Options) -> None:
    """Write each release's era means directly from its zip files."""
    parse_errors = archive_means.run_archive_means(
        spark.read.parquet(options.fetch_log),
        options.input,
        options.output,
        options.features,
    )
    print(f"parse errors: {parse_errors}")


def _cmd_history(spark: SparkSession, options: Options) -> None:
    """Store every version of each record with its validity interval (SCD Type 2)."""
    rows = spark.read.parquet(options.input)
    releases = spark.read.parquet(options.releases)
    upserts.rebuild_history(TableStore(spark, options.output), rows, releases)


def _cmd_merge(spark: SparkSession, options: Options) -> None:
    """Upsert a batch of records, keeping the latest version of each id."""
    upserts.merge_latest(
        TableStore(spark, options.output), spark.read.parquet(options.input)
    )


def _cmd_refresh(spark: SparkSession, options: Options) -> None:
    """Apply a batch of new and revised records to the stored era means."""
    batch = spark.read.parquet(options.input)
    upserts.refresh_era_means(
        TableStore(spark, options.output), batch, options.features
    )


def _cmd_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query and write its result as Parquet."""
    require_new_output(spark, options.output)
    all_queries()[options.name](spark, options.input).write.parquet(options.output)


def _cmd_table_job(job: Callable, spark: SparkSession, options: Options) -> None:
    job(spark.read.parquet(options.input), options.output, options.features)


def _cmd_stream_era_means(spark: SparkSession, options: Options) -> None:
    """Update era means as new text files arrive."""
    lines = stream_lines(spark, options.input)
    store = TableStore(spark, options.output)
    await_termination(
        means.start_era_means_stream(lines, store, **_stream_options(options))
    )


def _cmd_stream_to_store(job: Callable, spark: SparkSession, options: Options) -> None:
    feed = stream_files(spark, options.input, "line_feed")
    await_termination(
        job(feed, TableStore(spark, options.output), **_stream_options(options))
    )


def _cmd_stream_ingest(
    job: Callable, table: str, spark: SparkSession, options: Options
) -> None:
    source = stream_files(spark, options.input, table)
    await_termination(job(source, options.output, **_stream_options(options)))


def _cmd_stream_drift(spark: SparkSession, options: Options) -> None:
    """Compare the feed with the era means of stored records, day by day."""
    baseline = spark.read.parquet(options.baseline)
    _cmd_stream_to_store(
        partial(monitors.monitor_drift, baseline=baseline), spark, options
    )


def _cmd_stream_windows(spark: SparkSession, options: Options) -> None:
    """Write the feed's records as labelled lines, partitioned by time window."""
    fields = {name: col(name) for name in options.fields}
    window_args = {
        "length": options.window,
        "slide": options.slide,
        "shards": options.shards,
    }
    _cmd_stream_text(
        partial(write_windowed_records, fields=fields, **window_args), spark, options
    )


def _cmd_stream_text(job: Callable, spark: SparkSession, options: Options) -> None:
    _cmd_stream_ingest(job, "line_feed", spark, options)
    print(
        f"parse errors: {get_malformed_line_count(progress_store(spark, options.output))}"
    )


def _cmd_stream_scores(spark: SparkSession, options: Options) -> None:
    """Score the feed with a saved model, and compare it daily with a constant baseline."""
    training_rows = spark.read.parquet(options.training)
    _cmd_stream_to_store(
        partial(scoring.monitor_model, records=training_rows), spark, options
    )


def _stream_options(options: Options) -> dict:
    return {"every": options.every, "width": options.features}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eralens", description="Jobs on era feature records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, input_help: str, *, has_width: bool = True
    ):
        doc_source = handler.args[0] if isinstance(handler, partial) else handler
        summary = doc_source.__doc__.splitlines()[0].replace("``", "")
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        command.add_argument("--input", required=True, help=input_help)
        command.add_argument("--output", required=True, help="folder for the results")
        if has_width:
            command.add_argument(
                "--features", type=int, default=FEATURE_COUNT, help="per record"
            )
        if name.startswith("stream-"):
            command.add_argument(
                "--every", help="keep running at an interval such as '1 minute'"
            )
        return command

    text_help = "pattern of text files, such as 'datasets/**/*_data.csv'"
    records_help = "Parquet table of typed records"
    feed_help = "folder in which Parquet files of feed messages land"
    releases_kwargs = {
        "required": True,
        "help": "Parquet table of release_id and published_at",
    }

    command = add_command("era-means", _cmd_era_means, text_help)
    command.add_argument(
        "--key", default="era", help="era, data_type, or anything else for id"
    )
    command.add_argument(
        "--rejected", help="folder for dropped lines (default: OUTPUT.rejected)"
    )
    command = add_command("backfill", _cmd_backfill, "folder of release_<id> folders")
    command.add_argument("--releases", **releases_kwargs)
    add_command("load", _cmd_load, text_help)
    add_command("unpack", _cmd_unpack, "pattern of zip files", has_width=False)
    add_command(
        "archive-means", _cmd_archive_means, "folder of <archive_id>.zip files"
    ).add_argument(
        "--fetch-log",
        required=True,
        help="Parquet table of archive_id, release_id, archive_path and fetched_at",
    )
    add_command(
        "era-report", partial(_cmd_table_job, reports.run_era_report), records_help
    )
    add_command(
        "daily-report",
        partial(_cmd_table_job, reports.run_daily_report),
        "Parquet table of messages",
    )
    add_command("merge", _cmd_merge, records_help, has_width=False)
    add_command("refresh", _cmd_refresh, records_help)
    add_command("history", _cmd_history, records_help, has_width=False).add_argument(
        "--releases", **releases_kwargs
    )
    add_command("fit", partial(_cmd_table_job, training.run_linear_fit), records_help)
    add_command(
        "select", partial(_cmd_table_job, training.run_model_selection), records_help
    )
    add_command("repair", partial(_cmd_table_job, run_repair), records_help)
    add_command(
        "predict", partial(_cmd_table_job, training.run_predictions), records_help
    )
    command = add_command(
        "query", _cmd_query, "folder that holds the stored tables", has_width=False
    )
    command.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )

    add_command("stream-era-means", _cmd_stream_era_means, text_help)
    add_command(
        "stream-ingest",
        partial(_cmd_stream_ingest, ingest.ingest_messages, "line_feed"),
        feed_help,
    )
    add_command(
        "stream-archives",
        partial(_cmd_stream_ingest, ingest.ingest_archives, "dataset_archives"),
        "folder in which Parquet files of fetched archives land",
    )
    for name, job in _FEED_STREAM_JOBS.items():
        add_command(name, partial(_cmd_stream_to_store, job), feed_help)
    command = add_command("stream-drift", _cmd_stream_drift, feed_help)
    command.add_argument("--baseline", required=True, help=records_help)
    command = add_command("stream-scores", _cmd_stream_scores, feed_help)
    command.add_argument("--training", required=True, help=records_help)
    add_command(
        "stream-session-reports",
        partial(_cmd_stream_text, write_session_reports),
        feed_help,
    )
    command = add_command("stream-windows", _cmd_stream_windows, feed_help)
    command.add_argument("--window", default="6 hours", help="length of each window")
    command.add_argument(
        "--slide", help="time between the starts of overlapping windows"
    )
    command.add_argument(
        "--shards", type=int, default=WINDOW_SHARDS, help="writers per window"
    )
    command.add_argument(
        "--fields", nargs="+", default=["id", "era", "target"], help="to write"
    )
    return parser
