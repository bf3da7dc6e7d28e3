"""Queries that format and write rows as text. Sink queries read back and return their output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from eralens.functions.times import window_label
from eralens.functions.vectors import get_feature, has_nulls
from eralens.jobs.reports import run_daily_report, run_era_report
from eralens.operators.formatting import (
    era_report_fields,
    label_windows,
    labelled_lines,
    vector_lines,
)
from eralens.operators.means import compute_feature_means
from eralens.queries import sql_parts as sql
from eralens.queries.inputs import (
    OUTPUT_NAME,
    load_data_file_records,
    new_output_path,
    load_windowed_scores,
)
from eralens.sinks.text import (
    read_windowed,
    read_written_lines,
    write_labelled,
    write_lines,
)
from eralens.sources.tables import read_table


def format_vector_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Format each record that has an id and a null-free vector of any length as ``id,v0,v1,...``."""
    records = read_table(spark, tables, "feature_records")
    valid_df = records.filter(col("id").isNotNull() & ~has_nulls(col("features")))
    return vector_lines(valid_df, "id", "features").select("row_id", "line")


VECTOR_LINES_SQL = f"""
    SELECT row_id, array_to_string([id] || [{sql.format_double("x")} FOR x IN features], ',') AS line
    FROM feature_records WHERE id IS NOT NULL AND list_count(features) = len(features)
"""


def text_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Write the records' vector lines as sharded text files without a header."""
    output_path = new_output_path(spark)
    write_lines(format_vector_lines(spark, tables), output_path)
    return read_written_lines(spark, output_path)


WRITTEN_VECTOR_LINES_SQL = (
    f"SELECT {sql.split_on_line_breaks('line')} AS line FROM ({VECTOR_LINES_SQL})"
)


def _record_labels() -> dict[str, Column]:
    key_columns = {name: col(name) for name in ("id", "era", "data_type")}
    return {**key_columns, "first_feature": get_feature(0), "target": col("target")}


def format_labelled_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Format each record's keys, first feature and target as a line of ``label: value`` pairs."""
    records = read_table(spark, tables, "feature_records")
    return labelled_lines(records, _record_labels()).select("row_id", "line")


_RECORD_LINE_SQL = sql.format_labelled_line(
    id="id",
    era="era",
    data_type="data_type",
    first_feature=sql.format_double("features[1]"),
    target="target",
)
LABELLED_LINES_SQL = f"SELECT row_id, {_RECORD_LINE_SQL} AS line FROM feature_records"


def labelled_text_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Write every record as a labelled line into sharded text files."""
    output_path = new_output_path(spark)
    write_labelled(
        read_table(spark, tables, "feature_records"), output_path, _record_labels()
    )
    return read_written_lines(spark, output_path)


WRITTEN_LABELLED_LINES_SQL = (
    f"SELECT {sql.split_on_line_breaks(_RECORD_LINE_SQL)} AS line FROM feature_records"
)


def format_era_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute era means from the data files and format a report ``line`` for each era."""
    means_df = compute_feature_means(load_data_file_records(spark, tables)).select(
        "era", "means"
    )
    return labelled_lines(means_df, era_report_fields())


def era_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the era report of the stored records: one readable line of means per era."""
    return run_era_report(
        read_table(spark, tables, "feature_records"), new_output_path(spark)
    )


def window_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Label each time window with its bounds in US Pacific time and flag label collisions."""
    return label_windows(load_windowed_scores(spark, tables), OUTPUT_NAME)


WINDOW_LABELS_SQL = f"""
    SELECT window_start, window_end, window_label, window_label[4:] AS folder_label,
           count(*) OVER (PARTITION BY window_label) > 1 AS label_shared, row_count
    FROM (
        SELECT window_start, window_end, count(*) AS row_count,
               {sql.window_label("window_start", "window_end")} AS window_label
        FROM windowed_scores GROUP BY window_start, window_end
    )
"""


def windowed_text_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Write labelled scores partitioned by time window, with three shards per window."""
    output_path = new_output_path(spark)
    fields = {name: col(name) for name in ("id", "era", "score")}
    write_labelled(
        load_windowed_scores(spark, tables), output_path, fields, windowed=True
    )
    return read_windowed(spark, output_path)


# Omits the shard column because shard assignment is arbitrary.
WINDOWED_SCORE_LINES_SQL = f"""
    SELECT window_start, window_end,
           {sql.window_label("window_start", "window_end")} AS window_label,
           {sql.split_on_line_breaks(sql.format_labelled_line(id="id", era="era", score=sql.format_double("score")))}
               AS line
    FROM windowed_scores
"""


def daily_era_means_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write an era report for each UTC day of the feed, with three shards per day."""
    means_df = run_daily_report(
        read_table(spark, tables, "line_feed"), new_output_path(spark)
    )
    return means_df.select(
        col("window.start").alias("window_start"),
        "era",
        window_label(col("window"), OUTPUT_NAME).alias("window_label"),
        "record_count",
        "means",
    )


DAILY_REPORT_SQL = f"""
    WITH dated AS (
        SELECT *, {sql.window_start("event_time", 24)} AS window_start
        FROM {sql.accepted_lines("line_feed")} WHERE event_time IS NOT NULL
    )
    SELECT window_start, era,
           {sql.window_label("window_start", sql.add_hours("window_start", 24))} AS window_label,
           record_count, means
    FROM {sql.mean_vectors("dated", "window_start, era")}
"""
