"""Input loaders and path helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from eralens.functions.records import is_from_data_file
from eralens.functions.times import interval_window
from eralens.operators.parsing import parse_records
from eralens.operators.projection import filter_era_records, filter_finite_records
from eralens.plans.workspace import create_scratch_dir
from eralens.sources.restore import restore_text_files
from eralens.sources.tables import read_table

# Name of every output directory, which also makes it the prefix of window labels.
OUTPUT_NAME = "out"


def load_finite_records(spark: SparkSession, tables: str) -> DataFrame:
    """The stored records with exactly 50 finite features."""
    return filter_finite_records(read_table(spark, tables, "feature_records"))


def load_era_records(spark: SparkSession, tables: str) -> DataFrame:
    """The stored records with an era and exactly 50 finite features."""
    return filter_era_records(read_table(spark, tables, "feature_records"))


def load_line_records(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the lines of all files into records, dropping malformed lines."""
    return parse_records(read_table(spark, tables, "data_lines"))


def load_data_file_records(spark: SparkSession, tables: str) -> DataFrame:
    """Load parsed records from data files only, matching what the era means job aggregates."""
    return load_line_records(spark, tables).filter(is_from_data_file())


def load_windowed_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Load the windowed scores and add a ``window`` column holding their bounds."""
    scores = read_table(spark, tables, "windowed_scores")
    return scores.withColumn("window", interval_window("window_start", "window_end"))


def restore_releases(spark: SparkSession, tables: str) -> str:
    """Restore all release text files, including non-data files, and return their directory."""
    restore_dir = create_scratch_dir(spark)
    restore_text_files(read_table(spark, tables, "data_lines"), restore_dir)
    return restore_dir


def new_output_path(spark: SparkSession) -> str:
    """Return a job output path that does not exist yet."""
    return f"{create_scratch_dir(spark)}/{OUTPUT_NAME}"
