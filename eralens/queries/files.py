"""Queries that run the text file jobs on the restored release files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eralens.jobs.backfill import read_backfill, run_backfill
from eralens.jobs.era_means import read_era_means, run_era_means
from eralens.jobs.record_load import compute_control_totals, load_files
from eralens.queries import sql_parts as sql
from eralens.queries.inputs import new_output_path, restore_releases
from eralens.sources.restore import path_as_stored, read_restored_lines
from eralens.sources.tables import read_table
from eralens.sources.text import data_file_pattern
from eralens.storage.store import TableStore


def era_means_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the era means job and return its output with the parse error count."""
    input_dir = restore_releases(spark, tables)
    output = new_output_path(spark)
    original_path = path_as_stored(spark, input_dir)
    error_count = run_era_means(
        spark, data_file_pattern(input_dir), output, reported_path=original_path
    )
    return read_era_means(spark, output).withColumn(
        "parse_errors", lit(error_count).cast("bigint")
    )


ERA_MEANS_SQL = f"""
    WITH lines AS {sql.parsed_lines(sql.DATA_FILE_LINES)}, records AS (FROM lines WHERE cause IS NULL)
    SELECT era, feature_index, mean, (SELECT count(cause) FROM lines) AS parse_errors
    FROM {sql.mean_rows("records", "era")}
"""


def release_backfill_job(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill era means for every published release and return the output."""
    input_dir = restore_releases(spark, tables)
    output = new_output_path(spark)
    releases = read_table(spark, tables, "dataset_releases")
    run_backfill(
        releases, input_dir, output, reported_path=path_as_stored(spark, input_dir)
    )
    return read_backfill(spark, output)


RELEASE_MEANS_SQL = f"""
    WITH lines AS (
        FROM {sql.parsed_lines(sql.DATA_FILE_LINES)} SEMI JOIN dataset_releases USING (release_id)
    ), records AS (FROM lines WHERE cause IS NULL)
    SELECT release_id, era, feature_index, mean, parse_errors
    FROM {sql.mean_rows("records", "release_id, era")}
    JOIN (SELECT release_id, count(cause) AS parse_errors FROM lines GROUP BY 1) USING (release_id)
"""


def record_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load the data files into record and quarantine tables and return control totals per file."""
    store = TableStore(spark, new_output_path(spark))
    load_files(read_restored_lines(spark, restore_releases(spark, tables)), store)
    return compute_control_totals(store)


CONTROL_TOTALS_SQL = f"""
    SELECT file_path, count(*) - count(cause) AS record_count,
           count(target) FILTER (cause IS NULL) AS labelled_count,
           count(cause) AS quarantined_count,
           coalesce(sum(list_sum([x FOR x IN features IF isfinite(x)])) FILTER (cause IS NULL), 0)
               AS feature_total
    FROM {sql.parsed_lines(sql.DATA_FILE_LINES)} GROUP BY file_path
"""
