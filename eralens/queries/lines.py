"""Queries that read, parse and audit raw lines."""

from pyspark.sql import DataFrame, SparkSession

from eralens.operators.parsing import (
    count_errors,
    parse_lines,
    rejected,
    with_failing_field,
)
from eralens.operators.quality import (
    profile_file_quality,
    find_duplicate_ids,
    find_suspicious_lines,
)
from eralens.queries import sql_parts as sql
from eralens.queries.inputs import (
    load_data_file_records,
    load_line_records,
    restore_releases,
)
from eralens.schema import RECORD_FIELDS
from eralens.sources.restore import read_restored_lines
from eralens.sources.tables import read_table


def text_glob_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read every line of the ``*_data.csv`` files in any directory, with its ``file_path``."""
    return read_restored_lines(spark, restore_releases(spark, tables))


DATA_FILE_LINES_SQL = f"SELECT file_path, line_text FROM {sql.DATA_FILE_LINES}"


def parse_records(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the well-formed lines into typed records."""
    return load_line_records(spark, tables).select("line_id", *RECORD_FIELDS)


PARSED_RECORDS_SQL = f"""
    SELECT line_id, id, era, data_type, features, target FROM {sql.accepted_lines("data_lines")}
"""


def drop_malformed(spark: SparkSession, tables: str) -> DataFrame:
    """Return the well-formed lines as raw text, for passing clean files downstream."""
    return load_line_records(spark, tables).select(
        "line_id", "file_path", "line_no", "line_text"
    )


WELL_FORMED_LINES_SQL = f"""
    SELECT line_id, file_path, line_no, line_text FROM {sql.accepted_lines("data_lines")}
"""


def rejected_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return each line rejected by the parser, with its location and error cause."""
    rejects = rejected(parse_lines(read_table(spark, tables, "data_lines")))
    return rejects.select("line_id", "file_path", "line_no", "line_text", "cause")


REJECTED_LINES_SQL = f"""
    SELECT line_id, file_path, line_no, line_text, cause
    FROM {sql.parsed_lines("data_lines")} WHERE cause IS NOT NULL
"""


def rejected_field_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the field that failed to parse in each rejected line, with its raw value."""
    rejects = with_failing_field(
        rejected(parse_lines(read_table(spark, tables, "data_lines")))
    )
    return rejects.select(
        "line_id", "file_path", "line_no", "field_no", "fault", "field_text"
    )


FAILING_FIELDS_SQL = f"""
    WITH rejects AS (
        SELECT *, if(regexp_full_match(line_text, ',+'), 0, len(fields)) AS present,
               3 + list_position([x IS NULL FOR x IN features], true) AS first_bad
        FROM {sql.parsed_lines("data_lines")} WHERE cause IS NOT NULL
    )
    SELECT line_id, file_path, line_no,
           CAST(coalesce(first_bad, least(present, 53) + 1) AS INTEGER) AS field_no,
           CASE WHEN first_bad IS NOT NULL THEN 'not_a_number'
                WHEN cause = 'bad_target' THEN 'not_an_integer' ELSE 'missing' END AS fault,
           if(field_no <= present, fields[field_no], NULL) AS field_text
    FROM rejects
"""


def parse_error_count(spark: SparkSession, tables: str) -> DataFrame:
    """Return a single row of parse error counts, in total and by cause."""
    return count_errors(parse_lines(read_table(spark, tables, "data_lines")))


PARSE_ERROR_COUNT_SQL = f"""
    SELECT count(*) AS line_count, count(*) - count(cause) AS accepted_count,
           count(cause) AS parse_errors,
           count(*) FILTER (cause = 'too_few_fields') AS too_few_fields,
           count(*) FILTER (cause = 'bad_feature') AS bad_feature,
           count(*) FILTER (cause = 'bad_target') AS bad_target
    FROM {sql.parsed_lines("data_lines")}
"""


def file_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report parse failures per file, distinguishing header rows from malformed data."""
    return profile_file_quality(parse_lines(read_table(spark, tables, "data_lines")))


FILE_QUALITY_SQL = f"""
    WITH judged AS (
        SELECT file_path, line_no, cause,
               cause IS NOT NULL AND line_no = 1 AND starts_with(line_text, 'id,era,data_type,')
                   AS is_header
        FROM {sql.parsed_lines("data_lines")}
    ), bad AS (
        SELECT *, line_no - dense_rank() OVER (PARTITION BY file_path ORDER BY line_no) AS run,
               count(*) OVER (PARTITION BY file_path, cause) AS cause_count
        FROM judged WHERE cause IS NOT NULL AND NOT is_header
    ), damage AS (
        SELECT file_path, count(*) AS bad_count, min(line_no) AS first_bad_line_no,
               first(cause ORDER BY cause_count DESC, cause) AS main_cause, max(length) AS longest
        FROM (FROM bad SELECT *, count(DISTINCT line_no) OVER (PARTITION BY file_path, run) length)
        GROUP BY file_path
    ), files AS (
        SELECT file_path, count(*) AS line_count, bool_or(is_header) AS has_header
        FROM judged GROUP BY file_path
    )
    SELECT files.*, coalesce(bad_count, 0) AS bad_count,
           coalesce(bad_count, 0) / line_count AS bad_share, first_bad_line_no, main_cause,
           coalesce(longest, 0) AS longest_bad_run
    FROM files LEFT JOIN damage USING (file_path)
"""


def silent_parse_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Flag lines that parse successfully but are probably invalid, one row per ``finding``."""
    parsed = parse_lines(read_table(spark, tables, "data_lines"))
    return find_suspicious_lines(parsed).select("line_id", "finding", "era")


SUSPICIOUS_LINES_SQL = f"""
    SELECT * FROM (
        SELECT line_id, unnest([
            if(len(fields) >= 55, 'extra_fields', NULL),
            if(len(fields) = 53 AND fields[53] IN ('0', '1'), 'possible_lost_feature', NULL),
            if(NOT ({sql.HAS_FINITE_FEATURES}), 'non_finite_feature', NULL),
            if('' IN (id, era, data_type), 'empty_key', NULL),
            if(contains(id || era || data_type, '"'), 'quoted_key', NULL)
        ]) AS finding, era
        FROM {sql.accepted_lines("data_lines")}
    ) WHERE finding IS NOT NULL
"""


def repeated_id_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report duplicate ids counted by the era means job and whether their records conflict."""
    return find_duplicate_ids(load_data_file_records(spark, tables))


REPEATED_IDS_SQL = f"""
    SELECT id, count(*) AS line_count, count(DISTINCT release_id) AS release_count,
           count(DISTINCT era) AS era_count, count(DISTINCT target) AS target_count,
           count(DISTINCT features) AS vector_count
    FROM {sql.accepted_lines(sql.DATA_FILE_LINES)} GROUP BY id HAVING count(*) > 1
"""
