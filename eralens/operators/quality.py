"""Data quality checks on the lines rejected and accepted by the parser."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    lag,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring_index,
    when,
)

from eralens.functions.lines import trim_padding, strip_trailing_empty_fields
from eralens.functions.vectors import all_finite, vector_fingerprint
from eralens.operators.parsing import filter_accepted
from eralens.plans.workspace import settled
from eralens.schema import REJECTION_CAUSES, FEATURE_COUNT, HEADER_PREFIX, KEY_FIELDS


def profile_file_quality(parsed: DataFrame, lines_per_block: int = 65_536) -> DataFrame:
    """Summarize each file's bad lines: count, first occurrence, main cause and longest run.

    A rejected first line with the header prefix sets ``has_header`` and is not counted as bad.
    Lines are grouped into blocks by line number, so one very large file does not cause skew.
    """
    line_no = col("line_no")
    is_rejected = col("cause").isNotNull()
    is_header = (
        is_rejected & (line_no == 1) & col("line_text").startswith(HEADER_PREFIX)
    )
    is_bad = is_rejected & ~is_header.eqNullSafe(True)
    block_stats = settled(
        parsed.groupBy(
            "file_path", floor(line_no / lines_per_block).alias("block")
        ).agg(
            count("*").alias("line_count"),
            count_if(is_header).alias("header_count"),
            sort_array(collect_set(when(is_bad, line_no))).alias("bad_lines"),
            *(
                count_if(is_bad & (col("cause") == cause)).alias(cause)
                for cause in REJECTION_CAUSES
            ),
        )
    )

    bad_count = sum(F.sum(cause) for cause in REJECTION_CAUSES)
    top_cause = least(
        *(
            struct((-F.sum(cause)).alias("rank"), lit(cause).alias("name"))
            for cause in REJECTION_CAUSES
        )
    )
    file_stats = block_stats.groupBy("file_path").agg(
        F.sum("line_count").alias("line_count"),
        (F.sum("header_count") > 0).alias("has_header"),
        bad_count.alias("bad_count"),
        (bad_count / F.sum("line_count")).alias("bad_share"),
        F.min(get("bad_lines", 0)).alias("first_bad_line_no"),
        when(bad_count > 0, top_cause["name"]).alias("main_cause"),
    )
    longest_runs = _find_longest_runs(block_stats, lines_per_block)
    return file_stats.join(longest_runs, "file_path", "left").fillna(
        {"longest_bad_run": 0}
    )


def _find_longest_runs(block_stats: DataFrame, lines_per_block: int) -> DataFrame:
    """Find each file's longest run of bad lines, merging runs that span block boundaries."""
    run_start = col("first_no")
    run_end = col("last_no")
    runs = (
        block_stats.select(
            "file_path", "block", posexplode("bad_lines").alias("position", "line_no")
        )
        .groupBy("file_path", "block", col("line_no") - col("position"))
        .agg(F.min("line_no").alias("first_no"), F.max("line_no").alias("last_no"))
    )

    # Keep at most three runs per block: one at each boundary and the longest interior run.
    at_boundary = (pmod(run_start, lines_per_block) == 0) | (
        pmod(run_end + 1, lines_per_block) == 0
    )
    candidates = (
        runs.groupBy("file_path", "block", when(at_boundary, run_start))
        .agg(max_by(struct(run_start, run_end), run_end - run_start).alias("run"))
        .select("file_path", "run.*")
    )

    file_window = Window.partitionBy("file_path").orderBy(run_start)
    is_continuation = lag(run_end + 1).over(file_window).eqNullSafe(run_start)
    return (
        candidates.withColumn("start", when(~is_continuation, run_start))
        .withColumn("length", run_end - F.max("start").over(file_window) + 1)
        .groupBy("file_path")
        .agg(F.max("length").alias("longest_bad_run"))
    )


def find_suspicious_lines(parsed: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Return accepted lines that could silently distort the means, one row per ``finding``."""
    unlabelled_field_count = len(KEY_FIELDS) + width
    field_count = col("field_count")
    last_field = trim_padding(
        substring_index(strip_trailing_empty_fields("line_text"), ",", -1)
    )
    checks = {
        "extra_fields": field_count > unlabelled_field_count + 1,
        # A labelled line missing a feature still parses, with its target read as the last feature.
        "possible_lost_feature": (field_count == unlabelled_field_count)
        & last_field.isin("0", "1"),
        "non_finite_feature": ~all_finite(col("features")),
        "empty_key": array_contains(array(*KEY_FIELDS), ""),
        "quoted_key": concat(*KEY_FIELDS).contains('"'),
    }
    findings = array(*(when(condition, name) for name, condition in checks.items()))
    return (
        filter_accepted(parsed)
        .withColumn("finding", explode(findings))
        .dropna(subset="finding")
    )


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return duplicate ids with their counts of distinct releases, eras, targets and vectors."""
    compared_cols = {
        "release": col("release_id"),
        "era": col("era"),
        "target": col("target"),
        "vector": vector_fingerprint(col("features")),
    }
    projected = records.select(
        "id", *(expr.alias(name) for name, expr in compared_cols.items())
    )
    counts = projected.groupBy("id").agg(
        count("*").alias("line_count"),
        *(count_distinct(name).alias(f"{name}_count") for name in compared_cols),
    )
    return counts.filter(col("line_count") > 1)
