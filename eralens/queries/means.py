"""Queries that compute feature means by grouping key, time window and source."""

from pyspark.sql import DataFrame, SparkSession

from eralens.operators.means import (
    compare_sources,
    compute_feature_means,
    explode_means,
    compute_means_by_key_name,
    compute_means_cube,
    compute_single_feature_means,
    compute_sliding_means,
    compute_target_class_means,
)
from eralens.operators.parsing import parse_records
from eralens.operators.projection import filter_finite_records
from eralens.queries import sql_parts as sql
from eralens.queries.inputs import (
    load_data_file_records,
    load_line_records,
    load_era_records,
    load_finite_records,
)
from eralens.sources.tables import read_table


def feature_means_by_key(
    spark: SparkSession, tables: str, key_name: str = "era"
) -> DataFrame:
    """Compute the mean of every feature over the data file records, grouped by ``key_name``.

    This is the same aggregation as the era means job, without its text file I/O.
    """
    means = explode_means(
        compute_means_by_key_name(load_data_file_records(spark, tables), key_name)
    )
    return means.select("group_key", "feature_index", "record_count", "mean")


MEANS_BY_ERA_SQL = f"""
    SELECT * RENAME (era AS group_key)
    FROM {sql.mean_rows(sql.accepted_lines(sql.DATA_FILE_LINES), "era")}
"""


def feature_mean_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean of feature 7 per era, per data type and per id in a single scan."""
    records = read_table(spark, tables, "feature_records")
    return compute_single_feature_means(records, ["era", "data_type", "id"], 7)


SINGLE_FEATURE_MEANS_SQL = """
    SELECT key_name, group_key, count(*) AS record_count, avg(value) AS mean
    FROM (
        SELECT unnest(['era', 'data_type', 'id']) AS key_name,
               unnest([era, data_type, id]) AS group_key, features[8] AS value
        FROM feature_records
    ) WHERE value IS NOT NULL GROUP BY ALL
"""


def feature_means_by_data_type(spark: SparkSession, tables: str) -> DataFrame:
    """Compute feature means per data type to compare training, validation, test and live splits."""
    means = explode_means(
        compute_feature_means(load_line_records(spark, tables), ["data_type"])
    )
    return means.select("data_type", "feature_index", "record_count", "mean")


MEANS_BY_DATA_TYPE_SQL = (
    f"FROM {sql.mean_rows(sql.accepted_lines('data_lines'), 'data_type')}"
)


def feature_means_by_id(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean feature vector per record id."""
    return compute_feature_means(load_line_records(spark, tables), ["id"])


MEANS_BY_ID_SQL = f"FROM {sql.mean_vectors(sql.accepted_lines('data_lines'), 'id')}"


def feature_means_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Compute feature means by era and data type, with subtotals for each and the grand mean."""
    return compute_means_cube(load_finite_records(spark, tables))


MEANS_CUBE_SQL = f"""
    SELECT ['both', 'era', 'data_type', 'all'][grouping(era, data_type) + 1] AS group_level,
           era, data_type, feature_index, count(*) AS record_count, avg(value) AS mean
    FROM {sql.unnest_features(sql.FINITE_RECORDS)} GROUP BY feature_index, CUBE (era, data_type)
"""


def era_target_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each era's class balance and its feature means for target classes 0 and 1."""
    return compute_target_class_means(load_era_records(spark, tables))


TARGET_CLASS_MEANS_SQL = f"""
    SELECT era, feature_index,
           count(*) FILTER (target = 0) AS zero_count, count(*) FILTER (target = 1) AS one_count,
           count(*) - zero_count - one_count AS other_count,
           avg(target) FILTER (target IN (0, 1)) AS target_rate,
           avg(value) FILTER (target = 0) AS zero_mean, avg(value) FILTER (target = 1) AS one_mean
    FROM {sql.unnest_features(sql.ERA_RECORDS)} GROUP BY era, feature_index
"""


def sliding_era_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute era means of the feed over 24-hour event-time windows that slide every 6 hours."""
    records = parse_records(read_table(spark, tables, "line_feed"))
    means = explode_means(
        compute_sliding_means(records, "event_time", "24 hours", "6 hours")
    )
    flattened_means = means.select(
        "window.*", "era", "feature_index", "record_count", "mean"
    )
    return flattened_means.withColumnsRenamed(
        {"start": "window_start", "end": "window_end"}
    )


SLIDING_MEANS_SQL = f"""
    WITH spread AS (
        SELECT era, features,
               {sql.window_start("event_time", 6)} - to_hours(6 * unnest(range(4))) AS window_start
        FROM {sql.accepted_lines("line_feed")} WHERE event_time IS NOT NULL
    )
    SELECT window_start, {sql.add_hours("window_start", 24)} AS window_end,
           era, feature_index, record_count, mean
    FROM {sql.mean_rows("spread", "window_start, era")}
"""


def era_source_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Era means of the files, the feed and the stored records, side by side."""
    return compare_sources(
        {
            "file": filter_finite_records(load_line_records(spark, tables)),
            "feed": filter_finite_records(
                parse_records(read_table(spark, tables, "line_feed"))
            ),
            "stored": load_era_records(spark, tables),
        }
    )


SOURCE_COMPARISON_SQL = f"""
    WITH sources AS (
        SELECT 'file' AS source, era, features FROM {sql.accepted_lines("data_lines")}
        UNION ALL SELECT 'feed', era, features FROM {sql.accepted_lines("line_feed")}
        UNION ALL SELECT 'stored', era, features FROM feature_records WHERE era IS NOT NULL
    ), finite AS (FROM sources WHERE {sql.HAS_FINITE_FEATURES})
    SELECT era, feature_index,
           count(*) FILTER (source = 'file') AS file_count,
           count(*) FILTER (source = 'feed') AS feed_count,
           count(*) FILTER (source = 'stored') AS stored_count,
           avg(value) FILTER (source = 'file') AS file_mean,
           avg(value) FILTER (source = 'feed') AS feed_mean,
           avg(value) FILTER (source = 'stored') AS stored_mean
    FROM {sql.unnest_features("finite")} GROUP BY ALL
"""
