"""Queries that cogroup the 50 keyed score collections."""

from pyspark.sql import DataFrame, SparkSession

from eralens.operators.cogroup import (
    assemble_vectors,
    compute_mean_vectors,
    collect_score_bags,
    count_scores,
)
from eralens.queries import sql_parts as sql
from eralens.sources.tables import read_table

_VALID_SCORES_SQL = """(
    SELECT * FROM keyed_scores
    WHERE feature_index BETWEEN 0 AND 49 AND score_key IS NOT NULL AND score IS NOT NULL
)"""


def cogroup_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Collect a sorted array of scores per key and input, empty if the input lacks the key."""
    return collect_score_bags(read_table(spark, tables, "keyed_scores"))


SCORE_BAGS_SQL = f"""
    SELECT score_key, feature_index,
           coalesce(list(score ORDER BY score) FILTER (score IS NOT NULL), []) AS scores,
           count(score) AS score_count
    FROM (SELECT DISTINCT score_key, p.feature_index FROM {_VALID_SCORES_SQL}, {sql.FEATURE_INDICES} p)
    LEFT JOIN {_VALID_SCORES_SQL} USING (score_key, feature_index) GROUP BY ALL
"""


def cogroup_tallies(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each distinct score per key and input, as ``copies``.

    Use this when a group is too large to collect into a single row.
    """
    return count_scores(read_table(spark, tables, "keyed_scores"))


SCORE_TALLIES_SQL = (
    f"SELECT *, count(*) AS copies FROM {_VALID_SCORES_SQL} GROUP BY ALL"
)


def cogroup_to_vector(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble one vector per key, null unless the key has exactly one score in every input."""
    return assemble_vectors(read_table(spark, tables, "keyed_scores"))


ASSEMBLED_VECTORS_SQL = f"""
    SELECT score_key,
           if(bool_and(score_count = 1), list(scores[1] ORDER BY feature_index), NULL) AS vector,
           CAST(count_if(score_count = 0) AS INTEGER) AS empty_inputs,
           CAST(count_if(score_count > 1) AS INTEGER) AS crowded_inputs
    FROM ({SCORE_BAGS_SQL}) GROUP BY score_key
"""


def score_means_to_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a vector of mean scores per key, for data that arrives one feature at a time."""
    return compute_mean_vectors(read_table(spark, tables, "keyed_scores"))


MEAN_SCORE_VECTORS_SQL = f"""
    SELECT score_key, list(list_avg(scores) ORDER BY feature_index) AS means,
           CAST(sum(score_count) AS BIGINT) AS score_count
    FROM ({SCORE_BAGS_SQL}) GROUP BY score_key
"""
