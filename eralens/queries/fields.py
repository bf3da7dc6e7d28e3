"""Queries that project record fields and compute derived columns."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eralens.functions.times import format_timestamp, elapsed_units
from eralens.operators.projection import (
    compute_fields,
    explode_group_keys,
    pair_with_feature,
    select_fields,
)
from eralens.queries import sql_parts as sql
from eralens.queries.inputs import load_windowed_scores
from eralens.schema import RECORD_FIELDS
from eralens.sources.tables import read_table

# Key names are case-sensitive, so "ERA" falls back to the default key, id.
_KEY_NAMES = ("era", "data_type", "id", "ERA")


def project_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Select each record's fields and full feature vector, plus features 0, 7 and 49 as columns."""
    records = read_table(spark, tables, "feature_records")
    return select_fields(records, ["row_id", *RECORD_FIELDS], [0, 7, 49])


PROJECTED_FIELDS_SQL = """
    SELECT row_id, id, era, data_type, features, target,
           features[1] AS feature_0, features[8] AS feature_7, features[50] AS feature_49
    FROM feature_records
"""


def select_key(spark: SparkSession, tables: str) -> DataFrame:
    """Return the grouping key for each record and key name."""
    records = read_table(spark, tables, "feature_records")
    return explode_group_keys(records, _KEY_NAMES).select(
        "row_id", "key_name", "group_key"
    )


SELECTED_KEYS_SQL = """
    SELECT row_id, unnest(['era', 'data_type', 'id', 'ERA']) AS key_name,
           unnest([era, data_type, id, id]) AS group_key
    FROM feature_records
"""


def key_feature_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Pair feature 7 of every record with the grouping key for each key name."""
    records = read_table(spark, tables, "feature_records")
    return pair_with_feature(records, _KEY_NAMES, 7, keep=["row_id"])


KEY_FEATURE_PAIRS_SQL = """
    SELECT row_id, unnest(['era', 'data_type', 'id', 'ERA']) AS key_name,
           unnest([era, data_type, id, id]) AS group_key, features[8] AS feature_value
    FROM feature_records
"""


def computed_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Compute derived columns from each scored row and its time window."""
    field_exprs = {
        "id": col("id"),
        "era": col("era"),
        "centered_score": col("score") - 0.5,
        "window_ms": elapsed_units(
            "window.start", "window.end", timedelta(milliseconds=1)
        ),
        "window_opens": format_timestamp(col("window.start")),
    }
    return compute_fields(load_windowed_scores(spark, tables), field_exprs)


COMPUTED_FIELDS_SQL = f"""
    SELECT id, era, score - 0.5 AS centered_score,
           (epoch_us(window_end) - epoch_us(window_start)) // 1000 AS window_ms,
           {sql.format_pacific_time("window_start")} AS window_opens
    FROM windowed_scores
"""
