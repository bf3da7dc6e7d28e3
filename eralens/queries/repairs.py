"""Queries that repair records with missing or non-finite features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from eralens.jobs.repair import run_repair
from eralens.operators.parsing import RECORDS_TABLE
from eralens.queries import sql_parts as sql
from eralens.queries.inputs import new_output_path
from eralens.schema import RECORD_FIELDS
from eralens.sources.tables import read_table


def record_repair_job(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing features with era means; return each record's status and vector, if valid."""
    stored_df = run_repair(
        read_table(spark, tables, "feature_records"), new_output_path(spark)
    )
    result_df = stored_df.withColumn(
        "features", when(col("table") == RECORDS_TABLE, col("features"))
    )
    return result_df.select("row_id", *RECORD_FIELDS, "status", "filled_count")


REPAIRED_RECORDS_SQL = f"""
    WITH cells AS (
        SELECT *, if(isfinite(value), value, NULL) AS known
        FROM {sql.unnest_features("feature_records")} WHERE len(features) = 50
    ), filled AS (
        SELECT *, coalesce(known,
                           if(era IS NULL, NULL, avg(known) OVER (PARTITION BY era, feature_index)),
                           avg(known) OVER (PARTITION BY feature_index)) AS result
        FROM cells
    ), usable AS (
        SELECT row_id, list(result ORDER BY feature_index) AS results,
               CAST(50 - count(known) AS INTEGER) AS filled_count
        FROM filled GROUP BY row_id HAVING count(result) = 50
    )
    SELECT row_id, id, era, data_type, results AS features, target,
           CASE sign(filled_count) WHEN 0 THEN 'clean' WHEN 1 THEN 'repaired'
                ELSE 'quarantined' END AS status,
           filled_count
    FROM feature_records LEFT JOIN usable USING (row_id)
"""
