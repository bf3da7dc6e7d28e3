"""Impute missing and non-finite features with era means, and quarantine unrepairable records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    isnull,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
    when,
)

from eralens.functions.vectors import all_finite, is_finite
from eralens.operators.parsing import QUARANTINE_TABLE, RECORDS_TABLE
from eralens.operators.projection import explode_features
from eralens.plans.joins import prepare_lookup
from eralens.plans.workspace import settled
from eralens.schema import FEATURE_COUNT
from eralens.storage.locations import require_new_output


def run_repair(
    records: DataFrame, output: str, width: int = FEATURE_COUNT
) -> DataFrame:
    """Impute missing feature values with era means and quarantine unrepairable records.

    Writes ``<output>/table=records`` and ``<output>/table=quarantine`` in one pass, leaving
    quarantined records unchanged. Returns both, with ``status`` and ``filled_count``.
    """
    require_new_output(records.sparkSession, output)
    table = when(col("status") == "quarantined", QUARANTINE_TABLE).otherwise(
        RECORDS_TABLE
    )
    repaired = repair_records(records, width).withColumn("table", table)
    repaired.write.partitionBy("table").parquet(output)
    return records.sparkSession.read.schema(repaired.schema).parquet(output)


def repair_records(records: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Impute null, NaN and infinite features, and add ``status`` and ``filled_count``.

    Uses the mean of the feature's finite values in the same era, falling back to the global mean.
    Vectors of the wrong length are excluded from the means and marked ``quarantined``. Vectors
    with a value that cannot be imputed are also quarantined.
    """
    has_valid_length = size("features") == width
    values = explode_features(
        records.filter(has_valid_length).select("era", "features"), "features", "value"
    )
    totals = settled(
        values.filter(is_finite(col("value")))
        .groupBy("era", "feature_index")
        .agg(F.sum("value").alias("total"), count("*").alias("count"))
    )
    global_means = dict(
        totals.groupBy("feature_index").agg(F.sum("total") / F.sum("count")).collect()
    )
    fallback = lit([global_means.get(index) for index in range(width)]).cast(
        "array<double>"
    )
    entry = struct("feature_index", col("total") / col("count"))
    era_means = totals.groupBy("era").agg(
        map_from_entries(collect_list(entry)).alias("_means")
    )

    def finite_or_null(value: Column) -> Column:
        return when(is_finite(value), value)

    imputed = transform(
        "features",
        lambda x, i: coalesce(finite_or_null(x), col("_means")[i], fallback[i]),
    )
    is_clean = has_valid_length & all_finite(col("features"))
    missing_count = size(F.filter("features", lambda x: finite_or_null(x).isNull()))
    filled_count = col("filled_count")
    status = (
        when(filled_count == 0, "clean")
        .when(filled_count > 0, "repaired")
        .otherwise("quarantined")
    )
    return (
        records.join(prepare_lookup(era_means), "era", "left")
        .withColumn(
            "filled_count",
            when(is_clean, 0).when(
                has_valid_length & ~exists(imputed, isnull), missing_count
            ),
        )
        .withColumn(
            "features", when(filled_count > 0, imputed).otherwise(col("features"))
        )
        .select(*records.columns, status.alias("status"), filled_count)
    )
