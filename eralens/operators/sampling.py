"""Exact-size stratified sampling by era, and mean estimation from the samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    sqrt,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from eralens.operators.projection import explode_features
from eralens.plans.joins import prepare_lookup

# Row hashes are assigned to 2 ** 14 buckets by their leading bits.
_SAMPLE_BUCKET_BITS = 14


def sample_eras(
    records: DataFrame, one_in_n: int = 10, min_samples: int = 100, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in_n`` records per era, but at least ``min_samples``, without replacement.

    Adds the era's ``record_count`` and ``sample_count``. Records with the lowest ``row_id`` hashes
    are selected, so row order does not matter. To avoid sorting an entire era, counts per hash
    bucket determine which buckets are fully included and which one contains the cutoff. Only
    the hashes in that bucket are ranked, and no feature vectors are shuffled.
    """
    hashed = records.withColumn("_ticket", xxhash64(lit(seed), "row_id")).withColumn(
        "_lot", shiftright("_ticket", 64 - _SAMPLE_BUCKET_BITS)
    )

    era_window = Window.partitionBy("era")
    era_size = F.sum("count").over(era_window)
    buckets = hashed.groupBy("era", "_lot").count()
    buckets = buckets.withColumns(
        {
            "record_count": era_size,
            "sample_count": least(
                era_size, greatest(ceil(era_size / one_in_n), lit(min_samples))
            ),
            "drawn_before": F.sum("count").over(era_window.orderBy("_lot"))
            - col("count"),
        }
    ).withColumn("_still_needed", col("sample_count") - col("drawn_before"))
    cutoff_buckets = buckets.filter(
        col("_still_needed").between(1, col("count"))
    ).select(
        "era",
        "record_count",
        "sample_count",
        col("_lot").alias("_last_lot"),
        "_still_needed",
    )

    sort_key = struct("_ticket", "row_id")
    cutoffs = (
        hashed.join(prepare_lookup(cutoff_buckets), "era")
        .filter(col("_lot") == col("_last_lot"))
        .withColumn("_place", row_number().over(era_window.orderBy(sort_key)))
        .filter(col("_place") == col("_still_needed"))
        .select("era", "record_count", "sample_count", sort_key.alias("_last_drawn"))
    )
    return (
        hashed.join(prepare_lookup(cutoffs), "era")
        .filter(sort_key <= col("_last_drawn"))
        .select(*records.columns, "record_count", "sample_count")
    )


def estimate_means(sample: DataFrame) -> DataFrame:
    """Estimate means and standard errors per era and feature from :func:`sample_eras` output.

    The standard error includes the finite population correction and is 0 for a fully sampled era.
    """
    era_size = col("record_count")
    sample_size = col("sample_count")
    std_error = stddev_samp("value") * sqrt(1 / sample_size - 1 / era_size)
    return (
        explode_features(
            sample.select("era", era_size, sample_size, "features"), "features", "value"
        )
        .groupBy("era", "feature_index", era_size, sample_size)
        .agg(
            avg("value").alias("mean"),
            when(sample_size == era_size, 0.0).otherwise(std_error).alias("std_error"),
        )
    )
