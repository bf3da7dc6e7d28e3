"""Fast approximate queries with known error, based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from eralens.functions.records import has_id
from eralens.operators.sampling import estimate_means, sample_eras
from eralens.operators.sketches import (
    distinct_ids,
    estimate_feature_quantiles,
    estimate_release_overlaps,
)
from eralens.queries.inputs import load_line_records, load_era_records


def approx_feature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the 5th, 25th, 50th, 75th and 95th percentiles of every feature per era."""
    return estimate_feature_quantiles(load_line_records(spark, tables))


def approx_distinct_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct record ids per era and overall."""
    return distinct_ids(load_line_records(spark, tables))


def approx_release_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate how many record ids each pair of releases shares, to measure republished data."""
    return estimate_release_overlaps(load_line_records(spark, tables).filter(has_id()))


def sampled_era_means(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate era means with standard errors from a 10% sample per era (at least 100 records)."""
    return estimate_means(sample_eras(load_era_records(spark, tables)))
