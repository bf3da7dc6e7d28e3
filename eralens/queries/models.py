"""Queries that fit and evaluate models of the records, eras and target."""

from pyspark.sql import DataFrame, SparkSession

from eralens.jobs.training import run_linear_fit, run_model_selection, run_predictions
from eralens.models import regimes
from eralens.models.clusters import cluster_records
from eralens.models.discriminant import measure_split_shift
from eralens.models.forests import permutation_importance
from eralens.models.geometric_median import compute_geometric_medians
from eralens.models.logistic import evaluate_walk_forward
from eralens.models.ridge import fit_ridge_by_era
from eralens.operators.neighbors import assign_withheld_eras
from eralens.queries import sql_parts as sql
from eralens.queries.inputs import (
    new_output_path,
    load_era_records,
    load_finite_records,
)
from eralens.schema import TRAINING_SPLIT
from eralens.sources.tables import read_table


def era_geometric_median(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the geometric median of each era.

    This robust center is the point that minimizes the total distance to the era's records.
    """
    return compute_geometric_medians(load_era_records(spark, tables))


def record_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Assign the records to eight clusters learned from the data, independently of era."""
    clustered = cluster_records(load_finite_records(spark, tables))
    return clustered.select("row_id", "era", "cluster_no", "distance")


def era_regimes(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster eras with similar feature means into five regimes."""
    return regimes.cluster_eras(load_era_records(spark, tables))


def withheld_era_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Assign records with a withheld or missing era to the known era with the nearest centroid."""
    return assign_withheld_eras(load_finite_records(spark, tables))


LIKELY_ERAS_SQL = f"""
    WITH known AS (
        SELECT era, {sql.ERA_NUMBER} AS era_no, means
        FROM {sql.mean_vectors(sql.ERA_RECORDS, "era")} WHERE era_no IS NOT NULL
    )
    SELECT row_id, id, known.era AS likely_era,
           sqrt(list_sum([(features[i] - means[i]) ** 2 FOR i IN range(1, 51)])) AS distance
    FROM (FROM {sql.FINITE_RECORDS} WHERE coalesce(era, '') IN ('', 'eraX')) LEFT JOIN known ON true
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, era_no) = 1
"""


def era_factor_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a ridge regression of the target per era to track how each feature's effect changes."""
    return fit_ridge_by_era(load_era_records(spark, tables))


def target_logistic_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a regularized logistic regression on the training records and publish its weights."""
    return run_linear_fit(
        read_table(spark, tables, "feature_records"), new_output_path(spark)
    )


def model_selection_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the target model's sparsity using cross-validation grouped by era."""
    return run_model_selection(
        read_table(spark, tables, "feature_records"), new_output_path(spark)
    )


def target_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a model, and write a probability for each validation, test and live record."""
    return run_predictions(
        read_table(spark, tables, "feature_records"), new_output_path(spark)
    )


def walk_forward_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest the logistic model by training on earlier eras and scoring each later era."""
    return evaluate_walk_forward(load_era_records(spark, tables))


def feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank features by permutation importance in a forest model, overall and per validation era."""
    records = load_finite_records(spark, tables)
    return permutation_importance(
        records.filter(records.data_type == TRAINING_SPLIT),
        records.filter(records.data_type == "validation"),
    )


def split_shift_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Measure covariate shift between training and test/live data, and which features drive it."""
    return measure_split_shift(load_finite_records(spark, tables))
