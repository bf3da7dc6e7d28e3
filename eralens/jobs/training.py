"""Fit models on the training records, save them, and write their predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from eralens.models.logistic import (
    LogisticModel,
    fit_best_model,
    fit_linear_model,
    predict_probability,
)
from eralens.models.selection import cross_validate
from eralens.operators.projection import explode_features, filter_finite_records
from eralens.schema import FEATURE_COUNT, SCORED_SPLITS, TRAINING_SPLIT
from eralens.storage.locations import Location, require_new_output

_MODEL_FILE = "model.json"
_SAVED_MODEL_SCHEMA = (
    "weights array<double>, intercept double, objective double, training_count bigint"
)
_WEIGHTS_SCHEMA = "feature_index int, weight double, intercept double, objective double, training_count bigint"
_PREDICTIONS_SCHEMA = "row_id bigint, id string, data_type string, probability double"
_CANDIDATES_SCHEMA = (
    "penalty double, record_count bigint, cv_log_loss double, chosen boolean, "
    "weights array<double>, intercept double"
)


def filter_training_records(
    records: DataFrame, width: int = FEATURE_COUNT
) -> DataFrame:
    """Return the finite records in the training split. Models must be fitted only on these."""
    return filter_finite_records(records, width).filter(
        col("data_type") == TRAINING_SPLIT
    )


def run_linear_fit(
    records: DataFrame, output: str, width: int = FEATURE_COUNT
) -> DataFrame:
    """Fit the linear model, save it in ``output`` and return its weights, one row per feature.

    If either target class is missing, nothing is saved and the result is empty.
    """
    spark = records.sparkSession
    require_new_output(spark, output)
    model = fit_linear_model(filter_training_records(records, width), width)
    if model is None:
        return spark.createDataFrame([], _WEIGHTS_SCHEMA)
    save_model(spark, model, output)
    model_df = spark.read.schema(_SAVED_MODEL_SCHEMA).json(
        f"{output}/{_MODEL_FILE}", multiLine=True
    )
    return explode_features(model_df, "weights", "weight").to(
        StructType.fromDDL(_WEIGHTS_SCHEMA)
    )


def run_predictions(
    records: DataFrame, output: str, width: int = FEATURE_COUNT
) -> DataFrame:
    """Fit the best model, save it, and score every finite validation, test and live record.

    Returns the table written to ``<output>/predictions``, or an empty DataFrame if either target
    class is missing.
    """
    spark = records.sparkSession
    require_new_output(spark, output)
    model = fit_best_model(filter_training_records(records, width), width)
    if model is None:
        return spark.createDataFrame([], _PREDICTIONS_SCHEMA)
    save_model(spark, model, output)

    holdout_df = filter_finite_records(records, width).filter(
        col("data_type").isin(*SCORED_SPLITS)
    )
    scored_df = holdout_df.select(
        "row_id", "id", "data_type", predict_probability(model).alias("probability")
    )
    scored_df.write.parquet(f"{output}/predictions")
    return spark.read.schema(_PREDICTIONS_SCHEMA).parquet(f"{output}/predictions")


def run_model_selection(
    records: DataFrame, output: str, width: int = FEATURE_COUNT
) -> DataFrame:
    """Select a sparsity penalty by cross-validation grouped by era, and save the best model.

    Returns the table written to ``<output>/candidates``. Only the selected candidate has weights.
    """
    spark = records.sparkSession
    require_new_output(spark, output)
    trials = cross_validate(filter_training_records(records, width), width=width)
    rows = [
        (penalty, model.training_count, loss, rank == 0)
        + ((None, None) if rank else (model.weights, model.intercept))
        for rank, (penalty, loss, model) in enumerate(trials)
    ]
    spark.createDataFrame(rows, _CANDIDATES_SCHEMA).repartition(1).write.parquet(
        f"{output}/candidates"
    )
    if trials:
        save_model(spark, trials[0].model, output)
    return spark.read.schema(_CANDIDATES_SCHEMA).parquet(f"{output}/candidates")


def save_model(spark: SparkSession, model: LogisticModel, model_dir: str) -> None:
    (Location(spark, model_dir) / _MODEL_FILE).write_text(model.to_json())


def load_model(spark: SparkSession, model_dir: str) -> LogisticModel:
    return LogisticModel.from_json(
        (Location(spark, model_dir) / _MODEL_FILE).read_text()
    )
