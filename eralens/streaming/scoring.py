"""Streaming inference with a saved model, monitored against a constant-prediction baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    try_divide,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from eralens.functions.records import has_binary_target
from eralens.jobs.training import filter_training_records
from eralens.models.logistic import (
    LogisticModel,
    fit_linear_model,
    log_loss,
    predict_margin,
)
from eralens.operators.parsing import parse_lines
from eralens.operators.projection import filter_finite_records
from eralens.schema import FEATURE_COUNT
from eralens.storage.store import Commit, TableStore
from eralens.streaming.ingest import deduplicate_messages
from eralens.streaming.runner import add_totals, start_record_sink

SCORED_MESSAGES = "scored_messages"
DAILY_SCORES_SCHEMA = (
    "day_start timestamp, scored_count bigint, mean_probability double, labelled_count bigint, "
    "log_loss double, baseline_log_loss double"
)

_DAILY_TOTALS = "daily_score_totals"


class MissingTargetClassError(ValueError):
    """Raised when the training records lack target class 0 or 1."""


def monitor_model(
    feed: DataFrame,
    store: TableStore,
    records: DataFrame,
    *,
    every: str | None = None,
    width: int = FEATURE_COUNT,
) -> StreamingQuery:
    """Store each deduplicated message's positive-class probability, and metrics per arrival day.

    The first run fits the linear model on the training rows of ``records`` and saves it in the
    store. Every run scores with the saved model.
    """
    if "model" not in store.snapshot().notes:
        _save_model(store, filter_training_records(records, width), width)
    model = LogisticModel.from_json(store.snapshot().notes["model"])
    agg_exprs = {
        "scored_count": count("*"),
        "probabilities": F.sum("probability"),
        "labelled_count": count("target"),
        "ones": F.sum("target"),
        "losses": F.sum(log_loss(col("log_odds"))),
    }

    def score_batch(batch: DataFrame, commit: Commit) -> None:
        scored = filter_finite_records(batch, width).select(
            "message_id",
            "arrival_time",
            when(has_binary_target(), col("target")).alias("target"),
            predict_margin(model).alias("log_odds"),
        )
        scored = scored.withColumn("probability", 1 / (1 + exp(-col("log_odds"))))
        grouped_by_day = commit.append(SCORED_MESSAGES, scored).groupBy(
            window("arrival_time", "1 day")
        )
        totals = grouped_by_day.agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        merge_exprs = [F.sum(name).alias(name) for name in agg_exprs]
        add_totals(commit, _DAILY_TOTALS, totals, ["window"], merge_exprs)

    parsed = parse_lines(deduplicate_messages(feed), width)
    columns = ["message_id", "arrival_time", "features", "target", "cause"]
    return start_record_sink(parsed.select(columns), store, score_batch, every)


def read_daily_scores(store: TableStore) -> DataFrame:
    """Return log loss per UTC day for the model and a baseline predicting the training positive rate."""
    snapshot = store.snapshot()
    positive_rate = lit(snapshot.notes["share"])
    n_labelled = col("labelled_count")
    n_positive = col("ones")
    baseline_loss = -n_positive * log(positive_rate) - (n_labelled - n_positive) * log(
        1 - positive_rate
    )
    return snapshot.read(_DAILY_TOTALS).select(
        col("window.start").alias("day_start"),
        "scored_count",
        (col("probabilities") / col("scored_count")).alias("mean_probability"),
        n_labelled,
        try_divide("losses", n_labelled).alias("log_loss"),
        try_divide(baseline_loss, n_labelled).alias("baseline_log_loss"),
    )


def _save_model(store: TableStore, training_df: DataFrame, width: int) -> None:
    model = fit_linear_model(training_df, width)
    if model is None:
        raise MissingTargetClassError("the training records must hold both targets")
    positive_rate = (
        training_df.filter(has_binary_target()).agg(avg("target")).first()[0]
    )
    with store.commit() as commit:
        commit.notes.update(model=model.to_json(), share=positive_rate)
