"""Select the target model's sparsity penalty using cross-validation grouped by era."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from eralens.functions.records import has_binary_target
from eralens.models.logistic import (
    ModelCandidate,
    LogisticModel,
    fit_candidates,
    log_loss,
    predict_margin_by_fold,
)
from eralens.plans.joins import prepare_lookup
from eralens.schema import FEATURE_COUNT

PENALTIES = (0.0001, 0.0003, 0.001, 0.003, 0.01)


class CrossValidationResult(NamedTuple):
    """A penalty, its mean log loss on held-out eras, and the model fitted on all records."""

    penalty: float
    cv_log_loss: float
    model: LogisticModel


def cross_validate(
    records: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    num_folds: int = 5,
    width: int = FEATURE_COUNT,
) -> list[CrossValidationResult]:
    """Cross-validate each elastic net penalty (``|w| + w * w``) and return the results, best first.

    Ties favor the larger penalty. Eras are assigned to folds round-robin in name order, and all
    fits share each pass over the records. Returns an empty list if holding out any fold leaves the
    training data without both classes.
    """
    labelled_df = records.filter(has_binary_target()).select(
        "era", "features", "target"
    )
    fold = (row_number().over(Window.orderBy("era")) - 1) % num_folds
    eras_df = labelled_df.select("era").dropna().distinct().withColumn("fold", fold)
    with_fold_df = labelled_df.join(prepare_lookup(eras_df), "era")

    def make_candidate(penalty: float, held_out_fold: int = -1) -> ModelCandidate:
        return ModelCandidate(num_folds, left_out=held_out_fold, sparsity=penalty)

    candidates = [
        make_candidate(penalty, fold_id)
        for penalty in penalties
        for fold_id in range(-1, num_folds)
    ]
    models = fit_candidates(
        with_fold_df, candidates, col("fold"), penalty=0.0, width=width
    )
    if len(models) < len(candidates):
        return []
    models_per_penalty = (
        {n: models[make_candidate(penalty, n)] for n in range(num_folds)}
        for penalty in penalties
    )
    losses_df = with_fold_df.select(
        *(
            log_loss(predict_margin_by_fold(fold_models, col("fold")))
            for fold_models in models_per_penalty
        )
    )
    mean_losses = (
        losses_df.toDF(*(f"loss{n}" for n in range(len(penalties))))
        .groupBy()
        .avg()
        .first()
    )
    results = [
        CrossValidationResult(penalty, loss, models[make_candidate(penalty)])
        for penalty, loss in zip(penalties, mean_losses)
    ]
    return sorted(results, key=lambda result: (result.cv_log_loss, -result.penalty))
