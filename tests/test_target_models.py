"""Test model fits against optimality conditions and predictions against held-out records."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, get, lit, pmod

from eralens.jobs.training import (
    load_model,
    run_linear_fit,
    run_model_selection,
    run_predictions,
)
from eralens.models.discriminant import measure_split_shift
from eralens.models.forests import fit_forest, permutation_importance, to_tree_arrays
from eralens.models.logistic import (
    fit_linear_model,
    predict_probability,
    evaluate_walk_forward,
)
from eralens.models.ridge import fit_ridge_by_era
from eralens.queries import models
from eralens.queries import sql_parts as sql
from tests.support import (
    assert_same_rows,
    group_rows,
    to_matrix,
    create_records_df,
    collect_rows,
    run_duckdb_query,
)

LABELLED_SQL = f"(FROM {sql.FINITE_RECORDS} WHERE target IN (0, 1))"


def design_matrix(features):
    return np.column_stack([features, np.ones(len(features))])


def log_loss(features, targets, coefficients):
    return np.logaddexp(
        0, (1 - 2 * targets) * (design_matrix(features) @ coefficients)
    ).mean()


def objective(features, targets, coefficients):
    return (
        log_loss(features, targets, coefficients)
        + 0.0005 * np.square(coefficients[:-1]).sum()
    )


def fit_logistic(features, targets):
    design = design_matrix(features)
    penalty = np.diag([0.001] * features.shape[1] + [0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(150):
        probabilities = np.exp(-np.logaddexp(0, -design @ coefficients))
        gradient = (probabilities - targets) @ design / len(
            design
        ) + penalty @ coefficients
        hessian = (
            design.T * (probabilities * (1 - probabilities)) @ design / len(design)
            + penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    return coefficients


def to_features_and_targets(rows):
    return to_matrix(rows), to_matrix(rows, "target")


def create_split_df(spark, features, targets, splits):
    records_df = create_records_df(spark, {"era1": features}, targets)
    split_index = pmod("row_id", len(splits)).cast("int")
    return records_df.withColumn("data_type", get(lit(splits), split_index))


def test_logistic_model_converges_to_optimum(spark, tables):
    features, targets = to_features_and_targets(
        run_duckdb_query(tables, f"FROM {LABELLED_SQL} WHERE data_type = 'train'")
    )
    coefficients = fit_logistic(features, targets)
    model_summary = {
        "intercept": float(coefficients[-1]),
        "objective": float(objective(features, targets, coefficients)),
        "training_count": len(features),
    }
    weights = coefficients[:-1].tolist()
    expected = [
        {"feature_index": i, "weight": w, **model_summary}
        for i, w in enumerate(weights)
    ]
    assert_same_rows(
        models.target_logistic_model(spark, tables), expected, tolerance=1e-6
    )


def test_logistic_fit_converges_with_extreme_outliers(spark):
    rng = np.random.default_rng(4)
    features = rng.random((400, 3))
    targets = (features[:, 0] + features[:, 1] + rng.normal(0, 0.3, 400) > 1).astype(
        int
    )
    features[:2], targets[:2] = [[4e7, 0.5, 0.5], [0.5, 3e7, 0.5]], [1, 0]
    model = fit_linear_model(
        create_records_df(spark, {"e": features}, targets), width=3
    )
    min_objective = objective(features, targets, fit_logistic(features, targets))
    assert model.objective == pytest.approx(min_objective)


def test_single_class_training_set_produces_no_model(spark, tmp_path):
    records_df = create_split_df(spark, np.eye(2), [1, 0], ["train", "validation"])
    assert run_linear_fit(records_df, str(tmp_path / "fit"), width=2).count() == 0
    assert run_predictions(records_df, str(tmp_path / "predict"), width=2).count() == 0


def test_walk_forward(spark, tables):
    query = f"SELECT *, {sql.ERA_NUMBER} AS era_no FROM {LABELLED_SQL} WHERE era_no IS NOT NULL"
    rows_by_era = group_rows(run_duckdb_query(tables, query), "era_no")
    fold_by_era = {
        era_no: 5 * rank // len(rows_by_era)
        for rank, era_no in enumerate(sorted(rows_by_era))
    }
    expected = []
    for fold in range(1, 5):
        training_rows = [
            row
            for era_no, rows in rows_by_era.items()
            if fold_by_era[era_no] < fold
            for row in rows
        ]
        coefficients = fit_logistic(*to_features_and_targets(training_rows))
        expected += [
            {
                "era_no": era_no,
                "fold": fold,
                "training_count": len(training_rows),
                "record_count": len(rows),
                "log_loss": float(
                    log_loss(*to_features_and_targets(rows), coefficients)
                ),
            }
            for era_no, rows in rows_by_era.items()
            if fold_by_era[era_no] == fold
        ]
    assert_same_rows(
        models.walk_forward_validation(spark, tables), expected, tolerance=1e-7
    )


def test_walk_forward_skips_folds_with_single_class_training_set(spark):
    features_by_era = {
        f"era{era_no}": np.array([[0.1], [0.9]]) for era_no in (1, 2, 10)
    }
    scores_df = evaluate_walk_forward(
        create_records_df(spark, features_by_era, [0, 0, 0, 1, 0, 1]), width=1
    )
    assert [row[:4] for row in scores_df.collect()] == [(10, 3, 4, 2)]


def test_predictions_cover_held_out_records(spark, tables):
    predictions = collect_rows(models.target_predictions(spark, tables))
    assert all(0 < row.pop("probability") < 1 for row in predictions)
    held_out_sql = f"""
        SELECT row_id, id, data_type FROM {sql.FINITE_RECORDS}
        WHERE data_type IN ('validation', 'test', 'live')
    """
    assert_same_rows(predictions, run_duckdb_query(tables, held_out_sql))


def test_predictions_outperform_linear_model_on_validation_set(spark, sample_tables):
    splits = group_rows(run_duckdb_query(sample_tables, LABELLED_SQL), "data_type")
    linear_loss = log_loss(
        *to_features_and_targets(splits["validation"]),
        fit_logistic(*to_features_and_targets(splits["train"])),
    )
    predictions_df = models.target_predictions(spark, sample_tables)
    probabilities = dict(predictions_df.select("row_id", "probability").collect())
    likelihoods = [
        1 - abs(row["target"] - probabilities[row["row_id"]])
        for row in splits["validation"]
    ]
    assert -np.log(likelihoods).mean() < linear_loss


@pytest.mark.parametrize("curved", [False, True])
def test_saved_model_has_nonlinear_terms_only_for_nonlinear_signal(
    spark, tmp_path, curved
):
    rng = np.random.default_rng(5)
    features = rng.random((3000, 2))
    signal = (
        20 * (features[:, 0] - 0.5) ** 2 - 1.5 if curved else 4 * features[:, 0] - 2
    )
    targets = (signal + rng.logistic(size=3000) > 0).astype(int)
    records_df = create_split_df(
        spark, features, targets, ["train", "train", "validation"]
    )
    predictions_df = run_predictions(records_df, str(tmp_path / "out"), width=2)

    model = load_model(spark, str(tmp_path / "out"))
    assert (bool(model.bend_weights), model.training_count) == (curved, 2000)
    rescored_df = records_df.filter("data_type = 'validation'").withColumn(
        "probability", predict_probability(model)
    )
    assert_same_rows(
        predictions_df, rescored_df.select(predictions_df.columns), tolerance=0
    )


def expected_ridge_rows(era, features, targets):
    num_features = features.shape[1]
    augmented_design = np.vstack(
        [design_matrix(features), np.eye(num_features, num_features + 1)]
    )
    *weights, intercept = np.linalg.lstsq(
        augmented_design, np.r_[targets, np.zeros(num_features)]
    )[0].tolist()
    model_summary = {"intercept": intercept, "record_count": len(features)}
    return [
        {"era": era, "feature_index": i, "weight": w, **model_summary}
        for i, w in enumerate(weights)
    ]


def test_era_weights(spark, tables):
    rows_by_era = group_rows(
        run_duckdb_query(tables, f"FROM {LABELLED_SQL} WHERE era IS NOT NULL"), "era"
    )
    expected = [
        row
        for era, rows in rows_by_era.items()
        for row in expected_ridge_rows(era, *to_features_and_targets(rows))
    ]
    assert_same_rows(models.era_factor_weights(spark, tables), expected)


def test_era_weights_are_numerically_stable_with_extreme_outlier_row(spark):
    rng = np.random.default_rng(6)
    features = rng.random((200, 4))
    targets = rng.integers(0, 2, 200)
    features[50] *= 4e7
    result_df = fit_ridge_by_era(
        create_records_df(spark, {"e": features}, targets).repartition(3)
    )
    assert_same_rows(
        result_df, expected_ridge_rows("e", features, targets), tolerance=1e-8
    )


def fit_sparse_model(features, targets, penalty):
    """Fit an elastic net logistic regression using proximal gradient descent with momentum."""
    design = design_matrix(features)
    coefficients = previous = np.zeros(design.shape[1])
    for _ in range(3000):
        lookahead = coefficients + 0.95 * (coefficients - previous)
        previous = coefficients
        coefficients = lookahead - (
            1 / (1 + np.exp(-design @ lookahead)) - targets
        ) @ design / len(design)
        weights = coefficients[:-1]
        weights[:] = (
            np.sign(weights) * np.maximum(abs(weights) - penalty, 0) / (1 + 2 * penalty)
        )
    return coefficients


def test_model_selection_matches_reference_cross_validation(spark, tmp_path):
    rng = np.random.default_rng(5)
    features = (
        rng.normal(size=(140, 6)) * [1, 1, 1, 1, 0.1, 0] + rng.normal(size=(140, 1)) / 9
    )
    # Scale this feature down so that every candidate penalty shrinks its weight to zero.
    features[:, 5] /= 1000
    targets = (features[:, 0] - features[:, 1] + 2 * rng.normal(size=140) > 0).astype(
        int
    )
    features_by_era = dict(
        zip(["B", "a", "era10", "era2", "z", "é", "😀"], np.split(features, 7))
    )
    records_df = create_records_df(spark, features_by_era, targets).withColumn(
        "data_type", lit("train")
    )
    rows = run_model_selection(records_df, str(tmp_path / "out"), width=6).collect()

    holdout_masks = np.arange(140) // 20 % 5 == np.arange(5)[:, None]
    for row in rows:
        fits = [
            fit_sparse_model(features[~mask], targets[~mask], row.penalty)
            for mask in holdout_masks
        ]
        losses = [
            mask.mean() * log_loss(features[mask], targets[mask], w)
            for mask, w in zip(holdout_masks, fits)
        ]
        assert (row.record_count, row.cv_log_loss) == (
            140,
            pytest.approx(sum(losses), abs=1e-5),
        )
    best = min(rows, key=lambda row: row.cv_log_loss)
    assert [row for row in rows if row.chosen or row.weights] == [best] and len(
        rows
    ) == 5
    expected = fit_sparse_model(features, targets, best.penalty)
    assert [*best.weights, best.intercept] == pytest.approx(expected, abs=1e-4)
    assert 0.0 in best.weights
    assert load_model(spark, str(tmp_path / "out")).weights == best.weights


def test_importance_detects_feature_interactions(spark):
    features = np.random.default_rng(7).random((3000, 5))
    targets = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.4)).astype(int)
    records_df = create_records_df(
        spark, {"era1": features[:2000], None: features[2000:]}, targets
    )
    is_even = col("row_id") % 2 == 0
    importance_df = permutation_importance(
        records_df.filter(is_even), records_df.filter(~is_even), width=5
    )
    rows_by_scope = group_rows(importance_df, "scope", "era")
    assert rows_by_scope.keys() == {("all", None), ("era", "era1"), ("era", None)}
    for rows in rows_by_scope.values():
        assert {
            row["feature_index"] for row in rows if row["importance_rank"] <= 2
        } == {1, 3}
        assert all(
            (row["loss_increase"] > 0.1) == (row["feature_index"] in (1, 3))
            for row in rows
        )


def test_importance_is_independent_of_partitioning(spark):
    features = np.random.default_rng(3).random((400, 7))
    records_df = create_records_df(
        spark, {"e": features[:, :6]}, (features[:, 0] > features[:, 6]).astype(int)
    )
    repartitioned_dfs = [
        records_df.repartition(num_partitions) for num_partitions in (1, 4, 8)
    ]
    baseline, *results = (
        collect_rows(permutation_importance(df, df, width=6))
        for df in repartitioned_dfs
    )
    for result in results:
        assert_same_rows(result, baseline)
    assert all(row["std_error"] > 0 for row in baseline)
    assert [row["is_significant"] for row in baseline if row["feature_index"] == 0] == [
        True,
        True,
    ]

    forest = fit_forest(records_df)
    trees = to_tree_arrays(forest)
    samples = features[:50, 1:]
    expected = [forest.predict(Vectors.dense(sample)) for sample in samples]
    assert trees.summed(samples, trees.roots) / len(trees.roots) == pytest.approx(
        expected
    )


def test_importance_forest_outperforms_random_baseline(spark, sample_tables):
    validation_rows = run_duckdb_query(
        sample_tables, f"FROM {LABELLED_SQL} WHERE data_type = 'validation'"
    )
    rows_by_scope = group_rows(
        models.feature_importance(spark, sample_tables), "scope", "era"
    )
    assert len(rows_by_scope) == 1 + len(group_rows(validation_rows, "era"))
    assert sorted(row["importance_rank"] for row in rows_by_scope["all", None]) == list(
        range(1, 51)
    )
    overall = rows_by_scope["all", None][0]
    assert overall["record_count"] == len(validation_rows)
    assert overall["log_loss"] < np.log(2) - 0.05


def test_only_joint_classifier_detects_correlation_shift(spark):
    rng = np.random.default_rng(8)
    features = rng.normal(size=(6000, 4))
    features[:, 2] = np.tile([1, -1], 3000) * features[:, 0] + 0.3 * features[:, 2]
    features[:, 3] = 0.1
    report = measure_split_shift(
        create_split_df(spark, features, None, ["train", "live"])
    ).collect()
    assert {row.feature_index for row in report if row.shift_rank <= 2} == {0, 2}
    assert all(abs(row.mean_shift) < 0.1 for row in report)
    assert report[0].marginal_auc == pytest.approx(0.5, abs=0.05)
    assert report[0].quadratic_auc > 0.9


def test_identically_distributed_splits_show_no_shift(spark):
    features = np.random.default_rng(9).random((6000, 4))
    row = measure_split_shift(
        create_split_df(spark, features, None, ["train", "train", "test"])
    ).first()
    for auc in (row.marginal_auc, row.linear_auc, row.quadratic_auc):
        assert auc == pytest.approx(0.5, abs=0.05)


def test_detects_joint_shift_in_sample_tables(spark, sample_tables):
    report = models.split_shift_classifier(spark, sample_tables).collect()
    assert sorted(row.shift_rank for row in report) == list(range(1, 51))
    assert report[0].linear_auc > report[0].marginal_auc > 0.5
