"""Test medians, clustering, regimes and PCA against NumPy reference implementations."""

import itertools

import numpy as np
import pytest

from eralens.models.clusters import cluster_records
from eralens.models.geometric_median import compute_geometric_medians
from eralens.models.regimes import cluster_eras
from eralens.operators.medians import compute_feature_medians
from eralens.operators.neighbors import assign_withheld_eras, find_nearest_eras
from eralens.plans.limits import MAX_CENTERS, MAX_COLUMN_VALUES
from eralens.queries import models, statistics
from eralens.queries import sql_parts as sql
from tests.support import (
    assert_same_rows,
    load_era_matrices,
    group_rows,
    to_matrix,
    create_records_df,
    collect_rows,
    run_duckdb_query,
)


def mean_distance(points, center):
    return np.linalg.norm(points - center, axis=1).mean()


def min_mean_distance(points):
    center = points.mean(axis=0)
    for _ in range(500):
        weights = 1 / np.maximum(np.linalg.norm(points - center, axis=1), 1e-12)
        center = weights @ points / weights.sum()
    return min(
        mean_distance(points, point)
        for point in [center, *np.unique(points, axis=0)[:50]]
    )


def assert_geometric_medians(result, eras):
    rows_by_era = group_rows(result, "era")
    assert rows_by_era.keys() == eras.keys()
    for era, (row,) in rows_by_era.items():
        assert row["record_count"] == len(eras[era])
        assert row["mean_distance"] == pytest.approx(
            mean_distance(eras[era], row["center"])
        )
        assert row["mean_distance"] <= min_mean_distance(eras[era]) * 1.0001 + 1e-9


def test_geometric_medians(spark, tables):
    assert_geometric_medians(
        models.era_geometric_median(spark, tables), load_era_matrices(tables)
    )


def test_geometric_medians_of_large_and_degenerate_eras(spark):
    rng = np.random.default_rng(2)
    eras = {
        "cloud": rng.normal(size=(6000, 3)),
        "far outliers": np.vstack([rng.random((6000, 3)), np.full((3, 3), 4e7)]),
        "on a record": np.vstack([np.zeros((3000, 3)), rng.normal(1, size=(3100, 3))]),
        "two heaps": np.repeat([[0.0, 0, 0], [1, 2, 3]], [3010, 2990], axis=0),
        "line": np.outer(rng.exponential(size=6001), [1, 1, 0]),
        "flat valley": np.repeat(
            [[0, 0.02, 0], [0.3, 0.2, 0], [0.9, 0.6, 0]], [1, 2, 3], axis=0
        ),
        "last digits": np.array([[3.6e8, 0, 0], [3.6e8 + 6e-8, 1e-7, 0]]),
        "all equal": np.full((6000, 3), 0.1),
    }
    result = compute_geometric_medians(
        create_records_df(spark, eras).repartition(3), width=3
    )
    assert_geometric_medians(result, eras)
    assert result.filter("era = 'all equal'").first()[2:] == ([0.1] * 3, 0)


def test_median_search_handles_ties_and_extreme_ranges(spark, settings):
    rng = np.random.default_rng(3)
    columns = [
        rng.random(5000),
        rng.choice([0.0, 1.0, 2.0], 5000),
        np.repeat([-1e308, 1e308], 2500) * 0.4,
        0.5 + rng.integers(0, 900, 5000) * 2.0**-53,
        np.r_[rng.normal(size=4998), 1e300, -1e12],
    ]
    eras = {"even": np.column_stack(columns), "odd": np.column_stack(columns)[1:]}
    with settings({MAX_COLUMN_VALUES.setting: 10}):
        actual = compute_feature_medians(create_records_df(spark, eras)).collect()
    assert len(actual) == 10
    for row in actual:
        values = eras[row.era][:, row.feature_index]
        assert row.median_value == np.median(values)
        assert row.median_deviation == np.median(np.abs(values - np.median(values)))


def lloyd_cost(points, count=8, iterations=20):
    centers = np.array(list(dict.fromkeys(map(tuple, points)))[:count])
    for _ in range(iterations):
        labels = np.linalg.norm(points[:, None] - centers, axis=2).argmin(axis=1)
        for label in set(labels):
            centers[label] = points[labels == label].mean(axis=0)
    return np.square(points - centers[labels]).sum()


def test_clusters_converge_with_cost_no_worse_than_lloyd_reference(spark, tables):
    records = run_duckdb_query(tables, f"FROM {sql.FINITE_RECORDS} ORDER BY row_id")
    actual = collect_rows(models.record_clusters(spark, tables).orderBy("row_id"))
    assert [(r["row_id"], r["era"]) for r in actual] == [
        (r["row_id"], r["era"]) for r in records
    ]

    points = to_matrix(records)
    labels = to_matrix(actual, "cluster_no")
    assert set(labels) == set(range(8))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    np.testing.assert_allclose(
        to_matrix(actual, "distance"), assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    assert np.square(assigned_distances).sum() <= 1.0001 * lloyd_cost(points)


def test_few_distinct_vectors_each_form_a_cluster(spark):
    points = np.repeat(
        [[0.0, 1], [-0.0, 1], [0.1, 1], [0.1 + 1e-9, 1], [5, 5]], 70, axis=0
    )
    actual = collect_rows(
        cluster_records(create_records_df(spark, {"e": points}), width=2)
    )
    assert sorted(map(len, group_rows(actual, "cluster_no").values())) == [
        70,
        70,
        70,
        140,
    ]
    assert to_matrix(actual, "distance").max() < 1e-12


def ward_regimes(eras, count=5):
    members = {era: [era] for era in eras}

    def summarize_cluster(name):
        points = np.vstack([eras[era] for era in members[name]])
        return len(points), points.mean(axis=0)

    while len(members) > count:
        clusters = [(name, *summarize_cluster(name)) for name in sorted(members)]
        _, merge_target, merge_source = min(
            (n_a * n_b / (n_a + n_b) * np.square(mean_a - mean_b).sum(), name_a, name_b)
            for (name_a, n_a, mean_a), (name_b, n_b, mean_b) in itertools.combinations(
                clusters, 2
            )
        )
        members[merge_target] += members.pop(merge_source)
    return [
        {
            "era": era,
            "regime": name,
            "record_count": len(eras[era]),
            "distance": float(
                np.linalg.norm(eras[era].mean(axis=0) - summarize_cluster(name)[1])
            ),
        }
        for name in members
        for era in members[name]
    ]


def test_regimes_match_ward_reference(spark, tables):
    assert_same_rows(
        models.era_regimes(spark, tables), ward_regimes(load_era_matrices(tables))
    )


def test_regimes_when_era_count_exceeds_max_centers(spark, settings, handmade_tables):
    with settings({MAX_CENTERS.setting: 6}):
        result = models.era_regimes(spark, handmade_tables)
    assert_same_rows(result, ward_regimes(load_era_matrices(handmade_tables)))


def test_ties_are_broken_by_era_name(spark):
    names = ["era10", "era2", "era3", "\N{HALFWIDTH WHITE CIRCLE}", "\N{GRINNING FACE}"]
    eras = {
        name: np.array([[float(value)]]) for name, value in zip(names, (0, 2, 4, 6, 6))
    }
    records = create_records_df(spark, eras)
    assert_same_rows(
        cluster_eras(records, count=3, width=1), ward_regimes(eras, count=3)
    )

    nearest = dict(
        find_nearest_eras(records, count=1, width=1)
        .select("era", "neighbor_era")
        .collect()
    )
    assert [nearest[name] for name in names] == [
        "era2",
        "era10",
        "era2",
        names[4],
        names[3],
    ]

    withheld = create_records_df(spark, {**eras, "eraX": np.array([[1.0]])})
    assert assign_withheld_eras(withheld, width=1).first()[2:] == ("era2", 1.0)


def test_withheld_records_get_null_assignment_without_known_eras(spark):
    records = create_records_df(
        spark, {"eraX": np.ones((1, 1)), "Era1": np.ones((1, 1))}
    )
    assert [row[2:] for row in assign_withheld_eras(records, width=1).collect()] == [
        (None, None)
    ]


def test_principal_components(spark, tables):
    covariance = np.cov(to_matrix(run_duckdb_query(tables, sql.FINITE_RECORDS)).T)
    result = statistics.feature_principal_components(spark, tables)
    actual = collect_rows(result.orderBy("component", "feature_index"))
    loadings = to_matrix(actual, "loading").reshape(5, 50)
    eigenvalues = np.linalg.eigvalsh(covariance)[:-6:-1]

    np.testing.assert_allclose(to_matrix(actual, "eigenvalue")[::50], eigenvalues)
    explained_variance_ratios = eigenvalues / covariance.trace()
    np.testing.assert_allclose(
        to_matrix(actual, "variance_share")[::50], explained_variance_ratios
    )
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(5), atol=1e-9)
    np.testing.assert_allclose(
        loadings @ covariance, eigenvalues[:, None] * loadings, atol=1e-9
    )
