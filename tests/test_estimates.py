"""Compare sketch and sampling estimates with exact results."""

import itertools
import math

import numpy as np
import pytest

from eralens.operators.sampling import estimate_means, sample_eras
from eralens.operators.sketches import (
    distinct_ids,
    estimate_feature_quantiles,
    estimate_release_overlaps,
)
from eralens.queries import estimates
from eralens.queries import sql_parts as sql
from tests.support import (
    assert_same_rows,
    load_era_matrices,
    group_rows,
    to_matrix,
    collect_rows,
    run_duckdb_query,
)


@pytest.fixture(scope="module")
def records(tables):
    lines_sql = sql.accepted_lines("data_lines")
    return run_duckdb_query(
        tables, f"SELECT release_id, id, era, features FROM {lines_sql}"
    )


def assert_quantiles(row, values):
    assert row["value_count"] == len(values)
    for percentile in (5, 25, 50, 75, 95):
        estimate = row[f"p{percentile:02d}"]
        assert estimate in values
        assert (values < estimate).sum() <= (percentile + 1) / 100 * len(values) + 1
        assert (values <= estimate).sum() >= (percentile - 1) / 100 * len(values) - 1


def test_quantiles_are_computed_over_finite_values(spark, tables, records):
    finite_values = {
        (era, index): column[np.isfinite(column)]
        for era, rows in group_rows(records, "era").items()
        for index, column in enumerate(to_matrix(rows).T)
        if np.isfinite(column).any()
    }
    actual = group_rows(
        estimates.approx_feature_quantiles(spark, tables), "era", "feature_index"
    )
    assert actual.keys() == finite_values.keys()
    for key, (row,) in actual.items():
        assert_quantiles(row, finite_values[key])


def test_quantile_rank_error_is_bounded_when_input_exceeds_sketch_size(spark):
    df = spark.range(0, 300_000, 1, 7).selectExpr(
        "'e' AS era", "array(sqrt(id)) AS features"
    )
    (row,) = collect_rows(estimate_feature_quantiles(df, width=1))
    assert_quantiles(row, np.sqrt(np.arange(300_000)))


def test_distinct_ids(spark, tables, records):
    records_by_era = {**group_rows(records, "era"), None: records}
    actual = group_rows(estimates.approx_distinct_ids(spark, tables), "era")
    assert actual.keys() == records_by_era.keys()
    for era, (row,) in actual.items():
        assert row["record_count"] == len(records_by_era[era])
        assert row["distinct_ids"] == pytest.approx(
            len(group_rows(records_by_era[era], "id")), rel=0.05, abs=2
        )


def test_distinct_ids_when_input_exceeds_sketch_size(spark):
    df = spark.range(900_000).selectExpr(
        "string(id % 2) AS era", "string(id div 3) AS id"
    )
    for row in distinct_ids(df).collect():
        assert row.distinct_ids == pytest.approx(300_000, rel=0.05)


def test_release_overlap(spark, tables, records):
    ids = {
        release: {row["id"] for row in rows}
        for release, rows in group_rows(
            [row for row in records if row["id"]], "release_id"
        ).items()
    }
    actual = group_rows(
        estimates.approx_release_overlap(spark, tables), "release_a", "release_b"
    )
    assert actual.keys() == set(itertools.combinations(sorted(ids), 2))
    for (a, b), (row,) in actual.items():
        intersection_size = len(ids[a] & ids[b])
        union_size = len(ids[a] | ids[b])
        assert row["jaccard"] == pytest.approx(intersection_size / union_size, abs=0.02)
        assert row["shared_ids"] == pytest.approx(
            intersection_size, abs=max(1, 0.02 * union_size)
        )


def test_release_overlap_when_input_exceeds_sketch_size(spark):
    df = spark.range(1_200_000).selectExpr(
        "id div 600000 AS release_id", "string(id - id div 600000 * 400000) AS id"
    )
    (row,) = estimate_release_overlaps(df).collect()
    assert row.jaccard == pytest.approx(0.5, abs=0.02)
    assert row.shared_ids == pytest.approx(400_000, abs=0.02 * 800_000)


def test_sampled_means(spark, tables):
    era_matrices = load_era_matrices(tables)
    actual = collect_rows(estimates.sampled_era_means(spark, tables))
    assert len(actual) == 50 * len(era_matrices)
    is_close = []
    for row in actual:
        values = era_matrices[row["era"]][:, row["feature_index"]]
        sample_size = min(len(values), max(100, math.ceil(len(values) / 10)))
        assert (row["record_count"], row["sample_count"]) == (len(values), sample_size)
        if sample_size == len(values):
            assert (row["mean"], row["std_error"]) == (
                pytest.approx(values.mean(), abs=1e-9),
                0,
            )
        else:
            tolerance = 4 * values.std() / math.sqrt(sample_size) + 1e-9
            is_close.append(abs(row["mean"] - values.mean()) <= tolerance)
    assert np.mean(is_close) >= 0.99


def test_sample_has_exact_size_regardless_of_row_order(spark):
    df = spark.range(60_001).selectExpr(
        "id row_id", "'e' era", "array(double(id)) features"
    )
    sample_df = sample_eras(df)
    values = to_matrix(collect_rows(sample_df))[:, 0]
    assert len(set(values)) == len(values) == 6001
    assert_same_rows(sample_eras(df.repartition(5)), sample_df)

    (estimate,) = estimate_means(sample_df).collect()
    expected_error = values.std(ddof=1) * math.sqrt(1 / 6001 - 1 / 60_001)
    assert estimate.std_error == pytest.approx(expected_error)
    assert estimate.mean == pytest.approx(30_000, abs=4 * estimate.std_error)
