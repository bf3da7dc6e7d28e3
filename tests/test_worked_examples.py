"""Test record history, release diffs and drift against hand-computed results."""

from datetime import UTC, datetime
from math import nan

import pytest

from eralens.operators.profiles import compute_mean_drift
from eralens.operators.versions import build_record_history, diff_releases
from eralens.sources.tables import SCHEMAS
from tests.support import create_df, collect_rows


def july(day):
    return datetime(2024, 7, day, tzinfo=UTC)


def collect_sorted_tuples(df):
    return sorted(
        (tuple(row.values()) for row in collect_rows(df)), key=lambda row: row[:2]
    )


@pytest.fixture
def records(spark):
    rows = [
        # Duplicate id in the first release, absent from the third, target reverted in the fourth.
        (1, 10, "a", "era1", "train", [9.0], None),
        (2, 10, "a", "era1", "train", [0.5], None),
        (3, 20, "a", "era1", "train", [0.5], 1),
        (4, 40, "a", "era1", "train", [0.5], None),
        # Unchanged in the second release (NaN = NaN, 0.0 = -0.0). The array grows in the third.
        (5, 10, "b", None, "test", [nan, 0.0], None),
        (6, 20, "b", None, "test", [nan, -0.0], None),
        (7, 30, "b", "", "test", [nan, 0.0, None], None),
        # Distinct from "a" (ids are case-sensitive), and unchanged after skipping a release.
        (8, 20, "A", "era2", "live", None, 0),
        (9, 40, "A", "era2", "live", None, 0),
        # Rows with a null or empty id are ignored, as is a release containing only such rows.
        (10, 25, "", "era1", "train", [0.5], 1),
        (11, 25, None, "era1", "train", [0.5], 1),
    ]
    return create_df(spark, rows, SCHEMAS["feature_records"])


def test_version_is_valid_until_content_changes(spark, records):
    release_dates = [(10, july(1)), (20, july(8)), (30, july(15)), (40, july(22))]
    releases_df = create_df(spark, release_dates, SCHEMAS["dataset_releases"])
    assert collect_sorted_tuples(build_record_history(records, releases_df)) == [
        ("A", 1, 8, july(8), None, 2),
        ("a", 1, 2, july(1), july(8), 1),
        ("a", 2, 3, july(8), july(22), 1),
        ("a", 3, 4, july(22), None, 1),
        ("b", 1, 5, july(1), july(15), 2),
        ("b", 2, 7, july(15), None, 1),
    ]


def test_versions_are_ordered_by_release_date_not_number(spark, records):
    releases_df = create_df(
        spark, [(40, july(1)), (10, july(8))], SCHEMAS["dataset_releases"]
    )
    assert collect_sorted_tuples(build_record_history(records, releases_df)) == [
        ("A", 1, 9, july(1), None, 1),
        ("a", 1, 4, july(1), None, 2),
        ("b", 1, 5, july(8), None, 1),
    ]


def test_diff_compares_consecutive_releases(records):
    assert collect_sorted_tuples(diff_releases(records)) == [
        (20, "A", 10, "added", None),
        (20, "a", 10, "changed", "target"),
        (30, "A", 20, "removed", None),
        (30, "a", 20, "removed", None),
        (30, "b", 20, "changed", "era,features"),
        (40, "A", 30, "added", None),
        (40, "a", 30, "added", None),
        (40, "b", 30, "removed", None),
    ]


def test_drift_orders_by_era_number_and_skips_nonstandard_labels(spark):
    values_by_era = {
        "era1": [1, 3],
        "era2": [5],
        "era9": [11],
        "era10": [6, 6, 6, 6],
        "era12": [10],
    }
    values_by_era |= dict.fromkeys(
        ("era007", "Era3", "eraX", "era0", "era4\n", "era1234567890"), [99]
    )
    rows = [
        (era, [float(value)])
        for era, values in values_by_era.items()
        for value in values
    ]
    drift_df = compute_mean_drift(
        create_df(spark, rows, "era string, features array<double>"), width=1
    )
    assert collect_sorted_tuples(drift_df) == [
        (1, 0, 2.0, None, 2.0, 2.0),
        (2, 0, 5.0, 2.0, 3.5, 3.0),
        (9, 0, 11.0, 5.0, 6.0, 5.0),
        (10, 0, 6.0, 11.0, 6.0, 5.5),
        (12, 0, 10.0, 6.0, 8.0, 6.0),
    ]
