"""Test the large-input query plans on small tables by lowering the size limits."""

import pytest

from eralens.plans.limits import MAX_BROADCAST_BYTES, MAX_CENTERS, MAX_COLUMN_VALUES
from eralens.queries import models, releases, statistics
from tests.support import assert_same_rows, collect_rows, run_duckdb_query
from tests.test_sql_definitions import DEFINITIONS

SIZE_DEPENDENT = [
    statistics.era_feature_medians,
    statistics.clipped_era_means,
    statistics.feature_target_correlation,
    statistics.split_distribution_shift,
    statistics.era_centered_features,
    statistics.era_outlier_records,
    statistics.nearest_eras,
    models.withheld_era_assignment,
    releases.release_record_diff,
    releases.era_means_refresh,
]


@pytest.mark.parametrize("query", SIZE_DEPENDENT)
def test_large_input_plan_matches_reference_sql(
    spark, settings, handmade_tables, query
):
    limits = {
        MAX_COLUMN_VALUES.setting: 2,
        MAX_CENTERS.setting: 3,
        MAX_BROADCAST_BYTES.setting: 0,
    }
    with settings(limits):
        result = collect_rows(query(spark, handmade_tables))
    assert_same_rows(result, run_duckdb_query(handmade_tables, DEFINITIONS[query]))
