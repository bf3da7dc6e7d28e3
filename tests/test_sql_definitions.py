"""Check each query that has a reference SQL definition against that SQL's result in DuckDB."""

import pytest

from eralens.queries import (
    cogroups,
    fields,
    files,
    lines,
    means,
    models,
    releases,
    repairs,
    statistics,
    streams,
    text,
)
from tests.support import assert_same_rows, run_duckdb_query

DEFINITIONS = {
    files.era_means_job: files.ERA_MEANS_SQL,
    files.release_backfill_job: files.RELEASE_MEANS_SQL,
    files.record_load_job: files.CONTROL_TOTALS_SQL,
    lines.text_glob_scan: lines.DATA_FILE_LINES_SQL,
    lines.parse_records: lines.PARSED_RECORDS_SQL,
    lines.drop_malformed: lines.WELL_FORMED_LINES_SQL,
    lines.rejected_lines: lines.REJECTED_LINES_SQL,
    lines.parse_error_count: lines.PARSE_ERROR_COUNT_SQL,
    lines.file_quality_report: lines.FILE_QUALITY_SQL,
    lines.silent_parse_audit: lines.SUSPICIOUS_LINES_SQL,
    lines.repeated_id_audit: lines.REPEATED_IDS_SQL,
    fields.project_fields: fields.PROJECTED_FIELDS_SQL,
    fields.select_key: fields.SELECTED_KEYS_SQL,
    fields.key_feature_pairs: fields.KEY_FEATURE_PAIRS_SQL,
    fields.computed_fields: fields.COMPUTED_FIELDS_SQL,
    means.feature_means_by_key: means.MEANS_BY_ERA_SQL,
    means.feature_mean_by_key: means.SINGLE_FEATURE_MEANS_SQL,
    means.feature_means_by_data_type: means.MEANS_BY_DATA_TYPE_SQL,
    means.feature_means_by_id: means.MEANS_BY_ID_SQL,
    means.feature_means_cube: means.MEANS_CUBE_SQL,
    means.era_target_means: means.TARGET_CLASS_MEANS_SQL,
    means.sliding_era_means: means.SLIDING_MEANS_SQL,
    means.era_source_comparison: means.SOURCE_COMPARISON_SQL,
    cogroups.cogroup_by_key: cogroups.SCORE_BAGS_SQL,
    cogroups.cogroup_tallies: cogroups.SCORE_TALLIES_SQL,
    cogroups.cogroup_to_vector: cogroups.ASSEMBLED_VECTORS_SQL,
    cogroups.score_means_to_vectors: cogroups.MEAN_SCORE_VECTORS_SQL,
    text.format_vector_lines: text.VECTOR_LINES_SQL,
    text.text_sink: text.WRITTEN_VECTOR_LINES_SQL,
    text.format_labelled_lines: text.LABELLED_LINES_SQL,
    text.labelled_text_sink: text.WRITTEN_LABELLED_LINES_SQL,
    text.window_labels: text.WINDOW_LABELS_SQL,
    text.daily_era_means_report: text.DAILY_REPORT_SQL,
    releases.latest_records_upsert: releases.LATEST_RECORDS_SQL,
    releases.era_means_refresh: releases.CURRENT_ERA_MEANS_SQL,
    releases.record_history: releases.RECORD_HISTORY_SQL,
    releases.era_means_as_of_releases: releases.PAST_ERA_MEANS_SQL,
    releases.release_record_diff: releases.RELEASE_CHANGES_SQL,
    releases.release_mean_shift: releases.MEAN_SHIFTS_SQL,
    statistics.era_feature_profile: statistics.FEATURE_PROFILE_SQL,
    statistics.era_feature_histograms: statistics.FEATURE_HISTOGRAMS_SQL,
    statistics.era_feature_medians: statistics.FEATURE_MEDIANS_SQL,
    statistics.clipped_era_means: statistics.CLIPPED_MEANS_SQL,
    statistics.era_centered_features: statistics.CENTERED_FEATURES_SQL,
    statistics.era_outlier_records: statistics.FARTHEST_RECORDS_SQL,
    statistics.era_mean_drift: statistics.MEAN_DRIFT_SQL,
    statistics.era_variance_share: statistics.VARIANCE_SHARES_SQL,
    statistics.nearest_eras: statistics.NEAREST_ERAS_SQL,
    statistics.split_distribution_shift: statistics.DISTRIBUTION_SHIFTS_SQL,
    statistics.feature_target_correlation: statistics.TARGET_CORRELATIONS_SQL,
    statistics.feature_correlation_matrix: statistics.CORRELATION_MATRIX_SQL,
    models.withheld_era_assignment: models.LIKELY_ERAS_SQL,
    streams.stream_era_means: streams.RUNNING_ERA_MEANS_SQL,
    streams.stream_record_ingest: streams.INGESTED_MESSAGES_SQL,
    streams.stream_parse_error_rate: streams.HOURLY_ERRORS_SQL,
    streams.stream_daily_era_means: streams.TIMELY_DAILY_MEANS_SQL,
    streams.stream_sender_sessions: streams.SENDER_SESSIONS_SQL,
    streams.stream_latest_records: streams.LATEST_MESSAGES_SQL,
    streams.stream_baseline_drift: streams.DAILY_DRIFT_SQL,
    streams.stream_target_arrival: streams.TARGET_MATCHES_SQL,
    streams.session_window_report: streams.SESSION_REPORTS_SQL,
    repairs.record_repair_job: repairs.REPAIRED_RECORDS_SQL,
    lines.rejected_field_report: lines.FAILING_FIELDS_SQL,
}

SHARDED_DEFINITIONS = {
    text.windowed_text_sink: text.WINDOWED_SCORE_LINES_SQL,
    streams.windowed_stream_sink: streams.WINDOWED_RECORD_LINES_SQL,
    streams.sliding_event_sink: streams.SLIDING_EVENT_LINES_SQL,
}

pytestmark = pytest.mark.parametrize("source", ["handmade_tables", "sample_tables"])


@pytest.mark.parametrize("query", DEFINITIONS)
def test_query_matches_reference_sql(request, query_rows, query, source):
    expected = run_duckdb_query(request.getfixturevalue(source), DEFINITIONS[query])
    assert expected
    assert_same_rows(query_rows(), expected)


@pytest.mark.parametrize("query", SHARDED_DEFINITIONS)
def test_sharded_output_matches_reference_sql(request, query_rows, query, source):
    rows = query_rows()
    assert {row.pop("shard") for row in rows} == {0, 1, 2}
    assert_same_rows(
        rows,
        run_duckdb_query(request.getfixturevalue(source), SHARDED_DEFINITIONS[query]),
    )
