"""Exact feature statistics within and between eras."""

from pyspark.sql import DataFrame, SparkSession

from eralens.operators import clipping, covariance, medians, neighbors, profiles, ranks
from eralens.queries import sql_parts as sql
from eralens.queries.inputs import (
    load_line_records,
    load_era_records,
    load_finite_records,
)
from eralens.sources.tables import read_table

_CENTERED_VALUES_SQL = f"""(
    SELECT *, value - avg(value) OVER in_era AS centered,
           min(value) OVER in_era < max(value) OVER in_era AS varies_in_era
    FROM {sql.unnest_features(sql.ERA_RECORDS)} WINDOW in_era AS (PARTITION BY era, feature_index)
)"""


def era_feature_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each feature per era: null and non-finite counts, mean, standard deviation and range."""
    return profiles.profile_features(read_table(spark, tables, "feature_records"))


FEATURE_PROFILE_SQL = f"""
    SELECT era, feature_index, count(*) FILTER (value IS NULL) AS missing_count,
           count(*) FILTER (NOT isfinite(value)) AS non_finite_count, count(x) AS finite_count,
           avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT *, if(isfinite(value), value, NULL) AS x FROM {sql.unnest_features("feature_records")})
    GROUP BY ALL
"""


def era_feature_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a histogram of each feature per era from the raw lines."""
    return profiles.compute_feature_histograms(load_line_records(spark, tables))


FEATURE_HISTOGRAMS_SQL = f"""
    SELECT *, value_count / sum(value_count) OVER (PARTITION BY era, feature_index) AS value_share
    FROM (
        SELECT era, feature_index,
               CASE WHEN isnan(value) THEN 17 WHEN value > 1 THEN 16 WHEN value < 0 THEN -1
                    ELSE least(CAST(floor(16 * value) AS INTEGER), 15) END AS bin_no,
               count(*) AS value_count
        FROM {sql.unnest_features(sql.accepted_lines("data_lines"))} GROUP BY ALL
    )
"""


def era_feature_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact median and median absolute deviation of each feature per era."""
    return medians.compute_feature_medians(load_era_records(spark, tables))


FEATURE_MEDIANS_SQL = f"""
    SELECT era, feature_index, count(*) AS record_count, median(value) AS median_value,
           mad(value) AS median_deviation
    FROM {sql.unnest_features(sql.ERA_RECORDS)} GROUP BY ALL
"""


def clipped_era_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute era means with iterative sigma clipping at three standard deviations."""
    return clipping.compute_clipped_means(load_era_records(spark, tables))


CLIPPED_MEANS_SQL = f"""
    WITH RECURSIVE passes AS (
        SELECT era, feature_index, 0 AS pass_no, count(*) AS size, list(value) AS kept
        FROM {sql.unnest_features(sql.ERA_RECORDS)} GROUP BY era, feature_index
        UNION ALL
        SELECT era, feature_index, pass_no + 1, size, [x FOR x IN kept IF abs(x - mean) <= reach]
        FROM (
            SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-9 AS reach
            FROM passes WHERE pass_no < 10
        )
    )
    SELECT era, feature_index, len(kept) AS kept_count, size - len(kept) AS dropped_count,
           list_avg(kept) AS mean
    FROM passes WHERE pass_no = 10
"""


def era_centered_features(spark: SparkSession, tables: str) -> DataFrame:
    """Center each record's features by subtracting the means of its era."""
    centered_df = profiles.center_by_era(load_era_records(spark, tables))
    return centered_df.select("row_id", "era", "centered")


CENTERED_FEATURES_SQL = f"""
    SELECT row_id, era, list(centered ORDER BY feature_index) AS centered
    FROM {_CENTERED_VALUES_SQL} GROUP BY ALL
"""


def era_outlier_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten records in each era that are farthest from the era's mean vector."""
    return profiles.find_farthest_records(load_era_records(spark, tables))


FARTHEST_RECORDS_SQL = f"""
    SELECT row_id, era, id, sqrt(sum(centered * centered)) AS distance
    FROM {_CENTERED_VALUES_SQL} GROUP BY row_id, era, id
    QUALIFY row_number() OVER (PARTITION BY era ORDER BY round(distance, 10) DESC, row_id) <= 10
"""


def era_mean_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute current, previous, four-era rolling and cumulative feature means per numbered era."""
    return profiles.compute_mean_drift(load_era_records(spark, tables))


MEAN_DRIFT_SQL = f"""
    SELECT {sql.ERA_NUMBER} AS era_no, feature_index, mean, lag(mean) OVER w AS previous_mean,
           avg(mean) OVER (w ROWS 3 PRECEDING) AS trailing_mean,
           sum(mean * record_count) OVER w / sum(record_count) OVER w AS cumulative_mean
    FROM {sql.mean_rows(sql.ERA_RECORDS, "era")} WHERE era_no IS NOT NULL
    WINDOW w AS (PARTITION BY feature_index ORDER BY era_no)
"""


def era_variance_share(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of each feature's variance explained by era (one-way ANOVA)."""
    return profiles.compute_anova_by_era(load_era_records(spark, tables))


VARIANCE_SHARES_SQL = f"""
    SELECT feature_index, count(*) * var_pop(value - centered) AS between_ss,
           sum(centered * centered) AS within_ss,
           if(min(value) < max(value), between_ss / (between_ss + within_ss), NULL)
               AS between_share,
           if(count(DISTINCT era) > 1 AND bool_or(varies_in_era),
              between_ss / (count(DISTINCT era) - 1) / within_ss * (count(*) - count(DISTINCT era)),
              NULL) AS f_statistic
    FROM {_CENTERED_VALUES_SQL} GROUP BY feature_index
"""


def nearest_eras(spark: SparkSession, tables: str) -> DataFrame:
    """Find each era's three nearest neighbors by Euclidean distance between mean vectors."""
    return neighbors.find_nearest_eras(load_era_records(spark, tables))


NEAREST_ERAS_SQL = f"""
    WITH eras AS {sql.mean_vectors(sql.ERA_RECORDS, "era")}
    SELECT a.era, b.era AS neighbor_era, list_distance(a.means, b.means) AS distance
    FROM eras a JOIN eras b ON a.era <> b.era
    QUALIFY row_number() OVER (PARTITION BY a.era ORDER BY distance, b.era) <= 3
"""


def split_distribution_shift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each feature's distribution shift from training to validation, test and live data."""
    return ranks.compute_distribution_shifts(load_finite_records(spark, tables))


DISTRIBUTION_SHIFTS_SQL = f"""
    WITH sides AS (
        SELECT split, feature_index, value, data_type = 'train' AS is_train
        FROM {sql.unnest_features(sql.FINITE_RECORDS)}, unnest(['validation', 'test', 'live']) s(split)
        WHERE data_type IN ('train', split)
    ), gaps AS (
        SELECT *, count_if(is_train) OVER so_far / count_if(is_train) OVER whole
                  - count_if(NOT is_train) OVER so_far / count_if(NOT is_train) OVER whole AS gap
        FROM sides
        WINDOW whole AS (PARTITION BY split, feature_index), so_far AS (whole ORDER BY value)
    )
    SELECT split AS data_type, feature_index, avg(value) FILTER (is_train) AS train_mean,
           avg(value) FILTER (NOT is_train) AS split_mean, max(abs(gap)) AS ks_distance
    FROM gaps GROUP BY ALL HAVING count(DISTINCT is_train) = 2
"""


def feature_target_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feature's Pearson and Spearman correlation with the target, per era."""
    return ranks.compute_target_correlations(load_era_records(spark, tables)).drop(
        "auc"
    )


TARGET_CORRELATIONS_SQL = f"""
    WITH ranked AS (
        SELECT *, rank() OVER in_order + count(*) OVER in_order AS twice_the_rank
        FROM {sql.unnest_features(sql.ERA_RECORDS)} WHERE target IN (0, 1)
        WINDOW in_order AS (PARTITION BY era, feature_index ORDER BY value)
    ), scored AS (
        SELECT era, feature_index, count(*) AS record_count, corr(value, target) AS linear,
               corr(twice_the_rank, target) AS by_rank,
               min(value) < max(value) AND min(target) < max(target) AS both_vary
        FROM ranked GROUP BY era, feature_index
    )
    SELECT era, feature_index, record_count, if(both_vary, linear, NULL) AS pearson,
           if(both_vary, by_rank, NULL) AS spearman
    FROM scored
"""


def feature_correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the covariance and the overall and within-era correlation of each feature pair."""
    return covariance.compute_correlation_matrix(load_era_records(spark, tables))


CORRELATION_MATRIX_SQL = f"""
    WITH c AS (SELECT row_id, feature_index, value, centered, varies_in_era FROM {_CENTERED_VALUES_SQL})
    SELECT a.feature_index AS feature_a, b.feature_index AS feature_b,
           covar_samp(a.value, b.value) AS covariance,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
              corr(a.value, b.value), NULL) AS correlation,
           if(bool_or(a.varies_in_era) AND bool_or(b.varies_in_era),
              corr(a.centered, b.centered), NULL) AS within_era_correlation
    FROM c a JOIN c b ON a.row_id = b.row_id AND a.feature_index <= b.feature_index
    GROUP BY ALL HAVING count(*) > 1
"""


def feature_principal_components(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the top five principal components of the features, with their loadings."""
    return covariance.compute_principal_components(load_finite_records(spark, tables))
