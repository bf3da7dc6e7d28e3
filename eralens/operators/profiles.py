"""Per-era feature profiling: summary statistics, histograms, drift and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    desc,
    explode,
    get,
    isnan,
    lag,
    row_number,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from eralens.functions.records import parse_era_number
from eralens.functions.vectors import (
    subtract_vectors,
    euclidean_distance,
    is_finite,
    feature_indices,
)
from eralens.operators.means import compute_feature_means, compute_feature_totals
from eralens.operators.projection import explode_features
from eralens.plans.joins import prepare_lookup
from eralens.schema import FEATURE_COUNT


def profile_features(records: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Profile unvalidated records per era and feature: missing/non-finite counts, mean and range."""
    feature_values = (
        records.select(
            "era", "features", explode(feature_indices(width)).alias("feature_index")
        )
        .withColumn("value", get("features", col("feature_index")))
        .withColumn("finite", when(is_finite(col("value")), col("value")))
    )
    return feature_values.groupBy("era", "feature_index").agg(
        (count("*") - count("value")).alias("missing_count"),
        (count("value") - count("finite")).alias("non_finite_count"),
        count("finite").alias("finite_count"),
        avg("finite").alias("mean"),
        stddev_samp("finite").alias("std_dev"),
        F.min("finite").alias("min_value"),
        F.max("finite").alias("max_value"),
    )


def compute_feature_histograms(records: DataFrame, num_bins: int = 16) -> DataFrame:
    """Compute counts and proportions per era and feature in equal-width bins over [0, 1].

    Values below 0 go to bin -1, values above 1 to bin ``num_bins``, and NaN to ``num_bins + 1``.
    """
    value = col("value")
    bin_no = (
        when(value < 0, -1)
        .when(value < 1, (value * num_bins).cast("int"))
        .when(value == 1, num_bins - 1)
        .when(isnan(value), num_bins + 1)
        .otherwise(num_bins)
    )
    bin_counts = (
        explode_features(records.select("era", "features"), "features", "value")
        .groupBy("era", "feature_index", bin_no.alias("bin_no"))
        .agg(count("*").alias("value_count"))
    )
    total_count = F.sum("value_count").over(Window.partitionBy("era", "feature_index"))
    return bin_counts.withColumn("value_share", col("value_count") / total_count)


def compute_mean_drift(
    records: DataFrame, trailing_eras: int = 4, width: int = FEATURE_COUNT
) -> DataFrame:
    """Compute each feature's current, previous, trailing and cumulative mean per numbered era.

    ``trailing_mean`` is an unweighted moving average of era means, including the current era.
    ``cumulative_mean`` averages all records up to and including the current era.
    """
    totals = compute_feature_totals(records, ["era"], width).withColumn(
        "era_no", parse_era_number()
    )
    feature_totals = explode_features(
        totals.filter(col("era_no").isNotNull()), "sums", "total"
    )
    mean = col("total") / col("record_count")
    feature_window = Window.partitionBy("feature_index").orderBy("era_no")
    return feature_totals.select(
        "era_no",
        "feature_index",
        mean.alias("mean"),
        lag(mean).over(feature_window).alias("previous_mean"),
        avg(mean)
        .over(feature_window.rowsBetween(1 - trailing_eras, 0))
        .alias("trailing_mean"),
        (
            F.sum("total").over(feature_window)
            / F.sum("record_count").over(feature_window)
        ).alias("cumulative_mean"),
    )


def compute_anova_by_era(records: DataFrame) -> DataFrame:
    """Compute a one-way analysis of variance (ANOVA) of each feature by era.

    Constant features are detected by their range, so rounding error is not mistaken for variance.
    """
    record_count = col("record_count")
    era_stats = (
        explode_features(records.select("era", "features"), "features", "value")
        .groupBy("era", "feature_index")
        .agg(
            count("*").alias("record_count"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    feature_window = Window.partitionBy("feature_index")
    overall_mean = F.sum(record_count * col("mean")).over(feature_window) / F.sum(
        record_count
    ).over(feature_window)
    has_variance = F.min("low") < F.max("high")
    has_within_variance = bool_or(col("low") < col("high"))
    between_ss = when(has_variance, F.sum(record_count * col("offset") ** 2)).otherwise(
        0.0
    )
    within_ss = when(
        has_within_variance, F.sum(record_count * col("variance"))
    ).otherwise(0.0)
    era_count = count("*")
    return (
        era_stats.withColumn("offset", col("mean") - overall_mean)
        .groupBy("feature_index")
        .agg(
            between_ss.alias("between_ss"),
            within_ss.alias("within_ss"),
            try_divide(between_ss, between_ss + within_ss).alias("between_share"),
            try_divide(
                between_ss * (F.sum(record_count) - era_count),
                within_ss * (era_count - 1),
            ).alias("f_statistic"),
        )
    )


def with_era_means(records: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Add the era's ``means`` to each record. Records are not shuffled if the means are broadcast."""
    return records.join(
        prepare_lookup(
            compute_feature_means(records, width=width).drop("record_count")
        ),
        "era",
    )


def center_by_era(records: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Add ``centered``: each feature minus its mean over the record's era."""
    joined = with_era_means(records, width)
    return joined.withColumn("centered", subtract_vectors("features", "means")).drop(
        "means"
    )


def find_farthest_records(
    records: DataFrame, top_n: int = 10, width: int = FEATURE_COUNT
) -> DataFrame:
    """Return each era's ``top_n`` records by Euclidean ``distance`` from the era mean.

    Ties are broken by ``row_id``. Spark applies the rank limit per partition before the shuffle.
    """
    distances = with_era_means(records, width).select(
        "row_id",
        "era",
        "id",
        euclidean_distance("features", "means", width).alias("distance"),
    )
    era_window = Window.partitionBy("era").orderBy(desc("distance"), "row_id")
    ranked = distances.withColumn("place", row_number().over(era_window))
    return ranked.filter(col("place") <= top_n).drop("place")
