"""Estimates from fixed-size mergeable sketches, for inputs too large to sort or deduplicate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from eralens.operators.projection import explode_features
from eralens.plans.merging import (
    BRANCH_COLUMN,
    coalesce_input_splits,
    with_merge_branch,
)
from eralens.plans.workspace import settled
from eralens.schema import FEATURE_COUNT

# Sketch sizes. With 99% confidence, quantile rank error is below 0.0035, distinct count error
# is below 1.5%, and overlap error is below 0.75% of the union.
_QUANTILE_SKETCH_SIZE = 800
_DISTINCT_LOG2_SLOTS = 15
_OVERLAP_LOG2_ENTRIES = 17


def estimate_feature_quantiles(
    records: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Estimate percentiles of each feature's finite values per era, as ``p05``, ``p25``, etc.

    Every estimate is a value from the input. ``value_count`` is exact.
    """
    feature_exprs = (f"get(features, {index})" for index in range(width))
    sketches_sql = ", ".join(
        f"kll_sketch_agg_double(if(abs({expr}) < double('inf'), {expr}, null), {_QUANTILE_SKETCH_SIZE})"
        for expr in feature_exprs
    )
    grouped = with_merge_branch(
        coalesce_input_splits(records.select("era", "features"))
    ).groupBy("era", BRANCH_COLUMN)
    ranks = lit([percentile / 100 for percentile in percentiles])
    return (
        explode_features(
            grouped.agg(F.expr(f"array({sketches_sql})").alias("all")), "all", "sketch"
        )
        .groupBy("era", "feature_index")
        .agg(kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_double("sketch"))
        .filter(col("value_count") > 0)
        .withColumn("found", kll_sketch_get_quantile_double("sketch", ranks))
        .select(
            "era",
            "feature_index",
            "value_count",
            *(
                col("found")[i].alias(f"p{percentile:02d}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def distinct_ids(records: DataFrame) -> DataFrame:
    """Return exact ``record_count`` and estimated ``distinct_ids`` per era, plus a null-era total."""
    # Hash the ids first, because the HLL sketch ignores empty strings.
    partial_sketches = (
        with_merge_branch(records.select("era", "id"))
        .groupBy("era", BRANCH_COLUMN)
        .agg(
            count("*").alias("record_count"),
            hll_sketch_agg(xxhash64("id"), _DISTINCT_LOG2_SLOTS).alias("sketch"),
        )
    )
    return partial_sketches.rollup("era").agg(
        F.sum("record_count").alias("record_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_ids"),
    )


def estimate_release_overlaps(records: DataFrame) -> DataFrame:
    """Estimate the ``jaccard`` index and number of ``shared_ids`` for each pair of releases.

    Avoids a self-join on records by building one theta sketch per release and joining the
    sketches to the release pairs.
    """
    sketches = settled(
        with_merge_branch(records.select("release_id", "id"))
        .groupBy("release_id", BRANCH_COLUMN)
        .agg(theta_sketch_agg(xxhash64("id"), _OVERLAP_LOG2_ENTRIES).alias("sketch"))
        .groupBy("release_id")
        .agg(theta_union_agg("sketch", _OVERLAP_LOG2_ENTRIES).alias("sketch"))
    )
    release_pairs = (
        sketches.agg(collect_list("release_id").alias("calendar"))
        .withColumn("release_a", explode("calendar"))
        .select(
            "release_a",
            explode(F.filter("calendar", lambda b: b > col("release_a"))).alias(
                "release_b"
            ),
        )
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _OVERLAP_LOG2_ENTRIES)
    )
    return (
        release_pairs.join(sketches.toDF("release_a", "sketch_a"), "release_a")
        .join(sketches.toDF("release_b", "sketch_b"), "release_b")
        .select(
            "release_a",
            "release_b",
            least(intersection_size / union_size, lit(1.0)).alias("jaccard"),
            intersection_size.alias("shared_ids"),
        )
    )
