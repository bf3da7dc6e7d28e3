"""Feature means per key.

All functions use map-side partial aggregation, so even a heavily skewed key shuffles only one row
per task. Duplicate records are counted, and NaN and infinite values propagate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    get,
    grouping_id,
    lit,
    struct,
    try_divide,
    when,
    window,
    zeroifnull,
)

from eralens.functions.records import group_key
from eralens.functions.vectors import divide_vector, feature_indices, vector_sum
from eralens.operators.cogroup import cogroup
from eralens.operators.projection import explode_features, pair_with_feature
from eralens.schema import FEATURE_COUNT

Keys = Sequence[Column | str]


def build_total_aggregates(vector_col: str, width: int = FEATURE_COUNT) -> list[Column]:
    """Build aggregates for ``record_count`` and vector ``sums``, the mergeable state of a mean."""
    return [
        count(vector_col).alias("record_count"),
        vector_sum(vector_col, width).alias("sums"),
    ]


def compute_feature_totals(
    records: DataFrame, keys: Keys, width: int = FEATURE_COUNT
) -> DataFrame:
    """Compute ``record_count`` and the feature ``sums`` per key."""
    return records.groupBy(*keys).agg(*build_total_aggregates("features", width))


def merge_totals(
    totals: DataFrame, keys: Keys, *extra_aggs: Column, width: int = FEATURE_COUNT
) -> DataFrame:
    """Sum partial totals by key and compute any additional aggregates."""
    return totals.groupBy(*keys).agg(
        F.sum("record_count").alias("record_count"),
        vector_sum("sums", width).alias("sums"),
        *extra_aggs,
    )


def totals_to_means(totals: DataFrame) -> DataFrame:
    """Replace ``sums`` with ``means``, which is null for a key with no records."""
    return totals.withColumn("means", divide_vector("sums", col("record_count"))).drop(
        "sums"
    )


def compute_feature_means(
    records: DataFrame, keys: Keys = ("era",), width: int = FEATURE_COUNT
) -> DataFrame:
    """Compute ``record_count`` and the ``means`` vector per key, in one scan and one shuffle."""
    return totals_to_means(compute_feature_totals(records, keys, width))


def compute_means_by_key_name(
    records: DataFrame, key_name: str, width: int = FEATURE_COUNT
) -> DataFrame:
    """Run :func:`compute_feature_means` with the ``group_key`` selected by ``key_name``."""
    return compute_feature_means(
        records, [group_key(key_name).alias("group_key")], width
    )


def explode_means(means: DataFrame) -> DataFrame:
    """Explode the ``means`` vector into one row per ``feature_index``, with its ``mean``."""
    return explode_features(means, "means", "mean")


def compute_single_feature_means(
    records: DataFrame,
    key_names: Sequence[str],
    position: int,
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Compute the mean of one feature for each named key, skipping records where it is null."""
    return (
        pair_with_feature(records, key_names, position, width=width)
        .filter(col("feature_value").isNotNull())
        .groupBy("key_name", "group_key")
        .agg(count("*").alias("record_count"), avg("feature_value").alias("mean"))
    )


def compute_means_cube(records: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Compute a cube of means over era and data type, with ``group_level`` naming the grouping set.

    The cube is built from totals pre-aggregated at the finest grain, so the raw records are not
    replicated for each grouping set.
    """
    base_totals = explode_features(
        compute_feature_totals(records, ["era", "data_type"], width), "sums", "total"
    )
    levels = lit(["both", "era", "data_type", "all"])
    grouped = base_totals.groupingSets(
        [
            ["feature_index", *keys]
            for keys in (["era", "data_type"], ["era"], ["data_type"], [])
        ],
        "feature_index",
        "era",
        "data_type",
    )
    return grouped.agg(
        get(levels, grouping_id().cast("int")).alias("group_level"),
        (F.sum("total") / F.sum("record_count")).alias("mean"),
        F.sum("record_count").alias("record_count"),
    ).select("group_level", "era", "data_type", "feature_index", "record_count", "mean")


def compute_sliding_means(
    records: DataFrame,
    time_col: str,
    duration: str,
    slide: str,
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Compute era means per sliding ``window``. ``duration`` must be a multiple of ``slide``.

    Records are pre-aggregated per slide interval, so only those totals are replicated across
    overlapping windows.
    """
    slide_totals = compute_feature_totals(
        records, [window(time_col, slide).alias("step"), "era"], width
    )
    window_totals = merge_totals(
        slide_totals, [window("step.start", duration, slide), "era"], width=width
    )
    return totals_to_means(window_totals)


def compute_target_class_means(
    records: DataFrame, width: int = FEATURE_COUNT
) -> DataFrame:
    """Compute target class counts and the means of classes 0 and 1, per era and feature."""
    target = col("target")
    label = (
        when(target == 0, "zero")
        .when(target == 1, "one")
        .otherwise("other")
        .alias("label")
    )
    totals = explode_features(
        compute_feature_totals(records, ["era", label], width), "sums", "total"
    )

    def class_count(name: str) -> Column:
        return F.sum(when(col("label") == name, col("record_count")).otherwise(0))

    def class_mean(name: str) -> Column:
        return F.max(when(col("label") == name, col("total") / col("record_count")))

    return totals.groupBy("era", "feature_index").agg(
        *(
            class_count(name).alias(f"{name}_count")
            for name in ("zero", "one", "other")
        ),
        try_divide(class_count("one"), class_count("zero") + class_count("one")).alias(
            "target_rate"
        ),
        *(class_mean(name).alias(f"{name}_mean") for name in ("zero", "one")),
    )


def compare_sources(
    sources: Mapping[str, DataFrame], width: int = FEATURE_COUNT
) -> DataFrame:
    """Compare era means across sources, with ``<name>_count`` and ``<name>_mean`` for each source.

    An era that is missing from a source gets a count of 0 and a null mean.
    """
    summaries = {
        name: compute_feature_means(records, width=width).select(
            "era", struct("record_count", "means").alias("summary")
        )
        for name, records in sources.items()
    }
    cogrouped = cogroup(summaries, "era", "summary")
    source_stats = {name: get(name, 0) for name in sources}
    index = col("feature_index")
    return cogrouped.withColumn(
        "feature_index", explode(feature_indices(width))
    ).select(
        "era",
        index,
        *(
            zeroifnull(stats["record_count"]).alias(f"{name}_count")
            for name, stats in source_stats.items()
        ),
        *(
            stats["means"][index].alias(f"{name}_mean")
            for name, stats in source_stats.items()
        ),
    )
