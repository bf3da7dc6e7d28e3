"""Cluster eras into regimes using Ward's method on their mean vectors, weighted by record count."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct

from eralens.functions.vectors import euclidean_distance, divide_vector
from eralens.operators.means import (
    compute_feature_totals,
    merge_totals,
    totals_to_means,
)
from eralens.operators.neighbors import find_nearest_centers, compute_squared_distances
from eralens.plans.limits import MAX_CENTERS
from eralens.plans.matrices import as_matrix
from eralens.plans.workspace import settled, written
from eralens.schema import FEATURE_COUNT


def cluster_eras(
    records: DataFrame, count: int = 5, width: int = FEATURE_COUNT
) -> DataFrame:
    """Return each era's ``regime`` and the ``distance`` between the era and regime means.

    The lowest-cost pair of clusters is merged until ``count`` remain, breaking ties by name. Each
    regime is named after its first era. Records are scanned once to compute the era totals. While
    there are too many clusters for one task, mutual nearest neighbors are merged in distributed
    rounds, which produces the same dendrogram.
    """
    era_totals_df = settled(compute_feature_totals(records, ["era"], width))
    members_df = totals_to_means(era_totals_df).withColumn("name", col("era"))
    clusters_df = era_totals_df.withColumnRenamed("era", "name")
    while clusters_df.count() > max(count, MAX_CENTERS.of(records.sparkSession)):
        merges_df = written(_find_safe_merges(clusters_df, count))
        members_df = written(_relabel_clusters(members_df, merges_df))
        clusters_df = written(
            merge_totals(
                _relabel_clusters(clusters_df, merges_df), ["name"], width=width
            )
        )

    def merge_remaining_clusters(table: pa.Table) -> pa.Table:
        return _agglomerate_clusters(table, count)

    regimes_df = clusters_df.groupBy().applyInArrow(
        merge_remaining_clusters,
        "name string, regime string, regime_means array<double>",
    )
    return members_df.join(regimes_df, "name").select(
        "era",
        "regime",
        "record_count",
        euclidean_distance("means", "regime_means", width).alias("distance"),
    )


def _find_safe_merges(clusters_df: DataFrame, count: int) -> DataFrame:
    """Find mutual nearest neighbors that are guaranteed to merge before ``count`` clusters remain.

    The last ``count - 1`` merges of the dendrogram must not be applied. The highest-cost pairs
    could be among them, so they are deferred. The lowest-cost pair is always the next merge and is
    never deferred.
    """
    name, center = col("name"), col("center")
    centroids_df = clusters_df.select(
        name,
        divide_vector("sums", col("record_count")).alias("vector"),
        col("record_count").alias("weight"),
    )
    pairs_df = settled(
        find_nearest_centers(
            centroids_df, centroids_df.withColumnRenamed("name", "center"), "name", 2
        )
        .filter(name != center)
        .groupBy(name)
        .agg(F.min(struct("cost", center)).alias("best"))
        .select(name, "best.*")
        .groupBy(
            least(name, center).alias("new_name"), greatest(name, center).alias("name")
        )
        .agg(F.min("cost").alias("cost"), F.count("*").alias("votes"))
        .filter(col("votes") == 2)
    )
    deferred_df = pairs_df.orderBy("cost", "new_name", "name", ascending=False).limit(
        min(count, pairs_df.count()) - 1
    )
    return pairs_df.join(deferred_df, "name", "left_anti").select("name", "new_name")


def _relabel_clusters(df: DataFrame, merges_df: DataFrame) -> DataFrame:
    joined_df = df.join(merges_df, "name", "left")
    return joined_df.withColumn("name", coalesce("new_name", "name")).drop("new_name")


def _agglomerate_clusters(clusters: pa.Table, count: int) -> pa.Table:
    clusters = clusters.sort_by("name")
    sizes = clusters["record_count"].to_numpy().astype(float)
    sums = as_matrix(clusters["sums"]).copy()
    indices = np.arange(len(sizes))
    labels = indices.copy()

    def compute_merge_costs(cluster: int) -> np.ndarray:
        means = sums / sizes[:, None]
        squared_distances = compute_squared_distances(means, means[[cluster]])[:, 0]
        is_candidate = (labels == indices) & (indices != cluster)
        return np.where(
            is_candidate,
            sizes * sizes[cluster] / (sizes + sizes[cluster]) * squared_distances,
            np.inf,
        )

    costs = np.array([compute_merge_costs(cluster) for cluster in indices])
    for _ in range(len(sizes) - count):
        # Clusters are sorted by name, so argmin breaks ties in favor of the smallest names.
        destination, source = np.unravel_index(costs.argmin(), costs.shape)
        sums[destination] += sums[source]
        sizes[destination] += sizes[source]
        labels[labels == source] = destination
        costs[source] = costs[:, source] = np.inf
        costs[destination] = costs[:, destination] = compute_merge_costs(destination)
    return pa.table(
        {
            "name": clusters["name"],
            "regime": clusters["name"].take(labels),
            "regime_means": list(sums[labels] / sizes[labels, None]),
        }
    )
