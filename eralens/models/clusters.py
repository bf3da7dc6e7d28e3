"""Deterministic k-means clustering of the records.

MLlib's k-means samples its initial centers per partition, so repartitioning the same records can
change the clusters. Here initialization is determined by ``row_id``, and the stopping criterion is
a bound on the fraction of records that would be reassigned.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from eralens.operators.neighbors import find_nearest_center_indices
from eralens.plans.matrices import as_matrix, repeated_sums
from eralens.schema import FEATURE_COUNT


def cluster_records(
    records: DataFrame,
    num_clusters: int = 8,
    num_iterations: int = 20,
    max_reassigned_fraction: float = 0.02,
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Add each record's ``cluster_no`` and its ``distance`` to the cluster centroid.

    Runs Lloyd's algorithm for ``num_iterations`` iterations, stopping early on convergence. It then
    continues while more than ``max_reassigned_fraction`` of the records are closer to another
    cluster's centroid.
    """
    means = centers = _get_first_distinct_vectors(records, num_clusters).reshape(
        -1, width
    )
    if len(centers):
        with repeated_sums(records, "features", width) as sum_blocks:
            for iteration in itertools.count():
                stats = sum_blocks(
                    partial(
                        _compute_cluster_stats,
                        means,
                        centers if iteration >= num_iterations else None,
                    )
                )
                sizes, reassigned, sums = stats[:, :1], stats[:, 1], stats[:, 2:]
                if (
                    iteration >= num_iterations
                    and reassigned.sum() <= max_reassigned_fraction * sizes.sum()
                ):
                    break
                centers, means = means, np.where(
                    sizes > 0, sums / np.maximum(sizes, 1), means
                )
                if np.allclose(centers, means, rtol=1e-13, atol=0):
                    break

    @arrow_udf("cluster_no int, distance double")
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        points = as_matrix(vectors)
        labels = find_nearest_center_indices(points, centers).astype(np.int32)
        distances = np.linalg.norm(points - means[labels], axis=1)
        return pa.StructArray.from_arrays(
            [labels, distances], ["cluster_no", "distance"]
        )

    return records.withColumn("_place", assign_clusters("features")).select(
        *records.columns, "_place.*"
    )


def _get_first_distinct_vectors(records: DataFrame, count: int) -> np.ndarray:
    """Return up to ``count`` distinct feature vectors in ``row_id`` order.

    Runs additional queries only if the first batch has too few distinct vectors.
    """
    seen: dict[tuple, None] = {}
    while len(seen) < count:
        unseen_df = records
        for vector in seen:
            unseen_df = unseen_df.filter(col("features") != lit(np.array(vector)))
        batch = unseen_df.select("row_id", "features").orderBy("row_id").take(8 * count)
        if not batch:
            break
        seen.update((tuple(row.features), None) for row in batch)
    return np.array(list(seen)[:count])


def _compute_cluster_stats(
    centers: np.ndarray, earlier: np.ndarray | None, points: np.ndarray
) -> np.ndarray:
    """Return each cluster's point count, reassignment count and vector sum.

    Reassignments are counted against the ``earlier`` centers, and are zero if none are given.
    """
    labels = find_nearest_center_indices(points, centers)
    is_reassigned = labels != (
        labels if earlier is None else find_nearest_center_indices(points, earlier)
    )
    membership = np.eye(len(centers))[:, labels]
    return np.column_stack(
        [membership.sum(axis=1), membership @ is_reassigned, membership @ points]
    )
