"""Permutation feature importance for a random forest trained on the target."""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    greatest,
    grouping,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from eralens.functions.records import has_binary_target
from eralens.plans.joins import prepare_lookup
from eralens.plans.matrices import as_matrix
from eralens.schema import FEATURE_COUNT

# Approximate maximum size of the single-era groups within which features are permuted.
_PERMUTATION_GROUP_ROWS = 2000

# Permutations per feature: each record takes the value from this many other records in turn.
_NUM_DONORS = 4

# Bootstrap sampling is per partition, so the partition count must depend only on the data.
_PARTITION_ROWS, _LEAST_PARTITIONS = 200_000, 4

_MIN_PROBABILITY = 1e-6

# Matches a split or leaf in MLlib's debug string, which lists left subtrees before right ones.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

_LOSSES_SCHEMA = "era string, feature_index int, count bigint, loss double, rise double, square double"
_IMPORTANCE_SCHEMA = (
    "scope string, era string, feature_index int, record_count bigint, log_loss double, "
    "loss_increase double, std_error double, is_significant boolean, importance_rank int"
)


class TreeArrays(NamedTuple):
    """A forest's nodes as flat arrays for vectorized scoring. Leaf nodes point to themselves."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    chances: np.ndarray

    def summed(self, points: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Sum each point's predicted probabilities over the trees with the given roots."""
        nodes = np.tile(roots, (len(points), 1))
        rows = np.arange(len(points))[:, None]
        while ((features := self.features[nodes]) >= 0).any():
            goes_right = points[rows, features] > self.thresholds[nodes]
            nodes = self.children[nodes, goes_right.view(np.int8)]
        return self.chances[nodes].sum(axis=1)

    def roots_using(self, feature: int) -> np.ndarray:
        """Return the roots of the trees that split on ``feature``."""
        return self.roots[np.logical_or.reduceat(self.features == feature, self.roots)]


def fit_forest(
    records: DataFrame, num_trees: int = 24, max_depth: int = 6, seed: int = 1
) -> RandomForestRegressionModel | None:
    """Fit a forest for the probability of target 1, or return ``None`` if a class is missing.

    On a binary target, a regression forest makes the same splits as a classifier and outputs the
    probability as a scalar. Records are partitioned and sorted by ``row_id``, so the model is
    independent of input partitioning and cluster size.
    """
    labelled_df = records.filter(has_binary_target())
    class_counts = [
        row["count"] for row in labelled_df.groupBy("target").count().collect()
    ]
    if len(class_counts) < 2:
        return None
    forest = RandomForestRegressor(
        featuresCol="vector",
        labelCol="target",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=16,
        minInstancesPerNode=5,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    num_partitions = max(
        math.ceil(sum(class_counts) / _PARTITION_ROWS), _LEAST_PARTITIONS
    )
    partitioned_df = labelled_df.repartition(
        num_partitions, "row_id"
    ).sortWithinPartitions("row_id")
    return forest.fit(
        partitioned_df.select(array_to_vector("features").alias("vector"), "target")
    )


def to_tree_arrays(forest: RandomForestRegressionModel) -> TreeArrays:
    """Parse an MLlib forest's debug string into :class:`TreeArrays`."""
    node_matches = _NODE_PATTERN.finditer(forest.toDebugString)
    nodes = []

    def add_subtree(matches: Iterator[re.Match]) -> int:
        node_index, (feature, threshold, probability) = (
            len(nodes),
            next(matches).groups(),
        )
        nodes.append((-1, 0.0, (node_index, node_index), float(probability or 0)))
        if feature:
            children = add_subtree(matches), add_subtree(matches)
            nodes[node_index] = int(feature), float(threshold), children, 0.0
        return node_index

    roots = [add_subtree(node_matches) for _ in range(forest.getNumTrees)]
    return TreeArrays(np.array(roots), *map(np.array, zip(*nodes)))


def permutation_importance(
    training_df: DataFrame, validation_df: DataFrame, width: int = FEATURE_COUNT
) -> DataFrame:
    """Rank features by the increase in a forest's validation ``log_loss`` when they are permuted.

    Features are permuted one at a time within each era. ``scope`` is ``era`` for per-era rows and
    ``all`` for rows aggregated over all validation eras. ``std_error`` is the standard error of
    ``loss_increase`` across records. ``is_significant`` requires an increase of more than two
    standard errors; the ranks of the other features are noise.
    """
    forest = fit_forest(training_df)
    if forest is None:
        return training_df.sparkSession.createDataFrame([], _IMPORTANCE_SCHEMA)
    trees = to_tree_arrays(forest)

    def compute_group_losses(group: pa.Table) -> pa.Table:
        return _compute_permutation_losses(trees, group, width)

    groups = _assign_permutation_groups(
        validation_df.filter(has_binary_target())
    ).groupBy("era", "group")
    feature_index = col("feature_index")
    count = F.sum("count")
    sum_squared_deviations = greatest(
        F.sum("square") - F.sum("rise") ** 2 / count, lit(0.0)
    )
    importance_df = (
        groups.applyInArrow(compute_group_losses, _LOSSES_SCHEMA)
        .groupingSets(
            [["era", "feature_index"], ["feature_index"]], "era", feature_index
        )
        .agg(
            when(grouping("era") == 1, "all").otherwise("era").alias("scope"),
            count.alias("record_count"),
            (F.sum("loss") / count).alias("log_loss"),
            (F.sum("rise") / count).alias("loss_increase"),
            sqrt(try_divide(sum_squared_deviations / count, count - 1)).alias(
                "std_error"
            ),
        )
    )
    rank_window = Window.partitionBy("scope", "era").orderBy(
        desc("loss_increase"), feature_index
    )
    return importance_df.select(
        "scope",
        *importance_df.drop("scope").columns,
        (col("loss_increase") > 2 * col("std_error"))
        .eqNullSafe(True)
        .alias("is_significant"),
        row_number().over(rank_window).alias("importance_rank"),
    )


def _assign_permutation_groups(records: DataFrame) -> DataFrame:
    """Hash each era's records into groups and add ``ticket``, a pseudorandom sort key."""
    # Wrap the join key in a struct to make the join null-safe.
    records = records.withColumn("era_key", struct("era"))
    group_count = ceil(F.count("*") / _PERMUTATION_GROUP_ROWS).alias("group_count")
    return records.join(
        prepare_lookup(records.groupBy("era_key").agg(group_count)), "era_key"
    ).select(
        "era",
        pmod(F.hash("row_id"), "group_count").alias("group"),
        xxhash64("row_id").alias("ticket"),
        "target",
        "features",
    )


def _compute_permutation_losses(
    trees: TreeArrays, group: pa.Table, width: int
) -> pa.Table:
    """Return the baseline loss and, per feature, the sum and sum of squares of loss increases."""
    group = group.sort_by("ticket")
    points = as_matrix(group["features"])
    targets = group["target"].to_numpy()

    def compute_losses(prediction_sums: np.ndarray) -> np.ndarray:
        likelihoods = 1 - np.abs(prediction_sums / len(trees.roots) - targets)
        return -np.log(np.maximum(likelihoods, _MIN_PROBABILITY))

    baseline_sums = trees.summed(points, trees.roots)
    permuted = points.copy()
    loss_increases = np.zeros((width, len(points)))
    for feature in range(width):
        roots = trees.roots_using(feature)
        affected_sums = trees.summed(points, roots)
        for repeat in range(_NUM_DONORS):
            permuted[:, feature] = np.roll(
                points[:, feature], 1 + repeat % max(len(points) - 1, 1)
            )
            delta = trees.summed(permuted, roots) - affected_sums
            loss_increases[feature] += (
                compute_losses(baseline_sums + delta) - compute_losses(baseline_sums)
            ) / _NUM_DONORS
        permuted[:, feature] = points[:, feature]
    return pa.table(
        {
            "era": pa.repeat(group["era"][0], width),
            "feature_index": np.arange(width, dtype=np.int32),
            "count": np.full(width, len(points)),
            "loss": np.full(width, compute_losses(baseline_sums).sum()),
            "rise": loss_increases.sum(axis=1),
            "square": np.square(loss_increases).sum(axis=1),
        }
    )
