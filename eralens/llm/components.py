"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from eralens.plans.workspace import written


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and component ``label`` for each endpoint of the ``(node, other)`` edges.

    Self-loops are ignored, and each label is a node of its component. Each iteration maps every
    node to the minimum of its neighborhood under a new hash ordering, which shrinks even a path
    graph by a constant fraction. Iterations use only partial-aggregation-friendly functions and
    joins that Spark can split, and each is materialized as a table.
    """
    edges_df = edges_df.select("node", "other").filter(col("node") != col("other"))
    mappings = []
    for iteration in count():
        mappings.append(written(_find_min_neighbors(edges_df, iteration)))
        edges_df = written(_contract_edges(edges_df, mappings[-1]))
        if edges_df.isEmpty():
            break
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        labels_df = mapping_df.join(
            labels_df.toDF("label", "final"), "label", "left"
        ).select("node", coalesce("final", "label").alias("label"))
    return labels_df


def _find_min_neighbors(edges_df: DataFrame, iteration: int) -> DataFrame:
    # Order by node id in the first iteration, so stars centered on their smallest node collapse.
    rank = xxhash64("label", lit(iteration)) if iteration else col("label")
    endpoints_df = edges_df.select(array("node", "other").alias("ends"))
    pairs_df = endpoints_df.withColumn("node", explode("ends")).withColumn(
        "label", explode("ends")
    )
    return pairs_df.groupBy("node").agg(min_by("label", rank).alias("label"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    relabeled_df = edges_df.join(mapping_df.toDF("node", "one"), "node").join(
        mapping_df.toDF("other", "two"), "other"
    )
    return (
        relabeled_df.filter(col("one") != col("two"))
        .select(
            greatest("one", "two").alias("node"), least("one", "two").alias("other")
        )
        .distinct()
    )
