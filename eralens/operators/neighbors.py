"""Exact nearest neighbor search over mean vectors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eralens.functions.records import parse_era_number
from eralens.operators.means import compute_feature_means
from eralens.plans.limits import MAX_CENTERS
from eralens.plans.matrices import as_matrix
from eralens.plans.workspace import settled
from eralens.schema import FEATURE_COUNT, WITHHELD_ERA

_TILE_POINTS = 10_000


def compute_squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute the points-by-centers squared distance matrix directly from vector differences."""
    squared_distances = np.empty((len(points), len(centers)))
    for index, center in enumerate(centers):
        offsets = points - center
        squared_distances[:, index] = np.einsum("ij,ij->i", offsets, offsets)
    return squared_distances


def find_nearest_center_indices(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center, breaking ties by lowest index.

    A matrix product resolves the unambiguous cases. Distances for near ties are computed directly,
    because rounding error in the product could assign identical points to different centers.
    """
    squared_norms = np.einsum("ij,ij->i", centers, centers)
    scores = squared_norms[:, None] - 2 * centers @ points.T
    tolerance = 1e-12 * (np.einsum("ij,ij->i", points, points) + squared_norms.max())
    is_near_tie = (scores <= scores.min(axis=0) + tolerance).sum(axis=0) > 1
    indices = scores.argmin(axis=0)
    indices[is_near_tie] = compute_squared_distances(
        points[is_near_tie], centers
    ).argmin(axis=1)
    return indices


def find_nearest_centers(
    points: DataFrame, centers: DataFrame, key_col: str, count: int = 1
) -> DataFrame:
    """Find each point's ``count`` nearest centers, as ``center`` and the squared distance ``cost``.

    Points need a unique key in ``key_col`` and a ``vector``; their other columns pass through.
    Centers need an ID, ``center``, and a ``vector``. Ties are broken by smallest ID. If both sides
    have a ``weight``, the cost is Ward's merge cost. Returns no rows if there are no centers.

    A small set of centers is broadcast. Otherwise, centers are partitioned into pages and points
    into tiles. Every tile is searched against every page, and only the top ``count`` candidates
    per point from each search go into the final ranking.
    """
    spark = points.sparkSession
    centers = settled(centers)
    page_count = -(-centers.count() // MAX_CENTERS.of(spark))
    passthrough_fields = [
        field for field in points.schema if field.name not in ("vector", "weight")
    ]
    schema = (
        StructType([*passthrough_fields, centers.schema["center"]])
        .add("cost", "double")
        .toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def search(tile: pa.Table, page: pa.Table) -> pa.Table:
        return _search_nearest_centers(tile, page, count, arrow_schema)

    if page_count <= 1:
        broadcast_centers = spark.sparkContext.broadcast(centers.toArrow())

        def search_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from search(pa.table(batch), broadcast_centers.value).to_batches()

        return points.mapInArrow(search_batches, schema)

    tile_count = points.count() // _TILE_POINTS + 1
    tiles = _replicate_across_tiles(
        points, key_col, ("tile", tile_count), ("page", page_count)
    )
    pages = _replicate_across_tiles(
        centers, "center", ("page", page_count), ("tile", tile_count)
    )
    cogrouped = tiles.groupBy("tile", "page").cogroup(pages.groupBy("tile", "page"))
    return _select_top_k_nearest(cogrouped.applyInArrow(search, schema), key_col, count)


def find_nearest_eras(
    records: DataFrame, count: int = 3, width: int = FEATURE_COUNT
) -> DataFrame:
    """Find each era's ``count`` nearest other eras by mean vector, as ``neighbor_era``."""
    means = settled(compute_feature_means(records, width=width).select("era", "means"))
    neighbors = find_nearest_centers(
        means.toDF("era", "vector"), means.toDF("center", "vector"), "era", count + 1
    )
    return _select_top_k_nearest(
        neighbors.where(col("center") != col("era")), "era", count
    ).select("era", col("center").alias("neighbor_era"), sqrt("cost").alias("distance"))


def assign_withheld_eras(records: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Assign each record with a withheld or missing era to the numbered era with the nearest mean.

    ``likely_era`` and ``distance`` are null if the input contains no numbered eras.
    """
    centers = settled(
        compute_feature_means(records, width=width)
        .select(parse_era_number().alias("center"), col("means").alias("vector"))
        .where(col("center").isNotNull())
    )
    unlabelled = records.where(coalesce("era", lit("")).isin("", WITHHELD_ERA)).select(
        "row_id", "id", col("features").alias("vector")
    )
    if centers.isEmpty():
        assignments = unlabelled.withColumns({"center": lit(None), "cost": lit(None)})
    else:
        assignments = find_nearest_centers(unlabelled, centers, "row_id")
    return assignments.select(
        "row_id",
        "id",
        concat(lit("era"), col("center").cast("string")).alias("likely_era"),
        sqrt("cost").alias("distance"),
    )


def _search_nearest_centers(
    points: pa.Table, centers: pa.Table, count: int, schema: pa.Schema
) -> pa.Table:
    if not points.num_rows or not centers.num_rows:
        return schema.empty_table()
    centers = centers.sort_by("center")
    point_vectors = as_matrix(points["vector"])
    center_vectors = as_matrix(centers["vector"])
    is_weighted = "weight" in centers.column_names
    if count == 1 and not is_weighted:
        indices = find_nearest_center_indices(point_vectors, center_vectors)[:, None]
        costs = np.square(point_vectors - center_vectors[indices[:, 0]]).sum(axis=1)
    else:
        costs = compute_squared_distances(point_vectors, center_vectors)
        if is_weighted:
            point_weights, center_weights = (
                table["weight"].to_numpy().astype(float) for table in (points, centers)
            )
            costs *= np.multiply.outer(point_weights, center_weights) / np.add.outer(
                point_weights, center_weights
            )
        indices = costs.argsort(stable=True)[:, :count]
        costs = np.take_along_axis(costs, indices, axis=1)
    passthrough = points.select(schema.names[:-2]).take(
        np.arange(len(indices)).repeat(indices.shape[1])
    )
    neighbor_cols = [centers["center"].take(indices.ravel()), costs.ravel()]
    return pa.table([*passthrough.columns, *neighbor_cols], schema=schema)


def _replicate_across_tiles(
    df: DataFrame,
    key_col: str,
    hash_axis: tuple[str, int],
    replica_axis: tuple[str, int],
) -> DataFrame:
    """Hash each row into a bucket on ``hash_axis`` and replicate it across ``replica_axis``."""
    return df.withColumn(hash_axis[0], pmod(F.hash(key_col), hash_axis[1])).withColumn(
        replica_axis[0], explode(sequence(lit(0), lit(replica_axis[1] - 1)))
    )


def _select_top_k_nearest(candidates: DataFrame, key_col: str, count: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy(key_col).orderBy("cost", "center"))
    return (
        candidates.withColumn("place", rank).where(col("place") <= count).drop("place")
    )
