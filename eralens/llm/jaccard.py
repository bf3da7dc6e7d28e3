"""Exact Jaccard similarity self-join on word shingles, implemented as a T-occurrence search.

1. A prefix filter prunes documents that overlap too little with the corpus to have a match.
2. Identical sets are deduplicated into one node. Nodes that differ only in shingles unique to them,
   such as filled-in templates, share a profile and are searched once.
3. Matching nodes share one of their rarest shingles, so each node is assigned to the groups for
   those shingles. A group is keyed by its anchor, the first node in the shingle's posting list.
4. Large groups are partitioned into tiles of bounded size. DivideSkip finds the edges in each tile,
   which returns only neighbor counts and a spanning forest, never the full list of pairs.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from eralens.llm import batches
from eralens.llm.components import connected_components
from eralens.llm.corpus import select_keyed_texts, row_key
from eralens.llm.divide_skip import InvertedIndex
from eralens.plans.joins import prepare_lookup
from eralens.plans.limits import ConfigurableLimit
from eralens.plans.workspace import written

# Approximate limits on the number of nodes and shingles on one side of a tile.
TILE_NODES = ConfigurableLimit("spark.eralens.llm.tileNodes", 384)
_TILE_SHINGLES = 400_000

# Extend prefixes beyond the length needed for a single hit, by 1/N of the minimum overlap.
_PREFIX_EXTENSION = 20


@dataclass(frozen=True)
class _JaccardThreshold:
    """Jaccard threshold check and prefix filter bounds. Sizes may be scalars, arrays or columns."""

    shingle_words: int
    percent: int

    def links(self, overlap, size, other_size):
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size):
        return _ceil_div(size * self.percent, 100)

    def prefix_size(self, size):
        return size - self.least_overlap(size) + self._extension(size)

    def least_prefix_overlap(self, size):
        """Return the minimum prefix overlap with the smallest set that could match."""
        return self._extension(self.least_overlap(size))

    def _extension(self, size):
        return _ceil_div(self.least_overlap(size), _PREFIX_EXTENSION)


def _ceil_div(dividend, divisor: int):
    if isinstance(dividend, (int, np.integer, np.ndarray)):
        return -(-dividend // divisor)
    return ceil(dividend / divisor)


def cluster_by_jaccard(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle forms
    one shingle; a null or blank text has no shingles and no matches. Texts are not truncated.

    Returns one row per input row: ``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` (the
    smallest id in the connected component), ``n_links`` (the number of other rows matched directly)
    and ``is_first``, which marks one (id, text) pair per component. Duplicate rows match like any
    other identical texts. Rows that only share an id are separate documents. Null ids sort last, so
    ``component_id`` is null only if the component has no other id. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    threshold = _JaccardThreshold(shingle_words, percent)
    rows = select_keyed_texts(docs)
    sets = written(_shingle_rows(rows, threshold, lambda size: 0).drop("shingles"))
    nodes = written(_assign_node_ids(_apply_prefix_filter(rows, sets, threshold)))
    profiles = written(_build_node_profiles(rows, nodes, threshold))
    leaders = written(
        profiles.groupBy("profile").agg(
            F.min("node").alias("leader"), F.sum("copies").alias("documents")
        )
    )
    forest = written(_search_tiles(_assign_tiles(profiles, leaders), threshold))
    clusters = written(
        _classes(nodes, profiles.join(leaders, "profile"), forest, threshold)
    )
    return sets.join(clusters, "set_key", "left").select(
        "doc_id",
        "row_key",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce(col("first.row_key") == col("row_key"), lit(True)).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per :func:`cluster_by_jaccard` component, preserving all input columns.

    The row with the smallest id is kept. Ties on id and text are broken by a hash of the full row.
    """
    duplicates = written(
        cluster_by_jaccard(docs, shingle_words, percent).filter(col("n_links") > 0)
    )
    rows = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    singletons = rows.join(
        prepare_lookup(duplicates.select("row_key")), "row_key", "left_anti"
    )
    representatives = (
        rows.join(
            prepare_lookup(duplicates.filter("is_first").select("row_key")),
            "row_key",
            "left_semi",
        )
        .groupBy("row_key")
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
    )
    return singletons.unionByName(representatives).select("row.*")


def _iter_shingle_sets(texts: list[bytes], shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text in ascending order."""
    data = b" ".join(texts).lower()
    octets = np.frombuffer(data, np.uint8)
    starts, ends = batches.find_true_runs(
        (octets != 0x20) & ((octets < 0x09) | (octets > 0x0D))
    )
    word_hashes = batches.hash_spans(data, starts, ends)
    shingles = batches.hash_ngrams(word_hashes, shingle_words)
    bounds = np.searchsorted(
        starts, batches.sizes_to_offsets([len(text) + 1 for text in texts])
    )
    for start, stop in pairwise(bounds.tolist()):
        if stop - start < shingle_words:
            yield batches.hash_ngrams(word_hashes[start:stop], max(stop - start, 1))
        else:
            sorted_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            yield sorted_shingles[batches.find_run_starts(sorted_shingles)]


def _shingle_rows(
    rows: DataFrame, threshold: _JaccardThreshold, prefix_size: Callable[[int], int]
) -> DataFrame:
    """Replace ``text`` with its shingle set's size, key and ``prefix_size(size)`` smallest hashes."""

    def shingle_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_text_batches(record_batches):
            sets = list(
                _iter_shingle_sets(batch["text"].to_pylist(), threshold.shingle_words)
            )
            sizes = [len(s) for s in sets]
            hashes = np.concatenate(sets)
            sums = np.zeros((len(hashes) + 1, 2), np.uint64)
            sums[1:, 0], sums[1:, 1] = hashes.cumsum(), batches.mix64(hashes).cumsum()
            keys = np.diff(sums[batches.sizes_to_offsets(sizes)], axis=0)
            prefixes = [s[: prefix_size(len(s))] for s in sets]
            prefix_array = batches.to_list_array(
                np.concatenate(prefixes).view(np.int64), list(map(len, prefixes))
            )
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(sizes, pa.int64()))
                .append_column("set_key", pa.array([key.tobytes() for key in keys]))
                .append_column("shingles", prefix_array)
            )

    added_fields = "n_shingles long, set_key binary, shingles array<long>"
    return rows.withColumn("text", col("text").cast("binary")).mapInArrow(
        shingle_partition, f"{rows.drop('text').schema.toDDL()}, {added_fields}"
    )


def _apply_prefix_filter(
    rows: DataFrame, sets: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Keep sets whose prefix, in hash order, overlaps enough with the union of all other prefixes.

    Counting shingles that occur only once needs no join, so frequent shingles add no cost. Rows
    that share an id are counted together, which can only make the filter more permissive.
    """
    doc_key = coalesce("doc_id", xxhash64("row_key")).alias("owner")
    size = col("n_shingles")
    singleton_counts = (
        _shingle_rows(rows.select(doc_key, "text"), threshold, threshold.prefix_size)
        .select("owner", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("owner").alias("owner"))
        .filter(col("holders") == 1)
        .groupBy("owner")
        .agg(count("*").alias("lone"))
    )
    sets = sets.filter(size > 0).select("*", doc_key)
    max_singletons = F.sum(threshold.prefix_size(size)) - F.min(
        threshold.least_prefix_overlap(size)
    )
    doc_stats = singleton_counts.join(
        sets.groupBy("owner").agg(max_singletons.alias("allowed")), "owner"
    )
    return sets.join(
        doc_stats.filter(col("lone") > col("allowed")), "owner", "left_anti"
    )


def _assign_node_ids(sets: DataFrame) -> DataFrame:
    """Assign a node id to each distinct set. Ids are stable only once the result is materialized."""
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    return (
        sets.groupBy("set_key", "n_shingles")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _build_node_profiles(
    rows: DataFrame, nodes: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Collect each node's shared shingles and the anchors of the rarest ones.

    Nodes with too few shared shingles to meet the threshold are dropped.
    """
    node_lookup = prepare_lookup(nodes.select("first.row_key", "node"))
    node_texts = (
        rows.join(node_lookup, "row_key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    postings = _shingle_rows(node_texts, threshold, lambda size: size).select(
        "node", explode("shingles").alias("shingle")
    )
    shingle_stats = written(
        postings.groupBy("shingle")
        .agg(count("*").alias("length"), F.min("node").alias("anchor"))
        .filter(col("length") > 1)
    )
    rarest_first = sort_array(collect_list(struct("length", "anchor", "shingle")))
    shared = (
        postings.join(shingle_stats, "shingle")
        .groupBy("node")
        .agg(rarest_first.alias("shared"))
    )
    size = col("n_shingles")
    shingles = col("shared.shingle")
    slack = F.size("shared") - threshold.least_overlap(size)
    return (
        shared.join(nodes, "node")
        .filter(slack >= 0)
        .select(
            "node",
            "n_shingles",
            "copies",
            F.size("shared").alias("n_shared"),
            struct(xxhash64(size, shingles), xxhash64(shingles, size)).alias("profile"),
            array_distinct(F.slice("shared.anchor", 1, (slack + 1).cast("int"))).alias(
                "anchors"
            ),
            shingles.alias("shingles"),
        )
    )


def _assign_tiles(profiles: DataFrame, leaders: DataFrame) -> DataFrame:
    """Hash each group's nodes into buckets (sides). Tile ``(anchor, low, high)`` pairs two sides."""
    members = profiles.join(
        leaders.select(col("leader").alias("node"), "documents"), "node"
    )
    members = members.select(
        "node", "documents", "n_shared", explode("anchors").alias("anchor")
    )
    load_factor = greatest(
        count("*") / TILE_NODES.of(profiles.sparkSession),
        F.sum("n_shared") / _TILE_SHINGLES,
    )
    groups = written(
        members.groupBy("anchor")
        .agg(count("*").alias("members"), ceil(load_factor).alias("sides"))
        .filter(col("members") > 1)
    )
    bucket = pmod(xxhash64("node"), "sides").alias("side")
    assignments = (
        members.join(groups, "anchor")
        .groupBy("node", "documents")
        .agg(collect_list(struct("anchor", "sides", bucket)).alias("places"))
    )
    return (
        profiles.join(assignments, "node")
        .select("*", inline("places"))
        .withColumn("facing", explode(sequence(lit(0), col("sides") - 1)))
        .select(
            "anchor",
            least("side", "facing").alias("low"),
            greatest("side", "facing").alias("high"),
            "side",
            "node",
            "documents",
            "n_shingles",
            "shingles",
            F.filter("anchors", lambda other: other < col("anchor")).alias(
                "earlier_anchors"
            ),
        )
    )


def _search_tiles(tiles: DataFrame, threshold: _JaccardThreshold) -> DataFrame:
    """Return each matched node's smallest reachable node and matched document count, per tile."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("side", "ascending"), ("node", "ascending")])
        nodes = tile["node"].to_numpy()
        doc_counts = tile["documents"].to_numpy()
        roots = nodes.copy()
        degrees = np.zeros(len(nodes), np.int64)
        for node_idx, neighbors in _find_tile_edges(tile, threshold):
            degrees[node_idx] += doc_counts[neighbors].sum()
            degrees[neighbors] += doc_counts[node_idx]
            merged_roots = np.unique(np.append(roots[neighbors], roots[node_idx]))
            roots[(roots == merged_roots[:, None]).any(axis=0)] = merged_roots[0]
        return pa.table({"node": nodes, "other": roots, "partners": degrees}).filter(
            degrees > 0
        )

    return tiles.groupBy("anchor", "low", "high").applyInArrow(
        search_tile, "node long, other long, partners long"
    )


def _find_tile_edges(
    tile: pa.Table, threshold: _JaccardThreshold
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each node's edges to earlier nodes. A pair is only counted in its first shared group."""
    sizes = tile["n_shingles"].to_numpy()
    buckets = tile["side"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    n_low_nodes = np.count_nonzero(buckets == low)
    index = InvertedIndex([shingles.values.to_numpy() for shingles in tile["shingles"]])
    earlier_anchors = tile["earlier_anchors"].to_pylist()
    not_in_group = defaultdict(lambda: np.ones(len(sizes), bool))
    for node_idx, anchors in enumerate(earlier_anchors):
        mask = np.ones(min(node_idx, n_low_nodes), bool)
        for anchor in anchors:
            mask &= not_in_group[anchor][: len(mask)]
            not_in_group[anchor][node_idx] = False
        if buckets[node_idx] == high and mask.any():
            candidates, overlaps = index.search(
                node_idx, int(threshold.least_overlap(sizes[node_idx])), mask
            )
            yield node_idx, candidates[
                threshold.links(overlaps, sizes[node_idx], sizes[candidates])
            ]


def _classes(
    nodes: DataFrame,
    profiles: DataFrame,
    forest: DataFrame,
    threshold: _JaccardThreshold,
) -> DataFrame:
    """Return the component's representative row and the per-row match count for each node's set."""
    is_profile_match = threshold.links(
        col("n_shared").cast("long"), col("n_shingles"), col("n_shingles")
    )
    leader_stats = forest.groupBy("node").agg(F.sum("partners").alias("partners"))
    leader_stats = leader_stats.join(connected_components(forest), "node")
    node_stats = profiles.join(
        written(leader_stats.withColumnRenamed("node", "leader")), "leader", "left"
    ).select(
        "node",
        "partners",
        coalesce("label", when(is_profile_match, col("leader"))).alias("label"),
        when(is_profile_match, col("documents")).alias("alike"),
    )
    labeled_sets = written(
        nodes.join(node_stats, "node", "left").select(
            "set_key",
            "first",
            coalesce("label", "node").alias("label"),
            (coalesce("alike", "copies") - 1 + coalesce("partners", lit(0))).alias(
                "n_links"
            ),
        )
    )
    representatives = written(
        labeled_sets.groupBy("label").agg(F.min("first").alias("first"))
    )
    return (
        labeled_sets.drop("first")
        .join(representatives, "label")
        .select("set_key", "first", "n_links")
    )
