"""Detect verbatim or lightly edited benchmark items in documents.

Each item is indexed by SimHash fingerprints of word bigrams, over windows of roughly the item's
length. Documents are fingerprinted with a sliding window of each indexed size, and the fingerprints
are looked up within a Hamming radius. Each hit is then verified by computing the exact weighted
fraction of the item's shingles that occur around it.

Verbatim items are always detected, regardless of case, whitespace and punctuation. An edited item
is detected if one of its windows stays within the radius. Truncation or a rewritten sentence can
push all of them outside it, so prefix and suffix windows of up to half its length are also indexed.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from eralens.llm import batches
from eralens.llm.characters import fold_code_points, folding_table
from eralens.llm.corpus import select_keyed_texts, row_key, sanitized_text
from eralens.llm.simhash import WINDOW_SIZES, BitCounts, HammingIndex
from eralens.plans.joins import prepare_lookup
from eralens.plans.limits import ConfigurableLimit
from eralens.plans.workspace import written

# Approximate limit on benchmark words per broadcast block. Each block costs one corpus scan.
BENCHMARK_WORDS = ConfigurableLimit("spark.eralens.llm.benchmarkWords", 200_000)

# Minimum index footprint of an item, in words.
_MIN_ITEM_WORDS = 32
_CHUNK_WORDS = 1 << 14

# Skip a prefix or suffix window if it is only a short phrase or carries little of the item's
# weight, such as an instruction that many items start with.
_LEAST_END_SIZE, _LEAST_END_SHARE = 7, 0.1

_MATCH_SCHEMA = (
    "doc_id long, row_key binary, item_id long, start long, end long, similarity double"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching an item. A smaller radius is faster but tolerates fewer edits."""

    shingle_words: int = 5
    least_similarity: float = 0.8
    radius: int = 11

    def __post_init__(self):
        if self.shingle_words < 2 or not 0 <= self.radius < 16:
            raise ValueError(
                "shingle_words must be at least 2, and radius from 0 to 15"
            )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find document passages that match an item in ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``row_key``, ``item_id``, ``start`` and ``end`` in code points, and
    ``similarity``: the fraction of the item's shingle weight in a window of the item's length. A
    shingle shared by n distinct items has weight 1/n, which down-weights common instructions.

    Words are lowercased runs of letters and digits, and texts are not truncated. An item shorter
    than a shingle only matches documents with exactly the same words. Documents and items that are
    null or contain no words never match. Duplicate items count once, and null ids are reported as
    null. Documents are not shuffled.
    """
    spark = docs.sparkSession
    fold_table = spark.sparkContext.broadcast(folding_table("LMN"))
    items = written(
        _build_weighted_items(benchmark, fold_table, matching.shingle_words)
    )
    index_size = items.agg(
        F.sum(greatest(F.size("words"), lit(_MIN_ITEM_WORDS)))
    ).first()[0]
    n_blocks = math.ceil((index_size or 1) / BENCHMARK_WORDS.of(spark))
    item_block = pmod(xxhash64("item_id", "words"), lit(n_blocks))
    rows = select_keyed_texts(docs)
    scans = [
        _scan(rows, items.filter(item_block == block).toArrow(), fold_table, matching)
        for block in range(n_blocks)
    ]
    return reduce(lambda acc, scan: acc.unionByName(scan), scans)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag documents in which :func:`find_benchmark_matches` finds a match.

    Returns ``doc_id``, ``contaminated`` and the sorted ``matches`` for every input row, including
    null ids and duplicate rows. If the benchmark is empty, no document is flagged.
    """
    match = struct("item_id", "start", "end", "similarity")
    matches = find_benchmark_matches(docs, benchmark, matching).groupBy("row_key")
    matches = written(matches.agg(sort_array(collect_set(match)).alias("matches")))
    return (
        select_keyed_texts(docs)
        .join(matches, "row_key", "left")
        .select(
            "doc_id",
            col("matches").isNotNull().alias("contaminated"),
            coalesce("matches", array()).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows matched by :func:`find_benchmark_matches`, preserving all input columns."""
    matched_keys = (
        find_benchmark_matches(docs, benchmark, matching).select("row_key").distinct()
    )
    rows = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    return rows.join(prepare_lookup(matched_keys), "row_key", "left_anti").select(
        "row.*"
    )


class _TokenizedTexts:
    """Word hashes and offsets for a batch of texts, with the word index range of each text."""

    def __init__(self, texts: list[str], fold_table: np.ndarray):
        code_points, self.text_starts = fold_code_points(texts, fold_table)
        self.starts, self.ends = batches.find_true_runs(code_points != 0)
        width = code_points.itemsize
        self.hashes = batches.hash_spans(
            code_points.tobytes(), width * self.starts, width * self.ends
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)


def _build_weighted_items(
    benchmark: DataFrame, fold_table: Broadcast, shingle_words: int
) -> DataFrame:
    """Return ``item_id``, ``words`` and ``common``, a map from shared shingle to item count."""

    def hash_items(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_text_batches(record_batches):
            tokens = _TokenizedTexts(batch["text"].to_pylist(), fold_table.value)
            words = [
                tokens.hashes[start:stop] for start, stop in pairwise(tokens.bounds)
            ]
            columns = {
                "words": words,
                "shingles": [batches.hash_ngrams(w, shingle_words) for w in words],
            }
            yield pa.record_batch(
                {"item_id": batch["item_id"]}
                | {
                    name: pa.array(
                        [arr.view(np.int64) for arr in arrays], pa.list_(pa.int64())
                    )
                    for name, arrays in columns.items()
                }
            )

    items = (
        benchmark.select(col("item_id").cast("long"), sanitized_text().alias("text"))
        .mapInArrow(hash_items, "item_id long, words array<long>, shingles array<long>")
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("wording", xxhash64("words"))
    )
    postings = items.select("wording", explode("shingles").alias("shingle")).distinct()
    shared_shingles = (
        postings.join(
            postings.groupBy("shingle").count().filter(col("count") > 1), "shingle"
        )
        .groupBy("wording")
        .agg(map_from_entries(collect_list(struct("shingle", "count"))).alias("common"))
    )
    return items.join(shared_shingles, "wording", "left").select(
        "item_id", "words", "common"
    )


def _scan(
    rows: DataFrame, items: pa.Table, fold_table: Broadcast, matching: MatchConfig
) -> DataFrame:
    """Broadcast one block of benchmark items and scan all rows for matches."""
    broadcast_items = rows.sparkSession.sparkContext.broadcast(items)

    def scan_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = _ItemIndex(broadcast_items.value, matching)
        for batch in batches.slice_text_batches(record_batches):
            tokens = _TokenizedTexts(batch["text"].to_pylist(), fold_table.value)
            if matches := list(index.matches(tokens)):
                text_indices, item_ids, first_words, last_words, similarities = map(
                    list, zip(*matches)
                )
                text_starts = tokens.text_starts[text_indices]
                yield (
                    batch.select(["doc_id", "row_key"])
                    .take(text_indices)
                    .append_column("item_id", pa.array(item_ids, pa.int64()))
                    .append_column(
                        "start", pa.array(tokens.starts[first_words] - text_starts)
                    )
                    .append_column(
                        "end", pa.array(tokens.ends[last_words] - text_starts)
                    )
                    .append_column("similarity", pa.array(similarities, pa.float64()))
                )

    return rows.mapInArrow(scan_partition, _MATCH_SCHEMA)


class _Item:
    """A benchmark item represented as a weighted multiset of shingles."""

    def __init__(self, row: dict, shingle_words: int):
        self.item_id = row["item_id"]
        self.words = np.array(row["words"], np.int64).view(np.uint64)
        self._shingle_words = shingle_words
        self._counts = Counter(self._shingles(self.words))
        self._holders = dict(row["common"] or ())
        self._weight = self._weight_of(self.words)

    def _shingles(self, words: np.ndarray) -> list[int]:
        return batches.hash_ngrams(words, self._shingle_words).view(np.int64).tolist()

    def _weight_of(self, words: np.ndarray) -> float:
        return sum(
            1 / self._holders.get(shingle, 1) for shingle in self._shingles(words)
        )

    def window_offsets(self) -> dict[int, set[int]]:
        """Return the start offsets of the windows to index, keyed by window size in bigrams."""
        n_bigrams = len(self.words) - 1
        offsets = defaultdict(set)
        size = max(size for size in WINDOW_SIZES if size <= n_bigrams)
        last_offset = n_bigrams - size
        offsets[size] |= {
            *range(0, last_offset, size // 2 + 1),
            last_offset // 2,
            last_offset,
        }
        half_size = max(
            (size for size in WINDOW_SIZES if 2 * size <= n_bigrams), default=0
        )
        for start in (0, n_bigrams - half_size):
            weight_ratio = (
                self._weight_of(self.words[start : start + half_size + 1])
                / self._weight
            )
            if half_size >= _LEAST_END_SIZE and weight_ratio >= _LEAST_END_SHARE:
                offsets[half_size].add(start)
        return offsets

    def best_window(self, words: np.ndarray) -> tuple[float, int]:
        """Return the similarity and start of the best item-sized window, the earliest on ties."""
        shingles = self._shingles(words)
        size = self._counts.total()
        missing = dict(self._counts)
        matched_weight = 0.0
        best = (0.0, 0)
        for end, incoming in enumerate(shingles):
            if end >= size and (outgoing := shingles[end - size]) in missing:
                missing[outgoing] += 1
                matched_weight -= (missing[outgoing] > 0) / self._holders.get(
                    outgoing, 1
                )
            if incoming in missing:
                matched_weight += (missing[incoming] > 0) / self._holders.get(
                    incoming, 1
                )
                missing[incoming] -= 1
                if (similarity := round(matched_weight / self._weight, 9)) > best[0]:
                    best = similarity, max(end - size + 1, 0)
        return best


class _ItemIndex:
    """Search index for one block of items, with one Hamming index per window size."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self._matching = matching
        self._items = [_Item(row, matching.shingle_words) for row in items.to_pylist()]
        self._item_sizes = np.array([len(item.words) for item in self._items], np.int64)
        self._short_items = defaultdict(list)
        windows = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            if len(item.words) < matching.shingle_words:
                self._short_items[item.words.tobytes()].append(item.item_id)
                continue
            bit_counts = BitCounts(batches.hash_ngrams(item.words, 2))
            for size, offsets in item.window_offsets().items():
                fingerprints = bit_counts.fingerprints(size).view(np.int64)
                windows[size] += [
                    (fingerprints[offset], item_idx, offset) for offset in offsets
                ]
        self._by_size = {}
        for size, entries in windows.items():
            fingerprints, item_indices, offsets = np.array(entries).T.copy()
            index = HammingIndex(fingerprints.view(np.uint64), matching.radius)
            self._by_size[size] = index, item_indices, offsets

    def matches(
        self, tokens: _TokenizedTexts
    ) -> Iterator[tuple[int, int | None, int, int, float]]:
        """Yield (text index, item id, first word index, last word index, similarity) per match."""
        for text_idx, item_idx, start, stop in self._candidates(tokens):
            item = self._items[item_idx]
            start = max(start, tokens.bounds[text_idx])
            stop = min(stop, tokens.bounds[text_idx + 1])
            similarity, offset = item.best_window(tokens.hashes[start:stop])
            if similarity >= self._matching.least_similarity:
                last_word = min(start + offset + len(item.words), stop) - 1
                yield text_idx, item.item_id, start + offset, last_word, similarity
        for text_idx in np.flatnonzero(
            np.diff(tokens.bounds) < self._matching.shingle_words
        ):
            start, stop = tokens.bounds[text_idx : text_idx + 2]
            for item_id in self._short_items.get(
                tokens.hashes[start:stop].tobytes(), ()
            ):
                yield text_idx, item_id, start, stop - 1, 1.0

    def _candidates(
        self, tokens: _TokenizedTexts
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item index and padded word range of each cluster of SimHash hits."""
        bigrams = batches.hash_ngrams(tokens.hashes, 2)
        hits = [np.empty((3, 0), np.int64)]
        for chunk_start in range(0, len(bigrams), _CHUNK_WORDS):
            bit_counts = BitCounts(
                bigrams[chunk_start : chunk_start + _CHUNK_WORDS + WINDOW_SIZES[-1]]
            )
            for size, (index, item_indices, offsets) in self._by_size.items():
                positions, entries = index.search(
                    bit_counts.fingerprints(size)[:_CHUNK_WORDS]
                )
                text_indices = (
                    np.searchsorted(
                        tokens.bounds, chunk_start + positions + size // 2, "right"
                    )
                    - 1
                )
                hits.append(
                    np.array(
                        [
                            text_indices,
                            item_indices[entries],
                            chunk_start + positions - offsets[entries],
                        ]
                    )
                )
        hits = np.concatenate(hits, axis=1)
        text_indices, item_indices, starts = hits[:, np.lexsort(hits[::-1])]
        sizes = self._item_sizes[item_indices]
        is_cluster_start = np.ones(len(text_indices), bool)
        is_cluster_start[1:] = (np.diff(text_indices) != 0) | (
            np.diff(item_indices) != 0
        )
        is_cluster_start[1:] |= np.diff(starts) > sizes[1:] // 2
        for lo, hi in pairwise([*np.flatnonzero(is_cluster_start), len(text_indices)]):
            margin = sizes[lo] // 4
            start = starts[lo] - margin
            stop = starts[hi - 1] + sizes[lo] + margin
            yield text_indices[lo], item_indices[lo], start, stop
