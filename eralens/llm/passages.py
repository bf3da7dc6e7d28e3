"""Partition a corpus into small groups of passages so that identical byte windows share a group.

Identical windows have the same minimizer, the substring with the smallest hash. The corpus is
hash-partitioned into blocks, and each block reports its distinct minimizers. A minimizer that occurs
more than once is assigned an anchor: the first block and cell that contain it. Consecutive windows
with the same anchor form a passage. A window with a unique minimizer cannot be a duplicate and is
dropped.

A frequent minimizer would cause skew by grouping many different contexts under one anchor. Its
windows are therefore reported again, keyed by their full hash. This bounds the number of distinct
passages per anchor for any corpus. Hash collisions only add candidates; they never hide a duplicate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from eralens.llm.batches import (
    HASH_MULTIPLIER,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from eralens.plans.limits import ConfigurableLimit

# Approximate maximum bytes of text that a task holds at a time.
BLOCK_BYTES = ConfigurableLimit("spark.eralens.llm.blockBytes", 2 << 20)

_PIECE_BYTES = 128 << 10
_CELL_BYTES = 512
_BLOCKS_PER_BUCKET = 4
_CHUNK_BITS = 15
_FREQUENT_KEY_THRESHOLD = 255

# Sentinel anchors for keys that are unique or too frequent.
_LONE, _FREQUENT = -1, -2

_PIECES_SCHEMA = "doc_id long, row_key binary, offset long, piece binary"
_KEY_REPORTS_SCHEMA = (
    "bucket long, block long, keys binary, cells binary, counts binary"
)
_KEY_ANCHORS_SCHEMA = "asker long, bucket long, keys binary, anchors binary"
_PASSAGES_SCHEMA = (
    "doc_id long, row_key binary, start long, anchor long, passage binary"
)


def compute_block_count(docs: DataFrame) -> int:
    """Return the number of blocks to partition the ``text`` column into."""
    spark = docs.sparkSession
    byte_count = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(byte_count / BLOCK_BYTES.of(spark)),
        spark.sparkContext.defaultParallelism,
    )


def find_candidate_passages(
    docs: DataFrame, window_bytes: int, num_blocks: int
) -> DataFrame:
    """Return candidate duplicates as ``doc_id``, ``row_key``, ``start``, ``anchor`` and ``passage``.

    Every occurrence of a duplicated window of ``window_bytes`` bytes falls within a passage, and all
    occurrences share an anchor. The three passes over the blocks reuse one shuffle of the texts.
    """
    layout = _Layout(window_bytes, math.ceil(num_blocks / _BLOCKS_PER_BUCKET))

    def report_minimizers(pieces: pa.Table) -> pa.Table:
        block = _Block(pieces, layout)
        return block.report(block.keys, block.starts)

    def report_windows(pieces: pa.Table, key_anchors: pa.Table) -> pa.Table:
        block = _Block(pieces, layout)
        starts, keys = block.frequent_windows(_lookup_anchors(block.keys, key_anchors))
        return block.report(keys, starts)

    def extract_passages(pieces: pa.Table, key_anchors: pa.Table) -> pa.Table:
        return _Block(pieces, layout).passages(key_anchors)

    by_block = (
        docs.select("doc_id", "row_key", col("text").cast("binary"))
        .mapInArrow(lambda batches: _pieces(batches, window_bytes), _PIECES_SCHEMA)
        .withColumn("block", pmod(xxhash64("row_key", "offset"), lit(num_blocks)))
        .groupBy("block")
    )
    minimizer_anchors = _resolve_duplicate_key_anchors(
        by_block.applyInArrow(report_minimizers, _KEY_REPORTS_SCHEMA),
        _FREQUENT_KEY_THRESHOLD,
    )
    window_reports = by_block.cogroup(minimizer_anchors.groupBy("asker")).applyInArrow(
        report_windows, _KEY_REPORTS_SCHEMA
    )
    key_anchors = minimizer_anchors.unionByName(
        _resolve_duplicate_key_anchors(window_reports, math.inf)
    )
    return by_block.cogroup(key_anchors.groupBy("asker")).applyInArrow(
        extract_passages, _PASSAGES_SCHEMA
    )


def _pieces(
    batches: Iterator[pa.RecordBatch], window_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each batch and split long texts so each window falls in one piece."""
    for batch in batches:
        unique_indices = pc.index_in(
            pc.unique(batch["row_key"]), batch["row_key"]
        ).to_numpy()
        window_counts = (
            pc.binary_length(batch["text"]).to_numpy()[unique_indices]
            - window_bytes
            + 1
        )
        piece_counts = np.maximum(-(-window_counts // _PIECE_BYTES), 0)
        row_indices = np.repeat(unique_indices, piece_counts)
        offsets = _PIECE_BYTES * concat_ranges(
            np.zeros(len(piece_counts), np.int64), piece_counts
        )
        texts, size = batch["text"], _PIECE_BYTES + window_bytes - 1
        pieces = [
            memoryview(texts[row_index].as_buffer())[offset : offset + size]
            for row_index, offset in zip(row_indices.tolist(), offsets.tolist())
        ]
        yield (
            batch.select(["doc_id", "row_key"])
            .take(row_indices)
            .append_column("offset", pa.array(offsets))
            .append_column("piece", pa.array(pieces, pa.binary()))
        )


@dataclass(frozen=True)
class _Layout:
    length: int
    buckets: int

    @property
    def minimizer_bytes(self) -> int:
        return 8 * max(self.length // 16, 1)


class _Block:
    """A block's concatenated pieces. Windows from ``starts[i]`` to ``stops[i]`` share ``keys[i]``."""

    def __init__(self, pieces: pa.Table, layout: _Layout):
        # Sort deterministically so that a retried task produces the same anchors.
        self._pieces = pieces.sort_by(
            [("row_key", "ascending"), ("offset", "ascending")]
        )
        self._layout = layout
        texts = self._pieces["piece"].to_pylist()
        self._data = b"".join(texts)
        self._bounds = sizes_to_offsets([len(text) for text in texts])
        self._eights = sliding_uint64(self._data)

        positions = self._minimizer_positions()
        overlap = layout.length - 1
        positions[
            concat_ranges(self._bounds[1:] - overlap, np.full(len(texts), overlap))
        ] = -1
        starts = find_run_starts(positions)
        stops = np.append(starts[1:], len(positions))
        is_valid = positions[starts] >= 0
        self.starts = starts[is_valid]
        self.stops = stops[is_valid]
        self.keys = self._keys_at(positions[self.starts], layout.minimizer_bytes) & ~1

    def _minimizer_positions(self) -> np.ndarray:
        """Return the start offset of each window's minimizer, choosing the leftmost on ties."""
        minimizer_bytes = self._layout.minimizer_bytes
        window_bytes = self._layout.length
        num_candidates = window_bytes - minimizer_bytes + 1
        chunk_size = 1 << _CHUNK_BITS
        position_mask = np.uint64((1 << (chunk_size + window_bytes).bit_length()) - 1)
        positions = np.zeros(len(self._data), np.int32)
        for start in range(0, len(self._data) - window_bytes + 1, chunk_size):
            chunk = self._eights[start : start + chunk_size + window_bytes - 8].copy()
            count = len(chunk) - minimizer_bytes + 8
            hashes = np.zeros(count, np.uint64)
            for shift in range(0, minimizer_bytes, 8):
                hashes += chunk[shift : shift + count]
                hashes *= HASH_MULTIPLIER
            hashes &= ~position_mask
            hashes |= np.arange(count, dtype=np.uint64)
            covered = 1
            while covered < num_candidates:
                step = min(covered, num_candidates - covered)
                hashes = np.minimum(hashes[:-step], hashes[step:])
                covered = covered + step
            hashes = hashes[: len(positions) - start]
            positions[start : start + len(hashes)] = (hashes & position_mask) + start
        return positions

    def _keys_at(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hash substrings of ``size`` bytes to keys: a bucket id followed by 32 hash bits."""
        hashes = np.zeros(len(starts), np.uint64)
        for shift in [*range(0, size - 8, 8), size - 8]:
            hashes = mix64(hashes ^ self._eights[starts + shift])
        return (hashes % np.uint64(self._layout.buckets << 32)).view(np.int64)

    def frequent_windows(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and keys of windows with frequent minimizers.

        These keys are odd, which distinguishes them from the even minimizer keys.
        """
        is_frequent = anchors == _FREQUENT
        starts = concat_ranges(
            self.starts[is_frequent], (self.stops - self.starts)[is_frequent]
        )
        return starts, self._keys_at(starts, self._layout.length) | 1

    def report(self, keys: np.ndarray, starts: np.ndarray) -> pa.Table:
        """Return one row per bucket with the distinct keys, their first cells and their counts."""
        keys, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        bucket_starts = find_run_starts(keys >> 32)
        return pa.table(
            {
                "bucket": keys[bucket_starts] >> 32,
                "block": np.full(len(bucket_starts), self._pieces["block"][0].as_py()),
                "keys": _pack_binary(keys.astype(np.uint32), bucket_starts),
                "cells": _pack_binary(
                    (starts[first_indices] // _CELL_BYTES).astype(np.uint16),
                    bucket_starts,
                ),
                "counts": _pack_binary(
                    np.minimum(counts, _FREQUENT_KEY_THRESHOLD).astype(np.uint8),
                    bucket_starts,
                ),
            }
        )

    def passages(self, key_anchors: pa.Table) -> pa.Table:
        """Return one row per run of consecutive windows with the same anchor."""
        anchors = _lookup_anchors(self.keys, key_anchors)
        frequent_starts, keys = self.frequent_windows(anchors)
        has_anchor = anchors >= 0
        counts = self.stops - self.starts
        window_anchors = np.full(len(self._data), _LONE)
        window_anchors[concat_ranges(self.starts[has_anchor], counts[has_anchor])] = (
            np.repeat(anchors[has_anchor], counts[has_anchor])
        )
        window_anchors[frequent_starts] = _lookup_anchors(keys, key_anchors)
        run_starts = find_run_starts(window_anchors)
        runs = np.flatnonzero(window_anchors[run_starts] >= 0)
        starts = run_starts[runs]
        ends = run_starts[runs + 1] + self._layout.length - 1
        piece_indices = np.searchsorted(self._bounds, starts, "right") - 1
        shifts = self._pieces["offset"].to_numpy() - self._bounds[:-1]
        texts = [
            self._data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return (
            self._pieces.select(["doc_id", "row_key"])
            .take(piece_indices)
            .append_column("start", pa.array(starts + shifts[piece_indices]))
            .append_column("anchor", pa.array(window_anchors[starts]))
            .append_column("passage", pa.array(texts, pa.binary()))
        )


def _resolve_duplicate_key_anchors(
    reports: DataFrame, frequency_threshold: float
) -> DataFrame:
    """Return, for each block, the anchors of its keys that occur more than once in the corpus."""

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        keys, sizes = _unpack_binary(bucket["keys"], np.uint32)
        blocks = np.repeat(bucket["block"].to_numpy(), sizes)
        locations = blocks << 16 | _unpack_binary(bucket["cells"], np.uint16)[0]
        counts = _unpack_binary(bucket["counts"], np.uint8)[0]
        order = np.argsort(keys)
        key_starts = find_run_starts(keys[order])
        totals = np.add.reduceat(counts[order], key_starts, dtype=np.int64)
        anchor_by_key = np.minimum.reduceat(locations[order], key_starts)
        anchor_by_key[totals == 1], anchor_by_key[totals >= frequency_threshold] = (
            _LONE,
            _FREQUENT,
        )
        anchors = np.empty_like(locations)
        anchors[order] = np.repeat(
            anchor_by_key, np.diff(key_starts, append=len(order))
        )
        duplicate_indices = np.flatnonzero(anchors != _LONE)
        block_starts = find_run_starts(blocks[duplicate_indices])
        return pa.table(
            {
                "asker": blocks[duplicate_indices[block_starts]],
                "bucket": np.full(len(block_starts), bucket["bucket"][0].as_py()),
                "keys": _pack_binary(keys[duplicate_indices], block_starts),
                "anchors": _pack_binary(anchors[duplicate_indices], block_starts),
            }
        )

    return reports.groupBy("bucket").applyInArrow(resolve_bucket, _KEY_ANCHORS_SCHEMA)


def _lookup_anchors(keys: np.ndarray, key_anchors: pa.Table) -> np.ndarray:
    known_keys, sizes = _unpack_binary(key_anchors["keys"], np.uint32)
    known_keys = np.repeat(key_anchors["bucket"].to_numpy(), sizes) << 32 | known_keys
    anchors = pa.array(_unpack_binary(key_anchors["anchors"], np.int64)[0])
    return (
        anchors.take(pc.index_in(keys, pa.array(known_keys)))
        .fill_null(_LONE)
        .to_numpy()
    )


def _pack_binary(values: np.ndarray, group_starts: np.ndarray) -> pa.Array:
    """Pack each group of values into one binary value, a tenth of the size of separate rows."""
    offsets = (np.append(group_starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(group_starts), buffers)


def _unpack_binary(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array and the number of values in each row."""
    values = np.frombuffer(b"".join(packed.to_pylist()), dtype)
    return values, pc.binary_length(packed).to_numpy() // values.itemsize
