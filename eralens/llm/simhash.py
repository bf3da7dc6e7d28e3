"""SimHash of sliding windows, and multi-index search by Hamming distance (Norouzi et al., 2012)."""

import numpy as np

from eralens.llm.batches import sizes_to_offsets, concat_ranges

# Window sizes, each at most two thirds larger than the previous one. Sizes are odd to avoid ties in
# the majority vote, and small enough for a count to fit in one byte.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63, 95, 127, 191, 255)

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class BitCounts:
    """Prefix sums of each of the 64 bits over a sequence of feature hashes."""

    def __init__(self, features: np.ndarray):
        # Eight counters are packed into each uint64. Carries cancel when two rows are subtracted.
        bits = np.unpackbits(features.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        self._sums = np.zeros((len(features) + 1, 8), np.uint64)
        np.cumsum(bits, axis=0, out=self._sums[1:])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the SimHash of every sliding window of ``window_size`` features."""
        bit_counts = (self._sums[window_size:] - self._sums[:-window_size]).view(
            np.uint8
        )
        return np.packbits(bit_counts > window_size // 2).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within a Hamming radius.

    Two fingerprints within the radius differ by at most ``radius // 4`` bits in at least one of
    their four blocks. All block values within that distance are indexed up front, so a search takes
    four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            neighbors = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(neighbors, minlength=_BLOCK_VALUES).astype(np.int32)
            entries = (np.argsort(neighbors, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, counts, sizes_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and stored fingerprint index of each match; pairs may repeat."""
        matches = []
        for block, (occupied, counts, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_ids = np.flatnonzero(occupied.take(block))
            values = block[query_ids].astype(np.intp)
            sizes = counts[values]
            query_ids = np.repeat(query_ids, sizes)
            stored_ids = entries[concat_ranges(offsets[values], sizes)]
            distances = np.bitwise_count(
                queries[query_ids] ^ self._fingerprints.take(stored_ids)
            )
            within_radius = np.flatnonzero(distances <= self._radius)
            matches.append((query_ids[within_radius], stored_ids[within_radius]))
        query_ids, stored_ids = np.concatenate(matches, axis=1)
        return query_ids, stored_ids


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
