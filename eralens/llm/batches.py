"""NumPy helpers for tasks that process Arrow batches of text."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 256 << 10

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def chunk_by_size(sizes: Sequence[int], target_size: int) -> Iterator[tuple[int, int]]:
    """Group consecutive items into index ranges totaling about ``target_size``. No item is split."""
    return pairwise(
        [
            *find_run_starts(sizes_to_offsets(sizes)[:-1] // target_size).tolist(),
            len(sizes),
        ]
    )


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``SLICE_BYTES`` of ``text`` each. Long texts are not split."""
    for batch in batches:
        for start, stop in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)


def to_list_array(values: np.ndarray | pa.Array, sizes: Sequence[int]) -> pa.ListArray:
    """Group a flat array into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + HASH_MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]`` span. Spans can have any length."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, counts)
        offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tail_blocks = windows[starts[span_ids] + offsets]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        tail_blocks = mix64(mix64(tail_blocks) + offsets.view(np.uint64))
        hashes[long_spans] += np.add.reduceat(
            tail_blocks, sizes_to_offsets(counts)[:-1]
        )
    return mix64(hashes)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a hash of each window of ``n`` consecutive word hashes."""
    ngram_count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:ngram_count].copy()
    for offset in range(1, n):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + ngram_count]
    return mix64(ngram_hashes)
