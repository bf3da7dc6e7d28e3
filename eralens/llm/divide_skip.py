"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008) over the sets in a single task."""

import math
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from eralens.llm.batches import mix64, sizes_to_offsets, concat_ranges, find_run_starts

# The paper's coefficient for splitting posting lists into long and short lists.
_MU = 0.0085
_PROBE_BATCH_SIZE = 1 << 18


class InvertedIndex:
    """Map each element to a posting list of the ids (input positions) of the sets containing it.

    Near-duplicate sets appear in mostly the same posting lists, so identical lists are stored once
    with a weight. Lists are encoded as run boundaries: ``[2, 5, 7, 8]`` encodes ids 2, 3, 4 and 7.
    """

    def __init__(self, sets: list[np.ndarray]):
        self._stride = len(sets) + 1
        list_ids, set_ids, self._weights = _deduplicate_posting_lists(sets)
        self._lengths = np.bincount(list_ids)
        splits = sizes_to_offsets(np.bincount(set_ids, minlength=len(sets)))[1:-1]
        self._lists_of = np.split(
            list_ids[np.lexsort((-self._lengths[list_ids], set_ids))], splits
        )

        keys = list_ids * self._stride + set_ids
        run_starts = find_run_starts(keys - np.arange(len(keys)))
        run_ends = np.append(run_starts[1:], len(keys)) - 1
        self._all_borders = np.column_stack(
            (keys[run_starts], keys[run_ends] + 1)
        ).ravel()
        boundaries = (self._all_borders % self._stride).tolist()
        offsets = sizes_to_offsets(2 * np.bincount(list_ids[run_starts])).tolist()
        self._borders = [boundaries[start:stop] for start, stop in pairwise(offsets)]

    def search(
        self, set_id: int, min_overlap: int, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlaps of sets sharing at least ``min_overlap`` elements with ``set_id``.

        ``mask`` selects the candidate sets. Ids beyond the end of the mask are excluded.
        """
        list_ids = self._lists_of[set_id]
        cumulative_weights = sizes_to_offsets(self._weights[list_ids])
        max_long_weight = min(
            min_overlap - 1,
            min_overlap / (_MU * math.log2(self._lengths[list_ids[0]]) + 1),
        )
        n_long = np.searchsorted(cumulative_weights, max_long_weight, "right") - 1
        long_lists = list_ids[:n_long]
        short_lists = list_ids[n_long:]

        runs = _merge_skip(
            [self._borders[list_id] for list_id in short_lists.tolist()],
            self._weights[short_lists].tolist(),
            min_overlap - int(cumulative_weights[n_long]),
            len(mask),
        )
        starts, stops, counts = np.array(list(runs), np.int64).reshape(-1, 3).T
        candidates = concat_ranges(starts, stops - starts)
        overlaps = np.repeat(counts, stops - starts)
        candidates, overlaps = candidates[mask[candidates]], overlaps[mask[candidates]]
        overlaps += self._probe(long_lists, candidates)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def _probe(self, list_ids: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Sum the weights of the given posting lists that contain each set, using binary search."""
        overlaps = np.zeros(len(set_ids), np.int64)
        batch_size = _PROBE_BATCH_SIZE // (len(set_ids) + 1) + 1
        for start in range(0, len(list_ids), batch_size):
            batch = list_ids[start : start + batch_size]
            keys = batch[:, None] * self._stride + set_ids
            overlaps += self._weights[batch] @ (
                np.searchsorted(self._all_borders, keys, "right") & 1
            )
        return overlaps


def _deduplicate_posting_lists(
    sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the postings' list ids and set ids, sorted in that order, and each list's weight.

    The weight is the number of elements that have that same posting list.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    starts = find_run_starts(elements[order])
    list_hashes = np.add.reduceat(mix64(set_ids.view(np.uint64)), starts)
    _, unique_indices, weights = np.unique(
        list_hashes, return_index=True, return_counts=True
    )
    lengths = np.diff(starts, append=len(set_ids))[unique_indices]
    list_ids = np.repeat(np.arange(len(unique_indices)), lengths)
    return list_ids, set_ids[concat_ranges(starts[unique_indices], lengths)], weights


def _merge_skip(
    boundaries: list[list[int]], weights: list[int], min_weight: int, stop: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, stop, weight)`` runs of ids below ``stop`` whose lists reach ``min_weight``.

    The heap holds the next run boundary of each posting list. Boundaries are popped until their
    lists could supply the missing weight, and those lists then skip to the last boundary popped.
    """
    heap = [(bounds[0], list_idx) for list_idx, bounds in enumerate(boundaries)]
    heapify(heap)
    in_run = [0] * len(boundaries)
    position = weight = 0
    while heap:
        target = heap[0][0]
        if weight >= min_weight:
            yield position, min(target, stop), weight
        popped, max_weight = [], weight
        while heap and (max_weight < min_weight or heap[0][0] == target):
            target, list_idx = heappop(heap)
            popped.append(list_idx)
            if not in_run[list_idx]:
                max_weight += weights[list_idx]
        if max_weight < min_weight or target >= stop:
            return
        for list_idx in popped:
            bounds = boundaries[list_idx]
            cursor = bisect_right(bounds, target)
            weight += (cursor % 2 - in_run[list_idx]) * weights[list_idx]
            in_run[list_idx] = cursor % 2
            if cursor < len(bounds):
                heappush(heap, (bounds[cursor], list_idx))
        position = target
