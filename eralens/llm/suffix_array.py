"""Non-recursive, linear-time suffix array construction by grouping (Baier, 2016)."""

from collections import defaultdict

import numpy as np

from eralens.llm.batches import sizes_to_offsets, find_run_starts, find_true_runs


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Suffixes are first grouped by their longest Lyndon prefix, which assigns each group a range of
    the array. Within a group, order is determined by the remainder after that prefix, which is a
    smaller suffix. A single ascending pass therefore fills each range from left to right.
    """
    group_ids, next_slot, previous_smaller, prefix_end = _build_lyndon_groups(data)
    suffixes = [len(data)] * (len(data) + 1)
    for sorted_suffix in suffixes:
        suffix = sorted_suffix - 1
        while suffix >= 0 and prefix_end[suffix] == sorted_suffix:
            group = group_ids[suffix]
            suffixes[next_slot[group]] = suffix
            next_slot[group] += 1
            suffix = previous_smaller[suffix]
    return np.array(suffixes[1:], np.int64)


def _build_lyndon_groups(
    data: bytes,
) -> tuple[list[int], dict[int, int], list[int], list[int]]:
    """Return suffix group ids, each group's first slot, and the previous and next smaller suffixes.

    Suffixes are initially grouped by first byte, and groups are finalized in descending order. Each
    finalized prefix is appended to the prefix of its previous smaller suffix, which then moves to a
    new group directly above its old one. Position -1 means there is no smaller suffix.
    """
    size, sentinel_group = len(data), 256
    group_ids = [*data, sentinel_group]
    members = [[] for _ in range(sentinel_group + 1)]
    for suffix, byte in enumerate(data):
        members[byte].append(suffix)
    previous_smaller = list(range(-1, size))
    prefix_end = list(range(1, size + 2))
    subgroups = defaultdict(list)
    first_slot = {}
    free_slots = size + 1
    pending = [byte for byte in range(sentinel_group) if members[byte]]
    while pending:
        group = pending[-1]
        if group in subgroups:
            pending += reversed(subgroups.pop(group))
            continue
        pending.pop()
        successors = {}
        for suffix in members[group]:
            if group_ids[suffix] != group:
                continue
            free_slots -= 1
            parent = previous_smaller[suffix]
            end = prefix_end[suffix]
            prefix_end[parent], previous_smaller[end] = end, parent
            old_group = group_ids[parent]
            if old_group in successors:
                new_group = successors[old_group]
                members[new_group].append(parent)
            else:
                new_group = successors[old_group] = len(members)
                members.append([parent])
                subgroups[old_group].append(new_group)
            group_ids[parent] = new_group
        first_slot[group], members[group] = free_slots, None
    return group_ids, first_slot, previous_smaller, prefix_end


def find_duplicate_spans(
    passages: list[bytes], ranks: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find substrings of ``min_length`` bytes that also occur in a passage with a smaller rank.

    Returns the passage index, start and end of each span, in that order. Spans may overlap.
    """
    data = b"".join(passages)
    sizes = [len(passage) for passage in passages]
    offsets = sizes_to_offsets(sizes)
    passage_by_byte = np.repeat(np.arange(len(passages)), sizes)
    suffixes = build_suffix_array(data)
    suffixes = suffixes[suffixes + min_length <= offsets[passage_by_byte[suffixes] + 1]]
    substrings = np.ndarray(
        len(data) - min_length + 1, f"S{min_length}", data, strides=(1,)
    )
    run_starts = find_run_starts(substrings[suffixes])
    suffix_ranks = ranks[passage_by_byte[suffixes]]
    min_ranks = np.repeat(
        np.minimum.reduceat(suffix_ranks, run_starts),
        np.diff(run_starts, append=len(suffixes)),
    )
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes[suffix_ranks > min_ranks]] = True
    starts, stops = find_true_runs(is_duplicate)
    passage_ids = passage_by_byte[starts]
    return (
        passage_ids,
        starts - offsets[passage_ids],
        stops - 1 + min_length - offsets[passage_ids],
    )
