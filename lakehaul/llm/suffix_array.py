"""Suffix array construction with GSACA: Baier, "Linear-time Suffix Sorting" (2016).

A suffix's Lyndon prefix extends to the next smaller suffix. Phase one sorts suffixes into groups
with equal Lyndon prefixes, from the highest group to the lowest. Phase two induces the order within
each group from the suffixes that follow those prefixes. No recursion or alphabet renaming is needed.

Both phases are sequential within a text, so each task vectorises them across thousands of short
texts: every NumPy call advances all texts by one step.
"""

import numpy as np

from lakehaul.llm.arrays import offsets_to_run_ids, concat_ranges, run_offsets
from lakehaul.llm.texts import Texts

# Group id for the sentinels between texts and for suffixes already in their final position.
_NO_GROUP = -1


def suffix_arrays(texts: Texts) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in ``texts.data``."""
    # Internal positions include a sentinel before and after every text.
    sentinels = texts.offsets + np.arange(len(texts) + 1)
    groups = _SuffixGroups(texts, sentinels)
    previous_smaller = _group_by_lyndon_prefix(groups, texts.offsets)
    order = _induce_suffix_order(groups.of, previous_smaller, sentinels, texts.offsets)
    return order - offsets_to_run_ids(texts.offsets) - 1


class _SuffixGroups:
    """An ordered partition of the suffixes, initially grouped by first byte.

    Each group occupies a range of suffix array slots, and its id is the index of its first slot.
    """

    def __init__(self, texts: Texts, sentinels: np.ndarray) -> None:
        num_slots = len(texts.data)
        self.of = np.full(sentinels[-1] + 1, _NO_GROUP)
        self.ending_at = np.zeros(num_slots + 1, np.int64)
        self._size = np.zeros(num_slots, np.int32)
        # Member lists are written once, in text order, at group creation, so entries may become stale.
        self._list_start = np.zeros(num_slots, np.int32)
        self._list_length = np.zeros(num_slots, np.int32)
        self._lists = np.zeros(2 * num_slots, np.int64)
        self._listed = 0

        sort_keys = offsets_to_run_ids(texts.offsets) << 8 | texts.data
        order = np.argsort(sort_keys, kind="stable")
        runs = run_offsets(sort_keys[order])
        self._make(
            runs[:-1], concat_ranges(sentinels[:-1] + 1, texts.lengths)[order], runs
        )

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in the given groups, in text order within each group."""
        lengths = self._list_length[groups]
        candidates = self._lists[concat_ranges(self._list_start[groups], lengths)]
        return candidates[self.of[candidates] == np.repeat(groups, lengths)]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes to new groups just above their current one, in ascending ``repeat_counts`` order."""
        order = np.argsort(self.of[suffixes] << 32 | repeat_counts, kind="stable")
        suffixes = suffixes[order]
        repeat_counts = repeat_counts[order]
        old_groups = self.of[suffixes]
        source_runs = run_offsets(old_groups)
        runs = run_offsets(old_groups, repeat_counts)
        source_groups = old_groups[source_runs[:-1]]
        num_moved = np.diff(source_runs)
        self._size[source_groups] = num_remaining = (
            self._size[source_groups] - num_moved
        )
        ends = source_groups + num_remaining
        self.ending_at[ends[num_remaining > 0]] = source_groups[num_remaining > 0]
        self._make(concat_ranges(ends, num_moved)[runs[:-1]], suffixes, runs)

    def _make(self, groups: np.ndarray, suffixes: np.ndarray, runs: np.ndarray) -> None:
        sizes = np.diff(runs)
        self.of[suffixes] = np.repeat(groups, sizes)
        self.ending_at[groups + sizes] = groups
        self._size[groups] = self._list_length[groups] = sizes
        self._list_start[groups] = self._listed + runs[:-1]
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def _group_by_lyndon_prefix(groups: _SuffixGroups, offsets: np.ndarray) -> np.ndarray:
    """Refine ``groups`` in descending order and return each suffix's previous smaller suffix.

    Unprocessed suffixes form a doubly linked list. Members of the highest group are larger than all
    other entries, so the predecessor of a run of members is their previous smaller suffix. The run
    extends that suffix's Lyndon prefix, which promotes it above the rest of its group.
    """
    prev_ptr = np.arange(len(groups.of)) - 1
    next_ptr = np.arange(len(groups.of)) + 1
    lowest, highest = offsets[:-1], offsets[1:]
    while (active := highest > lowest).any():
        lowest = lowest[active]
        highest = groups.ending_at[highest[active]]
        members = groups.members(highest)
        predecessors = prev_ptr[members]
        runs = np.flatnonzero(
            np.concatenate([[True], predecessors[1:] != members[:-1], [True]])
        )
        run_prev = predecessors[runs[:-1]]
        run_next = next_ptr[members[runs[1:] - 1]]
        run_lengths = np.diff(runs)
        prev_ptr[members] = np.repeat(run_prev, run_lengths)
        next_ptr[run_prev], prev_ptr[run_next] = run_next, run_prev
        in_text = groups.of[run_prev] != _NO_GROUP
        groups.promote(run_prev[in_text], run_lengths[in_text])
    return prev_ptr


def _induce_suffix_order(
    group_ids: np.ndarray,
    previous_smaller: np.ndarray,
    sentinels: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Fill each group's slots by scanning the sorted part of the suffix array from left to right.

    The suffixes whose Lyndon prefix ends just before the scanned suffix form one chain of
    previous-smaller pointers, and each is the smallest unplaced suffix in its group.
    """
    order = np.zeros(offsets[-1], np.int64)
    free_slot = np.arange(offsets[-1])
    current = sentinels[1:] - 1
    scan_pos = offsets[:-1].copy()
    end = offsets[1:]
    while len(current):
        chain_ended = group_ids[current] == _NO_GROUP
        if not (active := ~chain_ended | (scan_pos < end)).all():
            current = current[active]
            scan_pos = scan_pos[active]
            end = end[active]
            chain_ended = chain_ended[active]
        current[chain_ended] = order[scan_pos[chain_ended]] - 1
        scan_pos += chain_ended
        groups = group_ids[current]
        unplaced = np.flatnonzero(groups != _NO_GROUP)
        suffixes = current[unplaced]
        groups = groups[unplaced]
        slots = free_slot[groups]
        order[slots], free_slot[groups] = suffixes, slots + 1
        group_ids[suffixes], current[unplaced] = _NO_GROUP, previous_smaller[suffixes]
    return order
