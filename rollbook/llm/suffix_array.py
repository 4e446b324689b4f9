"""Non-recursive suffix array construction by grouping suffixes on their Lyndon prefixes.

Implements Baier's algorithm ("Linear-time suffix sorting", 2016). Suffixes are initially grouped by
their first byte. Phase 1 processes the groups in descending order. When a group is reached, its
members share their longest Lyndon prefix. Each member's prefix is appended to that of its previous
smaller suffix, which moves up into a new group. Phase 2 visits the groups in ascending order and
sorts their members by the suffixes that follow their prefixes, whose ranks are already known.

Each step depends on the previous one, so NumPy cannot vectorise over a single string. Instead, many
independent strings, called lanes, are sorted in lockstep: each step processes one group from
every lane.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import (
    equal_run_offsets,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    breaks_to_offsets,
)

# Sort keys pack two positions and a count into 63 bits, which limits the input size per call.
_POSITION_BITS = 23
_COUNT_BITS = 63 - 2 * _POSITION_BITS
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def suffix_arrays(data: bytes, lane_lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all lanes, as offsets into ``data``."""
    if (
        len(data) + len(lane_lengths) > _POSITION_MASK
        or (lane_lengths >> _COUNT_BITS).any()
    ):
        raise ValueError("the lanes are too long to be sorted in one call")
    # Prefix each lane with a sentinel smaller than any byte, which also terminates the previous lane.
    lane_offsets = counts_to_offsets(lane_lengths + 1)
    is_byte = np.ones(lane_offsets[-1], bool)
    is_byte[lane_offsets[:-1]] = False
    symbols = np.zeros(lane_offsets[-1], np.int16)
    symbols[is_byte] = np.frombuffer(data, np.uint8) + np.int16(1)

    ranks = _compute_suffix_ranks(
        _LyndonGrouping(symbols, lane_offsets).run(), len(symbols)
    )
    starts = np.empty(len(symbols), np.int32)
    starts[ranks[is_byte]] = np.arange(len(data), dtype=np.int32)
    return starts[is_byte]


class _GroupBatch(NamedTuple):
    """The groups finalised in one step, one per active lane."""

    slots: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    # Number of consecutive Lyndon prefix repeats starting at each member, and where they end.
    repeats: np.ndarray
    tails: np.ndarray


class _LyndonGrouping:
    """Phase 1: group suffixes by Lyndon prefix. A group's ID is its first slot in the suffix array."""

    def __init__(self, symbols: np.ndarray, lane_offsets: np.ndarray):
        n = len(symbols)
        self._bounds = lane_offsets
        # Doubly linked list of unprocessed suffixes in text order. When a suffix is processed, none
        # remaining is greater, so its links point to its previous and next smaller suffixes.
        self._previous = np.arange(-1, n, dtype=np.int32)
        self._next = np.arange(1, n + 2, dtype=np.int32)
        self._group_of = np.empty(n, np.int32)
        self._size = np.zeros(n, np.int32)
        self._group_ending_at = np.empty(n + 1, np.int32)
        # Member lists are written at group creation and keep stale entries for members that move.
        self._listed = np.empty(2 * n, np.int32)
        self._n_listed = 0
        self._list_start = np.empty(n, np.int32)
        self._list_size = np.empty(n, np.int32)

        keys = _pack_sort_keys(
            offsets_to_segment_ids(lane_offsets), symbols, np.arange(n, dtype=np.int32)
        )
        keys.sort()
        group_offsets = equal_run_offsets(keys >> _POSITION_BITS)
        keys &= _POSITION_MASK
        self._make_groups(group_offsets[:-1], group_offsets, keys)

    def run(self) -> list[_GroupBatch]:
        """Process the groups of every lane in descending order."""
        batches = []
        lower_bounds = self._bounds[:-1] + 1
        cursors = self._bounds[1:]
        while (is_active := cursors > lower_bounds).any():
            lower_bounds = lower_bounds[is_active]
            cursors = self._group_ending_at[cursors[is_active]].astype(np.int64)
            batches.append(self._process(cursors))
        return batches

    def _process(self, groups: np.ndarray) -> _GroupBatch:
        n_entries = self._list_size[groups]
        entries = self._listed[concat_ranges(self._list_start[groups], n_entries)]
        members = entries[self._group_of.take(entries) == groups.repeat(n_entries)]
        successors = self._next.take(members)
        # Consecutive members repeat the same Lyndon word and share a parent.
        run_offsets = breaks_to_offsets(successors[:-1] != members[1:], len(members))
        lengths = run_offsets[1:] - run_offsets[:-1]
        parents = self._previous.take(members[run_offsets[:-1]])
        tails = successors[run_offsets[1:] - 1]
        self._next.put(parents, tails)
        self._previous.put(tails, parents)
        self._promote(parents, lengths)
        repeats = (run_offsets[1:].repeat(lengths) - np.arange(len(members))).astype(
            np.int32
        )
        return _GroupBatch(
            groups, self._size[groups], members, repeats, tails.repeat(lengths)
        )

    def _promote(self, parents: np.ndarray, n_children: np.ndarray) -> None:
        """Move parents into new groups at the end of their old groups, by ascending child count."""
        keys = _pack_sort_keys(self._group_of.take(parents), n_children, parents)
        keys.sort()
        parent_groups = keys >> (_POSITION_BITS + _COUNT_BITS)
        old_offsets = equal_run_offsets(parent_groups)
        new_offsets = equal_run_offsets(keys >> _POSITION_BITS)
        old_groups = parent_groups[old_offsets[:-1]]
        n_moved = old_offsets[1:] - old_offsets[:-1]
        n_remaining = self._size[old_groups] - n_moved
        self._size[old_groups] = n_remaining
        free_starts = old_groups + n_remaining
        self._group_ending_at[free_starts[n_remaining > 0]] = old_groups[
            n_remaining > 0
        ]
        self._make_groups(
            concat_ranges(free_starts, n_moved)[new_offsets[:-1]],
            new_offsets,
            keys & _POSITION_MASK,
        )

    def _make_groups(
        self, groups: np.ndarray, offsets: np.ndarray, members: np.ndarray
    ) -> None:
        sizes = offsets[1:] - offsets[:-1]
        self._group_of[members] = groups.astype(np.int32).repeat(sizes)
        self._size[groups] = self._list_size[groups] = sizes
        self._group_ending_at[groups + sizes] = groups
        self._list_start[groups] = offsets[:-1] + self._n_listed
        self._listed[self._n_listed : self._n_listed + len(members)] = members
        self._n_listed += len(members)


def _compute_suffix_ranks(batches: list[_GroupBatch], n: int) -> np.ndarray:
    """Phase 2: compute the rank of every suffix, using 0 for sentinels.

    The suffix after the repeats of a Lyndon word is smaller than the word itself, so members sort
    by ascending repeat count, with ties broken by tail rank.
    """
    ranks = np.zeros(n + 1, np.int32)
    for batch in reversed(batches):
        keys = _pack_sort_keys(
            batch.slots.repeat(batch.sizes), batch.repeats, ranks.take(batch.tails)
        )
        ranks.put(
            batch.members[keys.argsort()], concat_ranges(batch.slots, batch.sizes)
        )
    return ranks[:n]


def _pack_sort_keys(high: np.ndarray, count: np.ndarray, low: np.ndarray) -> np.ndarray:
    keys = high.astype(np.int64)
    keys <<= _COUNT_BITS
    keys |= count
    keys <<= _POSITION_BITS
    keys |= low
    return keys
