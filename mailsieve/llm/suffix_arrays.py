"""Executor-side, non-recursive suffix array construction that groups suffixes by their Lyndon prefixes.

Follows Baier, "Linear-time suffix sorting: a new approach for suffix array construction" (2016). The steps for a
single text are sequential, so the implementation vectorizes across texts: each step processes the highest remaining
group of every text in a few array operations. The paper distributes a group's members into buckets; this version
sorts them instead, which is faster in NumPy.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from mailsieve.llm.arrays import concat_ranges, runs


class _GroupingStep(NamedTuple):
    """The groups finalized in one step, with the sort keys that order the members within each group."""

    members: np.ndarray
    slots: np.ndarray
    tiers: np.ndarray
    sequels: np.ndarray


def build_suffix_arrays(texts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the suffix array of each byte array: the start offsets of its suffixes in lexicographic order."""
    # Each text is preceded by a sentinel, which sorts before every suffix and also terminates the previous text.
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    steps = _group_by_lyndon_prefix(_SuffixGroups(texts, bounds), bounds)
    suffix_array = _sort_within_groups(steps, int(bounds[-1]))
    return [
        suffix_array[start + 1 : stop] - (start + 1)
        for start, stop in zip(bounds, bounds[1:])
    ]


class _SuffixGroups:
    """Groups of suffixes, each identified by its first slot in the suffix array. Initially grouped by first byte."""

    def __init__(self, texts: Sequence[np.ndarray], bounds: np.ndarray):
        size = int(bounds[-1])
        self.of = np.empty(size, np.int32)
        self.ending_at = np.empty(size + 1, np.int32)
        # Per group: the end of its slot range, and the offset and length of its member list in the pool.
        self._end, self._list_start, self._list_length = np.empty((size, 3), np.int32).T
        self._pool = np.empty(2 * size, np.int32)
        self._n_pooled = 0
        for offset, text in zip(bounds, texts):
            symbols = np.append(np.int16(-1), text)
            order = symbols.argsort(kind="stable")
            starts, sizes = runs(symbols[order])
            self._create(offset + starts, sizes, offset + order, starts)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the sorted members of ``group_ids``, which must be ascending and belong to different texts.

        Member lists retain stale entries for suffixes that moved to another group, so those are filtered out.
        """
        lengths = self._list_length[group_ids]
        candidates = self._pool[
            concat_ranges(self._list_start[group_ids], lengths)
        ].astype(np.intp)
        return candidates[self.of[candidates] == group_ids.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, counts: np.ndarray) -> None:
        """Move suffixes into new groups directly above their current ones, ordered by ascending count."""
        keys = self.of[suffixes].astype(np.int64) << 32 | counts
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts, sizes = runs(keys)
        old_ids = keys[starts] >> 32
        first_subgroups, n_subgroups = runs(old_ids)
        stops = (starts + sizes)[first_subgroups + n_subgroups - 1].repeat(n_subgroups)
        new_ids = self._end[old_ids] - (stops - starts)
        shrunk_idx = first_subgroups[
            new_ids[first_subgroups] > old_ids[first_subgroups]
        ]
        self._end[old_ids[shrunk_idx]], self.ending_at[new_ids[shrunk_idx]] = (
            new_ids[shrunk_idx],
            old_ids[shrunk_idx],
        )
        self._create(new_ids, sizes, suffixes[order], starts)

    def _create(
        self,
        group_ids: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
    ) -> None:
        ends = group_ids + sizes
        self.of[members] = group_ids.repeat(sizes)
        self._end[group_ids], self.ending_at[ends] = ends, group_ids
        self._list_start[group_ids], self._list_length[group_ids] = (
            self._n_pooled + starts,
            sizes,
        )
        self._pool[self._n_pooled : self._n_pooled + len(members)] = members
        self._n_pooled += len(members)


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, bounds: np.ndarray
) -> list[_GroupingStep]:
    """Finalize groups in descending order, propagating each group's prefix to its members' previous smaller suffixes.

    Unprocessed suffixes form a doubly linked list. All larger suffixes have been unlinked by the time a group is
    processed, so the previous smaller suffix of a run of adjacent members is the run's predecessor in the list.
    """
    prev_links = np.arange(-1, bounds[-1], dtype=np.int32)
    next_links = np.arange(1, bounds[-1] + 1, dtype=np.int32)
    lower_bounds = bounds[:-1] + 1
    upper_bounds = bounds[1:]
    steps = []
    while (is_active := upper_bounds > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        upper_bounds = upper_bounds[is_active]
        group_ids = groups.ending_at[upper_bounds].astype(np.intp)
        members = groups.members(group_ids)
        sizes = upper_bounds - group_ids

        is_run_boundary = np.ones(len(members) + 1, bool)
        is_run_boundary[1:-1] = next_links[members[:-1]] != members[1:]
        run_bounds = is_run_boundary.nonzero()[0]
        run_ends = run_bounds[1:] - 1
        run_lengths = run_bounds[1:] - run_bounds[:-1]
        predecessors = prev_links[members[run_bounds[:-1]]].astype(np.intp)
        successors = next_links[members[run_ends]]
        next_links[predecessors], prev_links[successors] = successors, predecessors
        groups.promote(predecessors, run_lengths)

        repeat_keys = (
            group_ids.repeat(sizes)
            + run_ends.repeat(run_lengths)
            - np.arange(len(members))
        )
        fields = (
            members,
            concat_ranges(group_ids, sizes),
            repeat_keys,
            successors.repeat(run_lengths),
        )
        steps.append(_GroupingStep(*[field.astype(np.int32) for field in fields]))
        upper_bounds = group_ids
    return steps


def _sort_within_groups(steps: list[_GroupingStep], size: int) -> np.ndarray:
    """Sort the members of each group, processing groups in ascending order.

    Each member consists of repeats of its group's prefix followed by a successor suffix from a lower group, which is
    already ranked. Members are sorted by repeat count, then by the successor's rank.
    """
    ranks = np.zeros(size + 1, np.int32)
    suffix_array = np.zeros(size, np.int32)
    for members, slots, repeat_keys, successors in reversed(steps):
        sorted_members = members[
            (repeat_keys.astype(np.int64) << 32 | ranks[successors]).argsort()
        ]
        ranks[sorted_members], suffix_array[slots] = slots, sorted_members
    return suffix_array
