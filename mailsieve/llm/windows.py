"""Executor-side helpers to segment texts so duplicate byte windows share a key, then find them with suffix arrays."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from mailsieve.llm.arrays import RollingHash, concat_ranges, runs
from mailsieve.llm.suffix_arrays import build_suffix_arrays

_WINDOWS_PER_CHUNK = 2**18
_BYTES_PER_ARRAY = 2**11
_BYTES_PER_BUILD = 2**20
_COMPARISONS_PER_CHUNK = 2**12

Symbols = bytes | np.ndarray


class SegmentBatch(NamedTuple):
    """Segments of a text. ``recurs`` flags those whose anchor occurs twice, which may contain internal duplicates."""

    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


class SegmentPart(NamedTuple):
    """A slice of a segment. If ``difference`` is None, its windows also occur in the pivot, offset by ``shift``."""

    start: int
    end: int
    difference: int | None
    shift: int


def split_at_anchors(
    text: Symbols, width: int, slack: int, hasher: RollingHash
) -> Iterator[SegmentBatch]:
    """Assign each window of ``width`` symbols to one segment of at most ``slack`` windows with the same anchor.

    Symbols are bytes or unsigned integers such as word hashes. A window's anchor is its minimizer: the smallest hash
    among its ``slack`` substrings of length ``width - slack + 1``. It depends only on the window's content, so
    identical windows fall in segments with the same anchor.
    """
    gram_size = width - slack + 1
    for offset in range(0, len(text) - width + 1, _WINDOWS_PER_CHUNK):
        symbols = np.asarray(memoryview(text))[
            offset : offset + _WINDOWS_PER_CHUNK + width - 1
        ]
        hashes = hasher.over(symbols)(
            slice(None, -gram_size), slice(gram_size, None)
        ).view(np.int64)
        anchors = _sliding_minimum(hashes, slack)
        starts, n_windows = runs(anchors)
        if n_windows.max() > slack:
            n_parts = -(-n_windows // slack)
            starts = starts.repeat(n_parts) + slack * concat_ranges(
                np.zeros_like(n_parts), n_parts
            )
            n_windows = np.diff(starts, append=len(anchors))
        anchor_recurs = np.concatenate([[False], hashes[slack:] == anchors[:-1]])
        yield SegmentBatch(
            offset + starts,
            n_windows + width - 1,
            anchors[starts],
            np.logical_or.reduceat(anchor_recurs, starts),
        )


def split_by_pivot(
    segment: Symbols, pivot: Symbols, width: int, slack: int, hasher: RollingHash
) -> Iterator[SegmentPart]:
    """Partition a segment's windows by their first mismatch with the pivot, after aligning the two on their anchors.

    The first mismatch is the nearest one before the anchor if the window covers it, otherwise the nearest one after.
    It depends only on the window and the pivot, so identical windows get the same ``difference``. A segment with a
    single anchor yields at most three parts, regardless of its length.
    """
    symbols = np.asarray(memoryview(segment))
    pivot_symbols = np.asarray(memoryview(pivot))
    pivot_anchor_pos = _find_anchor_positions(pivot_symbols, width - slack + 1, hasher)[
        0
    ]
    cursor = 0
    for anchor_pos in _find_anchor_positions(symbols, width - slack + 1, hasher):
        shift = pivot_anchor_pos - anchor_pos
        stop = min(anchor_pos, len(symbols) - width) + 1
        pivot_idx = np.arange(len(symbols)) + shift
        mismatches = np.flatnonzero(
            (symbols != pivot_symbols.take(pivot_idx, mode="clip"))
            | (pivot_idx < 0)
            | (pivot_idx >= len(pivot_symbols))
        )
        prev_mismatch = int(mismatches[mismatches < anchor_pos].max(initial=-1))
        next_mismatch = int(
            mismatches[mismatches >= anchor_pos].min(initial=len(symbols))
        )
        match_start = min(max(prev_mismatch + 1, cursor), stop)
        match_stop = min(max(next_mismatch - width + 1, match_start), stop)
        for start, end, mismatch in (
            (cursor, match_start, prev_mismatch),
            (match_start, match_stop, None),
            (match_stop, stop, next_mismatch),
        ):
            if start < end:
                difference = (
                    None
                    if mismatch is None
                    else (mismatch - anchor_pos) * 2**32
                    + int(symbols[mismatch]) % 2**32
                )
                yield SegmentPart(start, end + width - 1, difference, shift)
        cursor = stop


def find_repeated_spans(
    groups: Sequence[Sequence[bytes]], width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Find the spans covered by windows that occur more than once among the segments of a group.

    Yields arrays of segment indices (numbered across all groups), starts and ends. Small groups share a suffix array,
    and the suffix arrays of similarly sized groups are built in one batch.
    """
    n_segments = np.array([len(group) for group in groups])
    sizes = np.array([sum(map(len, group)) for group in groups])
    size_order = sizes.argsort(kind="stable")
    for group_idx in np.split(
        size_order, _chunk_boundaries(sizes[size_order], _BYTES_PER_BUILD)[1:]
    ):
        segments = [segment for i in group_idx for segment in groups[i]]
        lengths = np.array([len(segment) for segment in segments])
        offsets = lengths.cumsum() - lengths
        data = np.frombuffer(b"".join(segments), np.uint8)
        is_window_start = np.zeros(len(data), bool)
        is_window_start[concat_ranges(offsets, lengths - width + 1)] = True

        boundaries = (sizes[group_idx].cumsum() - sizes[group_idx])[
            _chunk_boundaries(sizes[group_idx], _BYTES_PER_ARRAY)
        ]
        suffix_arrays = build_suffix_arrays(np.split(data, boundaries[1:]))
        suffix_order = np.concatenate(
            [boundary + array for boundary, array in zip(boundaries, suffix_arrays)]
        )
        duplicates = _find_duplicate_windows(
            data, suffix_order[is_window_start[suffix_order]], width
        )

        segment_idx = np.searchsorted(offsets, duplicates, side="right") - 1
        run_starts, n_windows = runs(
            duplicates - np.arange(len(duplicates)) + segment_idx
        )
        global_idx = concat_ranges(
            (n_segments.cumsum() - n_segments)[group_idx], n_segments[group_idx]
        )
        starts = duplicates[run_starts] - offsets[segment_idx[run_starts]]
        yield global_idx[
            segment_idx[run_starts]
        ], starts, starts + n_windows + width - 1


def _find_anchor_positions(
    symbols: np.ndarray, gram_size: int, hasher: RollingHash
) -> list[int]:
    hashes = hasher.over(symbols)(slice(None, -gram_size), slice(gram_size, None)).view(
        np.int64
    )
    return np.flatnonzero(hashes == hashes.min()).tolist()


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while step := min(covered, window_size - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _chunk_boundaries(sizes: np.ndarray, target_size: int) -> np.ndarray:
    """Return the start indices that split consecutive items into chunks of roughly ``target_size``."""
    return runs((sizes.cumsum() - sizes) // target_size)[0]


def _find_duplicate_windows(
    data: np.ndarray, suffix_order: np.ndarray, width: int
) -> np.ndarray:
    """Return the sorted start offsets of windows that equal an adjacent window in suffix order."""
    windows = sliding_window_view(data, width)
    is_duplicate = np.zeros(len(data), bool)
    candidates = np.flatnonzero(np.diff(data[suffix_order + width - 1]) == 0)
    for offset in range(0, len(candidates), _COMPARISONS_PER_CHUNK):
        pairs = candidates[offset : offset + _COMPARISONS_PER_CHUNK]
        matches = pairs[
            (windows[suffix_order[pairs]] == windows[suffix_order[pairs + 1]]).all(
                axis=1
            )
        ]
        is_duplicate[suffix_order[matches]] = is_duplicate[
            suffix_order[matches + 1]
        ] = True
    return np.flatnonzero(is_duplicate)
