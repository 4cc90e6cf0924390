"""Task-local detection of periodic runs in a text, using the maximal pairs of its LCP-interval tree.

Two occurrences of a phrase are a *maximal pair* if different words precede them and different words follow them
(Abouelhoda, Kurtz and Ohlebusch, 2004). If they overlap, the span that they cover has their distance as a period and
cannot be extended. Every run is therefore a sufficiently close maximal pair, and none needs extending word by word.
"""

from collections.abc import Hashable, Iterator, Sequence

import numpy as np

# Start positions of an interval's suffixes, grouped by the preceding word.
_LeftContextClasses = dict[int, set[int]]
_SENTINEL_WORD = -1


def find_periodic_runs(
    words: Sequence[Hashable], min_length: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each run of at least ``min_length`` words and ``min_repeats`` periods.

    ``min_repeats`` must be at least 2. Runs are sorted by start, then period.
    """
    if len(words) < min_length:
        return []
    symbols = list(map(dict(zip(words, range(len(words)))).get, words))
    suffix_array, lcp_upper_bound = build_suffix_array(symbols)
    min_depth = min_length - min_length // min_repeats
    if lcp_upper_bound < min_depth:
        return []

    prev_symbols = [_SENTINEL_WORD, *symbols]
    periods = {}
    for depth, small, large, n_large in _iter_interval_merges(
        suffix_array, build_lcp_array(symbols, suffix_array), prev_symbols, min_depth
    ):
        distances = range(max(min_length - depth, 1), depth // (min_repeats - 1) + 1)
        for start, distance in _iter_maximal_pairs(
            small, large, n_large, prev_symbols, distances
        ):
            # Multiples of the smallest period also produce maximal pairs for the same span.
            span = start, depth + distance
            periods[span] = min(distance, periods.get(span, distance))
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def build_suffix_array(symbols: list[int]) -> tuple[list[int], int]:
    """Return the suffix array, built by prefix doubling, and an upper bound on the longest common prefix length.

    Symbols must be in ``range(len(symbols))``.
    """
    ranks, step = np.array(symbols) + 1, 1
    while True:
        keys = ranks * (len(ranks) + 1)
        keys[:-step] += ranks[step:]
        order = keys.argsort()
        keys = keys[order]
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return order.tolist(), 2 * step - 1
        ranks[order[0]], ranks[order[1:]] = 1, 1 + is_new_rank.cumsum()
        step *= 2


def build_lcp_array(symbols: list[int], suffix_array: list[int]) -> list[int]:
    """Return each suffix's LCP length with the next in sorted order, indexed by start position (Kasai et al., 2001)."""
    padded = [*symbols, _SENTINEL_WORD]
    successors = [len(symbols)] * len(symbols)
    for start, next_start in zip(suffix_array, suffix_array[1:]):
        successors[start] = next_start
    lcp_array, lcp = [], 0
    for start, successor in enumerate(successors):
        lcp = lcp - 1 if lcp and successor < len(symbols) else 0
        while padded[start + lcp] == padded[successor + lcp]:
            lcp += 1
        lcp_array.append(lcp)
    return lcp_array


def _iter_interval_merges(
    suffix_array: list[int],
    lcp_array: list[int],
    prev_symbols: list[int],
    min_depth: int,
) -> Iterator[tuple[int, _LeftContextClasses, _LeftContextClasses, int]]:
    """Traverse LCP intervals of at least ``min_depth`` bottom-up, yielding before a child merges with earlier siblings.

    Yields the depth, the smaller side, the larger side and the larger side's size. The smaller side is then merged
    into the larger, so that each suffix is moved only O(log n) times.
    """
    stack: list[tuple[int, _LeftContextClasses, int]] = []
    for start in suffix_array:
        next_depth = lcp_array[start]
        if next_depth < min_depth and not stack:
            continue
        large, n_large = {prev_symbols[start]: {start}}, 1
        while stack and stack[-1][0] >= next_depth:
            depth, small, n_small = stack.pop()
            if n_small > n_large:
                small, n_small, large, n_large = large, n_large, small, n_small
            if len(large) > 1 or small.keys() != large.keys():
                yield depth, small, large, n_large
            for symbol, starts in small.items():
                large.setdefault(symbol, starts).update(starts)
            n_large += n_small
        if next_depth >= min_depth:
            stack.append((next_depth, large, n_large))


def _iter_maximal_pairs(
    small: _LeftContextClasses,
    large: _LeftContextClasses,
    n_large: int,
    prev_symbols: list[int],
    distances: range,
) -> Iterator[tuple[int, int]]:
    """Yield (earlier start, distance) for pairs across the two sides with different left contexts, within ``distances``.

    A frequent phrase has quadratically many maximal pairs, nearly all of them far apart. When there are fewer distances
    than candidates, only the positions at those distances are probed instead of scanning every candidate.
    """
    for symbol, starts in small.items():
        should_scan = n_large - len(large.get(symbol, ())) <= 2 * len(distances)
        candidates = (
            [
                other
                for other_symbol in large.keys() - {symbol}
                for other in large[other_symbol]
            ]
            if should_scan
            else None
        )
        for start in starts:
            if not should_scan:
                positions = (
                    start + sign * distance
                    for distance in distances
                    for sign in (-1, 1)
                )
                left_maximal = (
                    other
                    for other in positions
                    if 0 <= other < len(prev_symbols) and prev_symbols[other] != symbol
                )
                candidates = [
                    other
                    for other in left_maximal
                    if other in large.get(prev_symbols[other], ())
                ]
            for other in candidates:
                if abs(start - other) in distances:
                    yield min(start, other), abs(start - other)
