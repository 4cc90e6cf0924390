"""Bin-pack document pieces into training sequences, using large-item matching followed by best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is planned on the length histogram, which has at most
``capacity`` entries regardless of corpus size. The plan is global, so no packing efficiency is lost at partition
boundaries. Each piece is then assigned a slot based on its rank when sorted by length.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from mailsieve.errors import InputError
from mailsieve.llm.joins import unwrap_rows
from mailsieve.operators.ordering import number_rows
from mailsieve.runtime import create_small_dataframe
from mailsieve.storage import materialize


class Placement(NamedTuple):
    """Assignment of ``per_bin`` equal-length pieces to each of ``n_bins`` consecutive bins, starting at ``offset``."""

    length: int
    first_bin: int
    n_bins: int
    per_bin: int
    offset: int


def pack_pieces(
    pieces: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to rows with a ``length`` from 1 to ``capacity``.

    Pieces of equal length are assigned in ``order_by`` order, nulls first. Duplicate rows are packed separately, and
    empty input returns an empty result. Existing columns with the two output names are overwritten; all others are
    preserved.
    """
    wrapped = pieces.select(
        struct("*").alias("row"),
        "length",
        monotonically_increasing_id().alias("arrival"),
    )
    materialized = materialize(wrapped)
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise InputError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    placements = sorted(plan_bins(counts, capacity))
    start_positions = accumulate(
        (placement.n_bins * placement.per_bin for placement in placements), initial=0
    )
    schema = ", ".join(f"{name} long" for name in (*Placement._fields, "first_pos"))
    plan_rows = [
        (*placement, first_pos)
        for placement, first_pos in zip(placements, start_positions)
    ]
    plan = create_small_dataframe(pieces.sparkSession, plan_rows, schema)

    # Sort only the keys, so the tokens are materialized once and shuffled once, in the final join.
    sort_cols = [
        col("row")[name].alias(f"order_{i}") for i, name in enumerate(order_by)
    ]
    keys = materialized.select("length", *sort_cols, "arrival")
    ranked = number_rows(keys, keys.columns).rows
    assigned = ranked.join(broadcast(plan), "length").filter(
        "pos - first_pos BETWEEN 0 AND n_bins * per_bin - 1"
    )
    sequence_id = expr("first_bin + (pos - first_pos) DIV per_bin")
    offset = expr("offset + (pos - first_pos) % per_bin * length")
    joined = materialized.drop("length").join(assigned.hint("shuffle_hash"), "arrival")
    return unwrap_rows(joined, {"sequence_id": sequence_id, "offset": offset})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``token_ids`` and their start ``offsets``."""
    sorted_parts = sort_array(collect_list(struct("offset", "token_ids")))
    parts = packed.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return parts.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("parts.offset").alias("offsets"),
    )


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute bin placements for ``counts[length]`` pieces of each length.

    Bins with identical contents are handled as one range. Each length adds at most three ranges, and a range's free
    space at least halves whenever it is filled, so there are O(capacity * log(capacity)) placements.
    """
    allocator = _BinAllocator(capacity)
    _pair_large_pieces(
        {length: n for length, n in counts.items() if 3 * length > capacity}, allocator
    )
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        allocator.fit_best(length, counts[length])
    return allocator.placements


class _BinAllocator:
    """Tracks placements and the bin ranges that are not yet full, sorted by free space."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self._with_room: list[tuple[int, int, int]] = []
        self._n_bins = 0

    def open(self, n_bins: int, lengths: Sequence[int] = ()) -> None:
        """Open ``n_bins`` new bins, each initialized with one piece per entry in ``lengths``."""
        for length, offset in zip(lengths, accumulate(lengths, initial=0)):
            self.placements.append(Placement(length, self._n_bins, n_bins, 1, offset))
        self._offer(self.capacity - sum(lengths), self._n_bins, n_bins)
        self._n_bins += n_bins

    def fit_best(self, length: int, n_pieces: int) -> None:
        """Place each piece in the bin with the least free space that fits it, opening new bins as needed."""
        while n_pieces:
            best_idx = bisect_left(self._with_room, (length,))
            if best_idx == len(self._with_room):
                self.open(-(-n_pieces // (self.capacity // length)))
            free_space, first_bin, n_bins = self._with_room.pop(best_idx)
            per_bin = min(free_space // length, n_pieces)
            n_used = min(n_bins, n_pieces // per_bin)
            self.placements.append(
                Placement(
                    length, first_bin, n_used, per_bin, self.capacity - free_space
                )
            )
            self._offer(free_space - per_bin * length, first_bin, n_used)
            self._offer(free_space, first_bin + n_used, n_bins - n_used)
            n_pieces -= n_used * per_bin

    def _offer(self, free_space: int, first_bin: int, n_bins: int) -> None:
        if free_space and n_bins:
            insort(self._with_room, (free_space, first_bin, n_bins))


def _pair_large_pieces(remaining: dict[int, int], allocator: _BinAllocator) -> None:
    """Greedily pair the longest remaining piece with the longest one that fits. At most two large pieces fit a bin."""
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        n_fitting = bisect_right(
            lengths,
            allocator.capacity - longest,
            hi=len(lengths) - (remaining[longest] == 1),
        )
        bin_contents = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
        n_bins = min(
            remaining[length] // bin_contents.count(length) for length in bin_contents
        )
        allocator.open(n_bins, bin_contents)
        for length in bin_contents:
            remaining[length] -= n_bins
            if not remaining[length]:
                lengths.pop(bisect_left(lengths, length))
