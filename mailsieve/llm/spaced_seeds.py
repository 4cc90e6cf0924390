"""Spaced seed extraction, and two exact methods for verifying an overlap around a seed shared by two texts.

A seed hashes the words at the offsets of a fixed mask and ignores those in between. A hit is verified either by
comparing its context words (``verify_hits``) or by looking up the masked variants of the surrounding windows.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    explode,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    substring,
)

from mailsieve.errors import InputError
from mailsieve.llm.arrays import RollingHash, all_characters, to_code_points, mix_hashes

_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_BITS = 2**28
_SEEDS_PER_BATCH = 2**14
_TEXT_CHUNK_PATTERN = re.compile(r".{1,1000000}[^\W_]*", re.DOTALL)
_PADDING_WORD = 0
# Code point ranges for Thai and Lao, Myanmar, Khmer, kana, and Han ideographs.
_UNSPACED_SCRIPT_RANGES = [
    (0xE00, 0xF00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x32400),
]


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``window`` consecutive words match with at most ``substitutions`` mismatches.

    An item shorter than the window must appear in full, with the allowed substitutions scaled to its length and
    rounded down. An item with fewer than ``min_words`` words must match exactly. Words are runs of letters and digits,
    compared in lowercase; in scripts written without spaces, each letter counts as a word.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self) -> None:
        if not (
            0 <= self.substitutions <= self.window - 2
            and 1 <= self.min_words <= self.window
        ):
            raise InputError(
                "the window needs two words besides the substitutions, and at least min_words"
            )

    @property
    def spaced_masks(self) -> list[list[int]]:
        """Masks of word offsets such that, in every overlap, at least one mask covers only matching words.

        Positions are split into residue classes modulo ``substitutions + 2``. At least two classes contain no
        substitutions, and there is one mask for each distance between two classes.
        """
        period = self.substitutions + 2
        base_offsets = range(0, self.window // period * period, period)
        return [
            [offset + shift for offset in base_offsets for shift in (0, distance)]
            for distance in range(1, period)
        ]

    def substitutions_in(self, n_words: int | np.ndarray) -> int | np.ndarray:
        """Return the number of substitutions allowed in an item shorter than the window."""
        return (n_words >= self.min_words) * self.substitutions * n_words // self.window

    def masks_for(self, n_words: int) -> set[tuple[int, ...]]:
        """Return the seed masks for an item of ``n_words`` words.

        Short items that allow the same number of substitutions share the masks of the shortest such length. Their
        positions are split into residue classes, at least three of which contain no substitutions, and there is one
        mask for each combination of three classes.
        """
        if n_words >= self.window:
            return set(map(tuple, self.spaced_masks))
        if n_words < self.min_words:
            return {tuple(range(n_words))} if n_words else set()
        max_substitutions = self.substitutions_in(n_words)
        span = next(
            size
            for size in range(self.min_words, self.window)
            if self.substitutions_in(size) == max_substitutions
        )
        period = max_substitutions + 3
        masks = (
            [pos for pos in range(span) if pos % period in residues]
            for residues in combinations(range(period), 3)
        )
        return {tuple(pos - mask[0] for pos in mask) for mask in masks}


class _SeedExtractor:
    """Extracts seeds on an executor, each with its position, context words and text length capped at the window."""

    def __init__(self, rule: OverlapRule, item_lengths: Iterable[int]):
        self._rule = rule
        self._masks_by_length = [
            rule.masks_for(n_words) for n_words in range(rule.window + 1)
        ]
        self._masks = set().union(
            *(self._masks_by_length[n_words] for n_words in item_lengths)
        )
        self._factors = _position_multipliers(rule.window)
        self._is_in_word = np.strings.isalnum(all_characters())
        self._joins_up = self._is_in_word.copy()
        for start, stop in _UNSPACED_SCRIPT_RANGES:
            self._joins_up[start:stop] = False
        self._hasher = RollingHash()

    def seeds(
        self, text: str, bit_filter: np.ndarray | None
    ) -> Iterator[tuple[int, int, bytes, int]]:
        """Yield all seeds of a benchmark item or, if ``bit_filter`` is given, the document seeds that pass it."""
        word_hashes, masks, contexts = self._word_hashes(text), self._masks, None
        if bit_filter is None:
            masks = self._masks_by_length[min(len(word_hashes), self._rule.window)]
        for mask in (mask for mask in masks if mask[-1] < len(word_hashes)):
            n_positions = len(word_hashes) - mask[-1]
            seeds = mix_hashes(
                sum(
                    word_hashes[offset : offset + n_positions] * self._factors[offset]
                    for offset in mask
                )
            )
            positions = (
                np.arange(n_positions)
                if bit_filter is None
                else np.flatnonzero(_passes_seed_filter(seeds, bit_filter))
            )
            if len(positions) and contexts is None:
                context_radius = self._rule.window - 1
                hashes32 = (word_hashes >> np.uint64(32)).astype(np.uint32) | 1
                contexts = sliding_window_view(
                    np.pad(hashes32, context_radius, constant_values=_PADDING_WORD),
                    2 * context_radius + 1,
                )
            for position, seed in zip(
                positions.tolist(), seeds[positions].view(np.int64).tolist()
            ):
                yield seed, position, contexts[position].tobytes(), min(
                    len(word_hashes), self._rule.window
                )

    def _word_hashes(self, text: str) -> np.ndarray:
        hashes = [np.empty(0, np.uint64)]
        for chunk in _TEXT_CHUNK_PATTERN.finditer(text.lower()):
            code_points = to_code_points(f" {chunk[0]} ")
            is_word_char, is_joinable = self._is_in_word.take(
                code_points
            ), self._joins_up.take(code_points)
            is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
            starts, stops = (
                np.flatnonzero(is_boundary & side) + 1
                for side in (is_word_char[1:], is_word_char[:-1])
            )
            hashes.append(self._hasher.over(code_points)(starts, stops))
        return np.concatenate(hashes)


def extract_seeds(
    texts_df: DataFrame, rule: OverlapRule, item_seeds_df: DataFrame | None = None
) -> DataFrame:
    """Extract the seeds of benchmark items or, given ``item_seeds_df``, the document seeds that may match them."""
    broadcast_filter = (
        None if item_seeds_df is None else _build_seed_filter(item_seeds_df)
    )
    item_lengths = (
        []
        if item_seeds_df is None
        else [row.length for row in item_seeds_df.select("length").distinct().collect()]
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extractor = _SeedExtractor(rule, item_lengths)
        bit_filter = broadcast_filter.value if broadcast_filter else None
        for batch in batches:
            indexed_texts = enumerate(batch["text"].to_numpy(zero_copy_only=False))
            records = (
                (i, *seed)
                for i, text in indexed_texts
                for seed in extractor.seeds(text or "", bit_filter)
            )
            while chunk := list(islice(records, _SEEDS_PER_BATCH)):
                row_indices, *fields = map(pa.array, zip(*chunk))
                names = ["owner", "seed", "position", "context", "length"]
                yield pa.record_batch(
                    [batch["owner"].take(row_indices), *fields], names
                )

    owner_type = texts_df.schema["owner"].dataType.simpleString()
    return texts_df.mapInArrow(
        extract_partition,
        f"owner {owner_type}, seed long, position long, context binary, length long",
    )


def _build_seed_filter(item_seeds_df: DataFrame) -> Broadcast:
    """Broadcast a bitmap of benchmark seeds (at most 32 MiB) that drops most non-matching seeds before the join."""
    n_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (item_seeds_df.count() + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    slots_df = item_seeds_df.select(
        (shiftrightunsigned("seed", 32) % n_bits).alias("slot")
    )
    bits = expr("bit_or(shiftleft(1L, int(slot % 64)))")
    nonzero_words = (
        slots_df.groupBy(shiftright("slot", 6).alias("word"))
        .agg(bits.alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return item_seeds_df.sparkSession.sparkContext.broadcast(bitmap)


def _passes_seed_filter(seeds: np.ndarray, bit_filter: np.ndarray) -> np.ndarray:
    slots = (seeds >> np.uint64(32)).view(np.int64) & (64 * len(bit_filter) - 1)
    return bit_filter[slots >> 6] >> (slots & 63) & 1


def verify_hits(hits_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep the hits that are part of an overlap, with the range of document words the overlap covers around each."""
    context_radius = rule.window - 1

    def window_sums(flags: np.ndarray) -> np.ndarray:
        prefix_sums = np.pad(flags.cumsum(axis=1), ((0, 0), (1, 0)))
        return prefix_sums[:, rule.window :] - prefix_sums[:, : -rule.window]

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_context, item_context = (
                np.frombuffer(
                    b"".join(batch[name].to_numpy(zero_copy_only=False)), np.uint32
                ).reshape(len(batch), -1)
                for name in ("context", "item_context")
            )
            is_paired = (doc_context != _PADDING_WORD) & (item_context != _PADDING_WORD)
            is_match = is_paired & (doc_context == item_context)
            is_overlap = (window_sums(is_paired) == rule.window) & (
                window_sums(is_match) >= rule.window - rule.substitutions
            )
            n_item_words = (item_context != _PADDING_WORD).sum(axis=1)
            is_short_match = (n_item_words < rule.window) & (
                is_paired.sum(axis=1) == n_item_words
            )
            is_short_match &= is_match.sum(
                axis=1
            ) >= n_item_words - rule.substitutions_in(n_item_words)

            position = batch["position"].to_numpy()
            start = (
                np.where(
                    is_short_match, is_paired.argmax(axis=1), is_overlap.argmax(axis=1)
                )
                - context_radius
            )
            end = np.where(
                is_short_match,
                start + n_item_words,
                rule.window - is_overlap[:, ::-1].argmax(axis=1),
            )
            columns = {name: batch[name] for name in ("owner", "site", "position")}
            columns |= {"first_word": position + start, "end_word": position + end}
            yield pa.record_batch(columns).filter(
                is_short_match | is_overlap.any(axis=1)
            )

    owner_type = hits_df.schema["owner"].dataType.simpleString()
    return hits_df.mapInArrow(
        verify_partition,
        f"owner {owner_type}, site long, position long, first_word long, end_word long",
    )


def extract_seed_windows(seeds_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return ``owner``, ``first_word``, ``end_word`` and hashed ``words`` for each ``length``-word window over a seed."""
    windows_df = seeds_df.withColumn(
        "back", explode(expr("sequence(0, length - 1)"))
    ).selectExpr(
        "owner",
        "position - back AS first_word",
        "position - back + length AS end_word",
        f"substring(context, int(4 * ({rule.window - 1} - back) + 1), int(4 * length)) AS words",
    )
    padding = lit(np.uint32(_PADDING_WORD).tobytes())
    return windows_df.filter(
        (substring("words", 1, 4) != padding) & (substring("words", -4, 4) != padding)
    ).distinct()


def masked_variant_hashes(words: Column | str, rule: OverlapRule) -> Column:
    """Hash each way of masking as many ``words`` as may be substituted. Two windows overlap if they share a hash."""

    def hash_variants(window: bytes) -> np.ndarray:
        hashes = np.frombuffer(window, np.uint32)
        terms = hashes * _position_multipliers(len(hashes))
        size = len(hashes)
        return (
            terms[_unmasked_positions(size, rule)].sum(axis=1) + np.uint64(size)
        ).view(np.int64)

    @arrow_udf("array<long>")
    def hash_variants_udf(windows: pa.Array) -> pa.Array:
        return pa.array(map(hash_variants, windows.to_pylist()), pa.list_(pa.int64()))

    return hash_variants_udf(words)


@cache
def _unmasked_positions(size: int, rule: OverlapRule) -> np.ndarray:
    return np.array(list(combinations(range(size), size - rule.substitutions_in(size))))


@cache
def _position_multipliers(size: int) -> np.ndarray:
    return mix_hashes(mix_hashes(np.arange(1, size + 1, dtype=np.uint64))) | np.uint64(
        1
    )
