"""Executor-side search for word pairs at edit distance one within a block, comparing dense tiles of code points.

Two distinct words are one edit apart if and only if the lengths of their common prefix and common suffix sum to at
least the longer word's length minus one. Both are computed from padded matrices, one holding the words reversed.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from mailsieve.llm.arrays import to_code_points, concat_ranges

_PADDING_CODE_POINT = np.uint32(0x110000)
_TILE_WORDS = 8
_COMPARISONS_PER_CHUNK = 2**21


class WordBlocks(NamedTuple):
    """Blocks of ``size`` words. Each block covers the pairs whose longer word has ``width`` code points and whose
    first mismatch is in the range [``first``, ``stop``)."""

    size: np.ndarray
    width: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def find_single_edit_pairs(
    words: Sequence[str], blocks: WordBlocks
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays of the pairs each block covers, each pair once. ``words`` holds the concatenated blocks."""
    code_points = to_code_points("".join(words))
    lengths = np.fromiter(map(len, words), np.int64)
    starts = lengths.cumsum() - lengths
    block_starts = blocks.size.cumsum() - blocks.size
    for width in np.unique(blocks.width).tolist():
        block_ids = np.flatnonzero(blocks.width == width)
        tile_size = min(_TILE_WORDS, math.isqrt(_COMPARISONS_PER_CHUNK // width) or 1)
        tiles, tile_blocks, left_tiles, right_tiles = _build_tiles(
            block_starts[block_ids], blocks.size[block_ids], tile_size
        )

        column, length, start = (
            np.arange(width),
            lengths[tiles, None],
            starts[tiles, None],
        )
        forwards, backwards = (
            np.where(
                column < length,
                code_points.take(indices, mode="clip"),
                _PADDING_CODE_POINT,
            )
            for indices in (start + column, start + length - 1 - column)
        )
        chunk_size = max(_COMPARISONS_PER_CHUNK // (tile_size * tile_size * width), 1)
        for offset in range(0, len(left_tiles), chunk_size):
            left, right = (
                left_tiles[offset : offset + chunk_size],
                right_tiles[offset : offset + chunk_size],
            )
            prefix_len, suffix_len = (
                _common_prefix_lengths(matrix[left], matrix[right])
                for matrix in (forwards, backwards)
            )
            pair, row, col = hits = np.nonzero(prefix_len + suffix_len >= width - 1)
            left_idx = tiles[left[pair], row]
            right_idx = tiles[right[pair], col]
            block = block_ids[tile_blocks[left[pair]]]
            is_valid_pair = (blocks.first[block] <= prefix_len[hits]) & (
                prefix_len[hits] < blocks.stop[block]
            )
            is_valid_pair &= (
                (0 <= left_idx)
                & (left_idx < right_idx)
                & (np.maximum(lengths[left_idx], lengths[right_idx]) == width)
            )
            yield left_idx[is_valid_pair], right_idx[is_valid_pair]


def _build_tiles(
    starts: np.ndarray, sizes: np.ndarray, tile_size: int
) -> tuple[np.ndarray, ...]:
    """Return each tile's word indices (padded with -1) and block, and the left and right tile of each in-block pair."""
    n_tiles = -(-sizes // tile_size)
    tile_blocks = np.arange(len(sizes)).repeat(n_tiles)
    index_in_block = concat_ranges(np.zeros_like(n_tiles), n_tiles)
    word_offsets = index_in_block[:, None] * tile_size + np.arange(tile_size)
    tiles = np.where(
        word_offsets < sizes[tile_blocks, None],
        starts[tile_blocks, None] + word_offsets,
        -1,
    )
    tile_ids = np.arange(len(tiles))
    n_pairs = n_tiles[tile_blocks] - index_in_block
    return (
        tiles,
        tile_blocks,
        tile_ids.repeat(n_pairs),
        concat_ranges(tile_ids, n_pairs),
    )


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each tile pair, return the index of the first mismatch between every left row and every right row."""
    return (left[:, :, None, :] != right[:, None, :, :]).argmax(axis=3)
