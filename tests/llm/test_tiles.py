"""Test the tiled single-edit search against a brute-force comparison of each word pair at its first mismatch."""

from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mailsieve.llm.tiles import WordBlocks, find_single_edit_pairs


@st.composite
def blocks(draw):
    """Generate distinct words of length width - 1 or width, the width, and the block's [start, stop) position range."""
    width = draw(st.integers(2, 5))
    words = draw(
        st.lists(
            st.text("aé😀", min_size=width - 1, max_size=width),
            min_size=1,
            max_size=30,
            unique=True,
        )
    )
    start = draw(st.integers(0, width - 1))
    return words, width, start, draw(st.integers(start + 1, width))


def is_expected_pair(left_word, right_word, width, start, stop):
    shorter, longer = sorted((left_word, right_word), key=len)
    mismatch_pos = next(
        pos for pos in range(len(longer)) if shorter[: pos + 1] != longer[: pos + 1]
    )
    suffix = (
        shorter[mismatch_pos + 1 :]
        if len(shorter) == len(longer)
        else shorter[mismatch_pos:]
    )
    return (
        len(longer) == width
        and start <= mismatch_pos < stop
        and suffix == longer[mismatch_pos + 1 :]
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(blocks(), min_size=1, max_size=4))
def test_each_block_yields_single_edit_pairs_in_its_range_exactly_once(input_blocks):
    words, expected = [], []
    for block_words, *block_params in input_blocks:
        pairs = combinations(enumerate(block_words, len(words)), 2)
        expected += [
            (left, right)
            for (left, left_word), (right, right_word) in pairs
            if is_expected_pair(left_word, right_word, *block_params)
        ]
        words += block_words
    word_blocks = WordBlocks(
        *np.array(
            [
                (len(block_words), *block_params)
                for block_words, *block_params in input_blocks
            ]
        ).T
    )
    actual = [
        pair
        for left_indices, right_indices in find_single_edit_pairs(words, word_blocks)
        for pair in zip(left_indices.tolist(), right_indices.tolist())
    ]
    assert sorted(actual) == expected
