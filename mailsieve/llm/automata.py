"""Executor-side helpers that verify repeated passages in one corpus shard and locate them with an automaton.

Each distinct word in a shard is encoded as one character. A passage is then a short string, the Aho-Corasick (1975)
automaton takes one step per word, and matches always align with word boundaries.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import ahocorasick

MAX_DISTINCT_WORDS = sys.maxunicode

Span = tuple[int, int]


def locate_repeats(
    groups: Sequence[Sequence[bytes]], width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the text index and the start and end word offsets of each maximal span covered by repeated passages.

    Passages are verified within each group of texts, and text indices run consecutively across all groups.
    """
    word_to_char = defaultdict(map(chr, count(1)).__next__)
    encoded_texts = []
    passages = set()
    for group in groups:
        encoded_group = [
            "".join(map(word_to_char.__getitem__, text.split())) for text in group
        ]
        text_counts = Counter(encoded_group)
        passages |= find_repeated_passages(
            list(text_counts), list(text_counts.values()), width
        )
        encoded_texts += encoded_group
    if not passages:
        return
    automaton = compile_automaton(passages)
    for text_index, text in enumerate(encoded_texts):
        for span in merge_spans(
            (last + 1 - length, last + 1) for last, length in automaton.iter(text)
        ):
            yield text_index, *span


def find_repeated_passages(
    texts: Sequence[str], text_counts: Sequence[int], width: int
) -> set[str]:
    """Return passages covering exactly the ``width``-character windows that occur at least twice.

    ``text_counts`` gives the number of copies of each text. Adjacent windows that always occur together are merged
    into one passage, which keeps the automaton small.
    """
    window_counts = Counter()
    for text, n_copies in zip(texts, text_counts):
        window_counts.update(
            (_sliding_windows(text, width) + _sliding_windows(text, width + 1))
            * min(n_copies, 2)
        )
    passages = set()
    for text in texts:
        counts, pair_counts = (
            [*map(window_counts.get, _sliding_windows(text, n)), 0]
            for n in (width, width + 1)
        )
        start = 0
        for i, (n_current, n_pair, n_next) in enumerate(
            zip(counts, pair_counts, counts[1:])
        ):
            if not n_current == n_pair == n_next:
                if n_current > 1:
                    passages.add(text[start : i + width])
                start = i + 1
    return passages


def compile_automaton(passages: Iterable[str]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that reports the end position and length of each matched passage."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for passage in passages:
        automaton.add_word(passage)
    automaton.make_automaton()
    return automaton


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort the spans and merge those that overlap or are adjacent."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _sliding_windows(text: str, size: int) -> list[str]:
    return [text[start : start + size] for start in range(len(text) - size + 1)]
