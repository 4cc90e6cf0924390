"""Naive reference implementations of the word-level operators, written directly from their definitions."""

import hashlib
import re
from collections import Counter
from fractions import Fraction


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_spelling_groups(occurrences, min_length=5, min_count=3):
    """Group spelling variants by trying every single-character deletion, insertion and substitution of each word."""
    counts = Counter(filter(None, occurrences))
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    letters = ["", *set("".join(counts))]
    neighbors = {}
    parents = {}
    for word, n in counts.items():
        splits = [
            (word[:pos], word[pos + gap :])
            for pos in range(len(word) + 1)
            for gap in (0, 1)
        ]
        neighbors[word] = {
            head + letter + tail for head, tail in splits for letter in letters
        } - {word} & counts.keys()
        best = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        parents[word] = best if best and counts[best] >= 2 * n else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    ]


def remove_repeated_phrases(rows, width):
    """Remove repeated n-grams of ``width`` words. Yield each row's id, word count, removed spans and remaining text."""
    docs = [tuple(split_words(text)) for _, text in rows]
    counts = Counter(
        words[start : start + width]
        for words in docs
        for start in range(len(words) - width + 1)
    )
    for (doc_id, _), words in zip(rows, docs):
        mask = bytearray(len(words))
        for start in range(len(words) - width + 1):
            if counts[words[start : start + width]] > 1:
                mask[start : start + width] = b"x" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield doc_id, len(words), spans, " ".join(
            word for word, is_masked in zip(words, mask) if not is_masked
        )


def runs(words, min_length=24, min_repeats=3):
    """Find periodic runs by trying every period at every position. Return each run's start, length and period."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        for match in re.finditer(
            b"\x01+", bytes(left == right for left, right in zip(words, words[period:]))
        ):
            if (length := len(match[0]) + period) >= max(
                min_length, min_repeats * period
            ):
                period_by_span.setdefault((match.start(), length), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words, detected_runs):
    dropped = {
        pos
        for start, length, period in detected_runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def build_run_report(doc_id, words):
    detected_runs = runs(words)
    top_run = max(detected_runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    runs_csv = "".join(
        f"{start},{length},{period}\n" for start, length, period in detected_runs
    )
    return (
        doc_id,
        len(detected_runs),
        *top_run_stats,
        sha256(runs_csv),
        sha256(collapse_runs(words, detected_runs)),
    )
