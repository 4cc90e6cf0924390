"""Tokenization and text cleaning as native column expressions.

Three kinds of token are used throughout the library:

* *pieces* are whitespace-delimited tokens;
* *terms* are lowercase runs of two or more letters, numbers or underscores, used by the bag-of-words models;
* *words* are lowercase runs without ASCII punctuation (except apostrophes), used by the recurrent models.

Every tokenizer preserves order and duplicates, and returns an empty array for null text.
"""

import string
from collections.abc import Collection
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
)

# Regex character class body: Unicode whitespace and the four ASCII separators U+001C to U+001F.
WHITESPACE_CHARS = r" \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
WORD_DELIMITERS = " \t\n" + string.punctuation.replace("'", "")
# The placeholder for a null message, and the header name that starts nearly every message.
MISSING_TEXT = "nan"
SUBJECT_MARKER = "Subject"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def coerce_text(value: Column) -> Column:
    """Cast a value to string, replacing null with 'nan'."""
    return coalesce(value.cast("string"), lit(MISSING_TEXT))


def text_length(text: Column | str) -> Column:
    """Return the number of code points, or 0 for null."""
    return length(null_to_empty(text))


def unify_line_ends(text: Column) -> Column:
    """Normalize CRLF and lone CR line endings to LF."""
    line_feed = lit("\n")
    return replace(replace(text, lit("\r\n"), line_feed), lit("\r"), line_feed)


def pieces(text: Column | str) -> Column:
    """Split on whitespace, preserving case."""
    return _extract_matches(null_to_empty(text), f"[^{WHITESPACE_CHARS}]+")


def terms(text: Column | str) -> Column:
    """Lowercase the text and extract runs of two or more letters, numbers or underscores."""
    return _extract_matches(lower(null_to_empty(text)), TERM_PATTERN)


def words(text: Column | str) -> Column:
    """Lowercase the text and split on spaces, tabs, line feeds and ASCII punctuation except apostrophes."""
    return _extract_matches(
        lower(null_to_empty(text)), f"[^{_to_char_class(WORD_DELIMITERS)}]+"
    )


def normalized_words(text: Column | str, stop_words: Collection[str] = ()) -> Column:
    """Lowercase, keep only a-z and whitespace, tokenize and drop stop words. Null is treated as 'nan'."""
    letters = _to_char_class(string.ascii_lowercase)
    lowercased = lower(coalesce(text, lit(MISSING_TEXT)))
    tokens = _extract_matches(
        regexp_replace(lowercased, f"[^{letters}{WHITESPACE_CHARS}]+", ""), "[a-z]+"
    )
    return (
        F.filter(tokens, lambda word: ~is_in_word_list(word, stop_words))
        if stop_words
        else tokens
    )


def normalize(text: Column | str, stop_words: Collection[str] = ()) -> Column:
    """Return the normalized words joined by single spaces."""
    return array_join(normalized_words(text, stop_words), " ")


def strip_punctuation_and_digits(text: Column | str) -> Column:
    """Remove ASCII punctuation and digits in any script. Superscripts count as digits, fractions do not."""
    ascii_chars = _to_char_class(string.punctuation + string.digits)
    return regexp_replace(
        null_to_empty(text), rf"[{ascii_chars}[\P{{ASCII}}&&[{digit_ranges()}]]]+", ""
    )


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Drop stop words (case-insensitive) and the exact token 'Subject', preserving order and duplicates."""
    return F.filter(
        tokens,
        lambda token: ~is_in_word_list(lower(token), stop_words)
        & (token != SUBJECT_MARKER),
    )


def join_content_words(
    stripped_text: Column | str, stop_words: Collection[str]
) -> Column:
    """Split stripped text on whitespace, drop stop words and the subject marker, and rejoin with spaces."""
    return array_join(remove_stop_words(pieces(stripped_text), stop_words), " ")


def clean_text(text: Column | str, stop_words: Collection[str]) -> Column:
    """Remove punctuation, digits, stop words and the subject marker to prepare text for the classical models."""
    return join_content_words(strip_punctuation_and_digits(text), stop_words)


def is_in_word_list(token: Column, word_list: Collection[str]) -> Column:
    """Check whether the token is in a short word list. Spark compiles the list into a hash set."""
    return token.isin(sorted(word_list)) if word_list else lit(False)


@cache
def digit_ranges() -> str:
    """Return a regex character class body matching every character of Unicode numeric type Decimal or Digit."""
    runs = (
        list(run)
        for is_digit, run in groupby(range(0x20000), lambda code: chr(code).isdigit())
        if is_digit
    )
    return "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _to_char_class(characters: str) -> str:
    """Escape ASCII characters individually for a character class. Java tests these in one step, but ranges in turn."""
    return "".join(rf"\x{ord(character):02x}" for character in characters)
