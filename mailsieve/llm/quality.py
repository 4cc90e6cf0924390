"""An interpretable text quality classifier: a weighted rule ensemble over simple text statistics."""

import sys
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from mailsieve.llm.arrays import all_characters, to_code_points
from mailsieve.llm.joins import unwrap_rows
from mailsieve.llm.rules import RuleEnsemble, RuleTrainingConfig, fit_rule_ensemble
from mailsieve.llm.samples import collect_labelled_sample

_SYMBOL, _LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION = range(6)
# Ordinary prose punctuation and sentence terminators. Marks not listed as prose punctuation count as symbols.
_PROSE_PUNCTUATION = ".,;:?'\"()-’“”«»、。"
_SENTENCE_TERMINATORS = (".", "!", "?", '"', "”", "。")
_SHORT_WORD_LENGTH = 3


class TextStatistics(NamedTuple):
    """Features available to the rules. Ratios with a zero denominator are 0."""

    n_words: float
    mean_word_length: float
    short_word_share: float
    distinct_word_share: float
    echoed_word_share: float
    letter_share: float
    upper_case_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    words_per_line: float
    repeated_line_share: float
    finished_line_share: float


def text_statistics(text: Column) -> Column:
    """Return a struct of ``TextStatistics`` computed over the full text. All fields are 0 for null or empty text."""

    @arrow_udf(", ".join(f"{name} double" for name in TextStatistics._fields))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        char_classes = _build_char_class_table()
        rows = [
            _compute_statistics(text or "", char_classes)
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        return pa.StructArray.from_arrays(
            list(np.array(rows, float).T), TextStatistics._fields
        )

    return statistics_udf(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training: RuleTrainingConfig = RuleTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents in ``labels`` (``id_col``, ``label``), where 1 is good and 0 is bad.

    See ``collect_labelled_sample`` for sampling details. Only the sample's statistics are collected to the driver,
    and no other column is read. With no labelled documents every score is 0.5; with a single class, all scores are
    biased toward that class.
    """
    statistics = text_statistics(col("text"))
    sample = collect_labelled_sample(
        docs, labels, statistics, training.max_rows, sys.maxsize, id_col, text_col
    )
    features = {
        name: sample.inputs.field(name).to_numpy() for name in TextStatistics._fields
    }
    return fit_rule_ensemble(features, sample.labels, training)


def score_quality(
    docs: DataFrame, ensemble: RuleEnsemble, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a document is good, overwriting any existing column of that name.

    The score depends only on the text, so identical texts get identical scores. Null text is scored as empty text.
    """
    return unwrap_rows(
        _score_documents(docs, ensemble, text_col), {"score": col("score")}
    )


def filter_by_quality(
    docs: DataFrame, ensemble: RuleEnsemble, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return (
        _score_documents(docs, ensemble, text_col)
        .filter(col("score") >= min_score)
        .select("row.*")
    )


def _score_documents(
    docs: DataFrame, ensemble: RuleEnsemble, text_col: str
) -> DataFrame:
    with_statistics = docs.select(
        struct("*").alias("row"), text_statistics(col(text_col)).alias("statistics")
    )
    return with_statistics.select(
        "row", ensemble.probability(col("statistics")).alias("score")
    )


def _build_char_class_table() -> np.ndarray:
    characters = all_characters()
    char_classes = np.full(len(characters), _SYMBOL, np.uint8)
    char_classes[np.strings.isalpha(characters)] = _LOWER
    char_classes[np.strings.isupper(characters)] = _UPPER
    char_classes[np.strings.isdigit(characters)] = _DIGIT
    char_classes[np.strings.isspace(characters)] = _SPACE
    char_classes[to_code_points(_PROSE_PUNCTUATION)] = _PUNCTUATION
    return char_classes


def _compute_statistics(text: str, char_classes: np.ndarray) -> TextStatistics:
    counts = np.bincount(
        char_classes.take(to_code_points(text)), minlength=_PUNCTUATION + 1
    ).tolist()
    words = text.split()
    lines = list(filter(None, map(str.strip, text.split("\n"))))
    n_letters = counts[_LOWER] + counts[_UPPER]
    n_non_space = max(len(text) - counts[_SPACE], 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return TextStatistics(
        n_words=len(words),
        mean_word_length=(len(text) - counts[_SPACE]) / n_words,
        short_word_share=np.count_nonzero(
            np.fromiter(map(len, words), int, len(words)) <= _SHORT_WORD_LENGTH
        )
        / n_words,
        distinct_word_share=len(set(words)) / n_words,
        echoed_word_share=sum(map(eq, words, words[1:])) / n_words,
        letter_share=n_letters / n_non_space,
        upper_case_share=counts[_UPPER] / max(n_letters, 1),
        digit_share=counts[_DIGIT] / n_non_space,
        punctuation_share=counts[_PUNCTUATION] / n_non_space,
        symbol_share=counts[_SYMBOL] / n_non_space,
        words_per_line=len(words) / n_lines,
        repeated_line_share=(len(lines) - len(set(lines))) / n_lines,
        finished_line_share=sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines)
        / n_lines,
    )
