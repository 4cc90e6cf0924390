"""Tests for tokenization, text cleaning, label encoding and padding."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from mailsieve.functions import labels, text
from mailsieve.operators.vectors import build_bag_of_words
from mailsieve.runtime import create_small_dataframe
from tests import brute_force
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import as_tuples

STOP_WORDS = {"the", "is", "you", "don't", "οδος"}
ALPHABET = (
    "".join(map(chr, range(256)))
    + "İıΣσςẞǅK\u0301\u1680\u180e\u2003\u2029\u200b\ufeff①⑩²⁴₂٢７Ⅷ中𝐚𝟘🎉"
)


def assert_text_functions_match_reference(spark, texts):
    email = col("email")
    result_df = create_small_dataframe(
        spark, [(value,) for value in texts], "email string"
    ).select(
        text.text_length(email),
        text.pieces(email),
        text.terms(email),
        text.words(email),
        text.normalized_words(email),
        text.strip_punctuation_and_digits(email),
        text.clean_text(email, STOP_WORDS),
    )
    assert as_tuples(result_df.collect()) == [
        (
            len(value or ""),
            (value or "").split(),
            brute_force.terms(value),
            brute_force.words(value),
            brute_force.normalized_words(value),
            brute_force.stripped(value),
            brute_force.cleaned(value, STOP_WORDS),
        )
        for value in texts
    ]


def test_text_functions_match_reference_on_edge_cases(spark):
    embedded_chars = [f"a{character}b" for character in ALPHABET]
    assert_text_functions_match_reference(
        spark, [*EDGE_CASE_TEXTS, ALPHABET, "İSTANBUL ΟΔΟΣ ΑΣ. Σ", *embedded_chars]
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=20, max_size=20))
def test_text_functions_match_reference_on_random_texts(spark, texts):
    assert_text_functions_match_reference(spark, texts)


@pytest.mark.parametrize(
    ("rule", "given_text", "expected"),
    [
        (text.normalize, "Win $500, a FREE e-mail café!", "win a free email caf"),
        (text.normalize, "123 !!!", ""),
        (lambda email: text.normalize(email, {"a"}), "A prize, a day", "prize day"),
        (text.strip_punctuation_and_digits, "Café x² ½ e-mail2", "Café x ½ email"),
        (
            lambda email: text.clean_text(email, STOP_WORDS),
            "Subject: The subject is FREE FREE 4 you!",
            "subject FREE FREE",
        ),
        (lambda email: text.clean_text(email, ()), "Subject: \n", ""),
        (text.terms, "I don't e-mail a_b 42", ["don", "mail", "a_b", "42"]),
        (
            text.words,
            "I don't e-mail a_b 42",
            ["i", "don't", "e", "mail", "a", "b", "42"],
        ),
        (text.unify_line_ends, "a\r\r\n\nb\r", "a\n\n\nb\n"),
        (text.coerce_text, 12, "12"),
        (text.coerce_text, None, "nan"),
    ],
)
def test_text_functions_return_expected_output(spark, rule, given_text, expected):
    assert spark.range(1).select(rule(lit(given_text))).first()[0] == expected


def test_is_spam_and_not_ham_agree_only_on_exact_labels(spark):
    df = create_small_dataframe(
        spark, [("spam",), ("ham",), ("SPAM",), ("ham ",), (None,)], "label string"
    )
    is_spam = labels.is_spam(df.label)
    result_df = df.select(
        is_spam, labels.not_ham(df.label), labels.to_signed_label(is_spam)
    )
    assert as_tuples(result_df.collect()) == [
        (1, 1, 1),
        (0, 0, -1),
        (0, 1, -1),
        (0, 1, -1),
        (0, 1, -1),
    ]


def test_predictions_at_decision_boundary(spark):
    df = create_small_dataframe(
        spark, [(0.5,), (0.0,), (0.75,), (-1.0,), (None,)], "score double"
    )
    threshold_predictions = [
        labels.predict_by_threshold(df.score, inclusive=inclusive)
        for inclusive in (True, False)
    ]
    result_df = df.select(*threshold_predictions, labels.predict_by_sign(df.score))
    assert as_tuples(result_df.collect()) == [
        (1, 0, 1),
        (0, 0, 0),
        (1, 1, 1),
        (None, None, -1),
        (None, None, None),
    ]


def test_bag_of_words_counts_each_distinct_term(spark):
    df = create_small_dataframe(
        spark,
        [([],), (["b"],), (["b", "a", "b", "c", "b", "c"],)],
        "tokens array<string>",
    )
    bags = [
        as_tuples(row.bag) for row in build_bag_of_words(df, [], df.tokens).collect()
    ]
    assert bags == [[], [("b", 1)], [("a", 1), ("b", 3), ("c", 2)]]
