"""Test periodic run detection on synthetic texts against a brute-force search of all periods and offsets."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailsieve.errors import InputError
from mailsieve.llm import queries
from mailsieve.llm.maximal_pairs import find_periodic_runs
from mailsieve.llm.periodic import collapse_periodic_runs
from tests.llm import by_hand
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_same_rows, get_physical_plan

_PERIODIC_STRINGS = st.tuples(
    st.text("abc", min_size=1, max_size=5), st.integers(1, 8)
).map(lambda pair: pair[0] * pair[1])


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(_PERIODIC_STRINGS, max_size=6),
    st.integers(1, 3),
    st.integers(1, 12),
    st.integers(2, 4),
)
def test_periodic_runs_match_brute_force(segments, n_copies, min_length, min_repeats):
    words = "".join(segments) * n_copies
    assert find_periodic_runs(words, min_length, min_repeats) == by_hand.runs(
        words, min_length, min_repeats
    )


def test_finds_nested_runs_in_fibonacci_word():
    previous, words = "a", "ab"
    while len(words) < 1500:
        previous, words = words, words + previous
    assert find_periodic_runs(words, 24, 3) == by_hand.runs(words) != []


def test_handles_long_texts_with_many_maximal_pairs():
    assert find_periodic_runs("a" * 200_000, 24, 3) == [(0, 200_000, 1)]
    non_adjacent_repeats = [
        word for i in range(10_000) for word in (i, *"abcdefghijklmnopqrst")
    ]
    assert find_periodic_runs(non_adjacent_repeats, 24, 3) == []
    zero_runs = [word for i in range(2000) for word in (i, *"0" * 30)]
    assert find_periodic_runs(zero_runs, 24, 3) == [
        (31 * i + 1, 30, 1) for i in range(2000)
    ]


def test_collapses_runs_despite_column_name_collisions(spark):
    docs = documents(
        spark, [(1, "so  ha ho\nha ho ha ho ha end")], ["row", "outcome", "a.b", "runs"]
    )
    collapsed_df = collapse_periodic_runs(docs, min_words=4).drop("text")
    assert_same_rows(
        collapsed_df,
        [(1, *["extra"] * 3, [{"start": 1, "length": 7, "period": 2}], "so ha ho end")],
    )


def test_report_matches_reference_on_ties_and_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \t",
        "x " * 23,
        "x " * 24,
        "x\xa0" * 50,
        "a b " * 25 + "c " * 25,
        ("é " * 30 + "😀 ") * 4,
    ]
    texts += [
        generate_prose(rng, 30),
        f"{generate_prose(rng, 3)} {(generate_prose(rng, 2) + ' ') * 5}{generate_prose(rng, 1)}",
        "1 2 3 4 5 6 7 8 9 " * 3,
    ]
    rows = [*enumerate(texts), (None, texts[4]), (4, texts[4])]
    expected = [
        by_hand.build_run_report(doc_id, by_hand.split_words(text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.build_periodic_run_report(documents(spark, rows, ["top", "start"])),
        expected,
    )


def test_handles_empty_input_avoids_shuffle_and_rejects_invalid_min_repeats(spark):
    assert queries.build_periodic_run_report(documents(spark, [])).collect() == []
    plan = get_physical_plan(
        queries.build_periodic_run_report(
            spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert "Exchange" not in plan and plan.count("EvalPython") == 1
    with pytest.raises(InputError, match="at least 2"):
        collapse_periodic_runs(documents(spark, []), min_repeats=1)
