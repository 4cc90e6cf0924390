"""Tests for model explainability: per-prediction term contributions, decision tree rules and out-of-bag estimates."""

import random

import numpy as np
import pytest
from mailsieve.models.linear import INTERCEPT, LinearModel
from mailsieve.operators.lookup import estimate_row_bytes
from mailsieve.runtime import create_small_dataframe
from tests.support import assert_same_rows, get_physical_plan

VECTOR_SCHEMA = (
    "mail_id bigint, target int, term_ids array<bigint>, values array<double>"
)
N_TREES = 4


def find_first_matching_rule(rules, values):
    """Return the first rule, in sort order, whose term values all exceed their thresholds."""
    return min(
        rule
        for rule in rules
        if all(
            values.get(term, 0) > threshold
            for term, threshold in zip(rule.terms, rule.thresholds)
        )
    )


def test_explanations_match_hand_computed_contributions(spark):
    weights = {
        "win": 1.0,
        "cash": 2.0,
        "now": 0.5,
        "tea": -3.0,
        "the": 0.0,
        INTERCEPT: -1.0,
    }
    model = LinearModel(
        create_small_dataframe(
            spark, list(weights.items()), "term string, weight double"
        )
    )
    mails_df = create_small_dataframe(
        spark,
        [(1, "WIN win cash now the tea"), (2, None), (3, "the unknown")],
        "id int, email string",
    )
    reasons_df = model.explain(mails_df, ["id"], n_reasons=2)
    expected = [
        ("spam", 1, "cash", 1, 2.0, 2 / 4.5),
        ("spam", 2, "win", 2, 2.0, 2 / 4.5),
        ("ham", 1, "tea", 1, -3.0, 1.0),
    ]
    assert_same_rows(reasons_df, [(1, *reason) for reason in expected])
    assert "Python" not in get_physical_plan(reasons_df)


def test_row_size_estimate_includes_strings_nested_in_arrays(spark):
    rows = [(0, None), (1, [None, {"term": None}]), (2, [None, {"term": "é" * 500}])]
    df = create_small_dataframe(
        spark, rows, "id int, tests array<struct<term: string>>"
    )
    assert_same_rows(
        df.select("id", estimate_row_bytes(df)), [(0, 32), (1, 64), (2, 1064)]
    )
