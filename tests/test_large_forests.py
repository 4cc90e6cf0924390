"""Tests that a forest too large to broadcast is partitioned into subtrees with few joins. Nodes are synthetic."""

import pytest
from mailsieve.models.batches import union_tables
from mailsieve.runtime import create_small_dataframe


def test_union_fills_missing_array_columns_with_empty_arrays(spark):
    numbers_df = create_small_dataframe(spark, [(1,)], "number int")
    arrays_df = create_small_dataframe(spark, [([0.5],)], "values array<double>")
    assert [tuple(row) for row in union_tables(numbers_df, arrays_df).collect()] == [
        (1, []),
        (None, [0.5]),
    ]
