"""Tests for row numbering, running sums, lookup joins and dataset splits."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, expr

from mailsieve.errors import InputError
from mailsieve.operators import splits
from mailsieve.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from mailsieve.operators.ordering import (
    number_rows,
    add_record_sort_key,
    add_running_sums,
)
from mailsieve.runtime import create_small_dataframe
from mailsieve.storage import materialize
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan, settings


def count_split_sizes(split):
    counts = Counter(row.split_name for row in split.rows.collect())
    assert counts == +Counter(split.sizes)
    return counts


def test_row_numbers_are_consecutive_with_skewed_keys(spark, many_ranges):
    df = spark.range(0, 3000, 1, 5).select(
        expr("if(id % 3 = 0, id * id * id * 1000, -id) AS key")
    )
    numbered_df, n_rows = number_rows(df, [desc("key")], start=1)
    keys = sorted((row.key for row in df.collect()), reverse=True)
    assert n_rows == 3000
    assert_same_rows(
        numbered_df, [(key, row_number) for row_number, key in enumerate(keys, 1)]
    )


def test_number_rows_handles_empty_input(spark):
    numbered_df, n_rows = number_rows(spark.range(0), ["id"])
    assert (numbered_df.collect(), n_rows) == ([], 0)


def test_running_sums_handle_group_spanning_range_partitions(spark, many_ranges):
    rows = [
        ("large" if step % 2 else [None, "small"][step % 4 // 2], step, step % 5)
        for step in range(400)
    ]
    result_df = add_running_sums(
        create_small_dataframe(spark, rows, "name string, step int, amount int"),
        ["name"],
        ["step"],
        ["amount"],
    )

    def running_sum(name, last_step):
        return sum(
            amount
            for row_name, step, amount in rows
            if row_name == name and step <= last_step
        )

    assert_same_rows(
        result_df,
        [(*row, running_sum(*row[:2]), running_sum(row[0], 400)) for row in rows],
    )


@pytest.mark.parametrize(
    "limit",
    [10**6, 20_000, 0],
    ids=["broadcast", "hot_keys_broadcast", "hot_keys_salted"],
)
def test_lookup_returns_same_rows_for_every_join_strategy(spark, limit):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN nullif(id % 2, 0) ELSE id END AS key"
    )
    df = spark.range(9000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        joined_df = Lookup(lookup_df, "key").join(df, "left")
        plan = get_physical_plan(joined_df)
        assert ("SortMergeJoin" in plan, "_salt" in plan) == (limit < 10**6, limit == 0)
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


def test_split_sizes(spark):
    assert count_split_sizes(splits.random_split(spark.range(82), "id")) == {
        "train": 57,
        "test": 25,
    }
    assert count_split_sizes(splits.random_split(spark.range(1), "id")) == {"test": 1}
    assert count_split_sizes(splits.random_split(spark.range(0), "id")) == {}
    assert count_split_sizes(splits.fixed_train_split(spark.range(863), "id")) == {
        "train": 500,
        "test": 363,
    }
    assert count_split_sizes(splits.fixed_train_split(spark.range(500), "id")) == {
        "train": 250,
        "test": 250,
    }
    assert count_split_sizes(splits.tail_split(spark.range(82), ["id"])) == {
        "train": 66,
        "test": 16,
    }
    three_way = splits.three_way_split(spark.range(82), ["id"], drop_last=2)
    assert count_split_sizes(three_way) == {
        "train": 52,
        "validation": 13,
        "test": 15,
        "dropped": 2,
    }


def test_shard_boundaries_round_down():
    assert [splits.compute_shard_sizes(n_rows, 3) for n_rows in (10, 11, 1)] == [
        [3, 3, 4],
        [3, 4, 4],
        [0, 0, 1],
    ]


def test_split_boundary_is_exact_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(splits, "_MAX_ROWS_TO_SORT", 1)
    test_df = splits.random_split(spark.range(30_000), "id").part("test")
    expected = brute_force.train_test_split([{"id": i} for i in range(30_000)], "id")[1]
    assert_same_rows(test_df.select("id"), [(row["id"],) for row in expected])


def test_rejects_split_with_empty_train_or_test_set(spark):
    with pytest.raises(InputError, match="train set would be empty"):
        splits.fixed_train_split(spark.range(1), "id")
    with pytest.raises(InputError, match="test set would be empty"):
        splits.tail_split(spark.range(4), ["id"])


def test_record_sort_key_orders_by_path_then_record_number(spark, many_ranges):
    records = [
        ("B.csv", 7),
        ("a.csv", 0),
        ("a.csv", 1),
        ("a.csv", 900),
        ("b.csv", 0),
        ("é.csv", 0),
        ("é.csv", 2),
    ]
    keyed_rows = add_record_sort_key(
        create_small_dataframe(
            spark, records[::-1], "file_path string, record_no bigint"
        )
    ).collect()
    assert len({row.place for row in keyed_rows}) == len(records)
    assert [
        (row.file_path, row.record_no)
        for row in sorted(keyed_rows, key=lambda row: row.place)
    ] == records


def test_size_estimate_stays_bounded_across_checkpointed_joins(spark):
    df = spark.range(5)
    for _ in range(14):
        df = materialize(df.join(df.withColumn("copy", col("id")), "id").drop("copy"))
    size_estimate = df._jdf.queryExecution().optimizedPlan().stats().simpleString()
    assert len(size_estimate.partition("E+")[2].partition(" ")[0]) <= 3
    assert sorted(row.id for row in df.collect()) == list(range(5))
