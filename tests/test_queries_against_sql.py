"""Check that each query with a reference DuckDB SQL statement returns the same rows and columns as that statement."""

import inspect
import logging

import pytest

from mailsieve.operators.lookup import BROADCAST_LIMIT_SETTING
from mailsieve.queries.catalog import all_queries
from tests.support import assert_same_rows, run_sql, settings

CASES = {
    name: (query, statement)
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def assert_query_matches_sql(spark, data_dir, name):
    query, statement = CASES[name]
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.schema.names == expected.schema.names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_sample_data(spark, small_dir, name):
    assert_query_matches_sql(spark, small_dir, name)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_edge_cases_with_many_range_partitions(
    spark, odd_dir, many_ranges, name
):
    assert_query_matches_sql(spark, odd_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "encode_tokens",
        "encode_pad_last",
        "sequence_coverage",
        "count_vectors",
        "tfidf_vectors",
        "count_vectors_pruned",
        "metrics_by_client",
        "stream_daily_spam_share",
    ],
)
def test_matches_sql_without_broadcast(spark, odd_dir, nothing_fits, name):
    assert_query_matches_sql(spark, odd_dir, name)


@pytest.mark.parametrize("name", ["encode_tokens", "tfidf_vectors"])
def test_matches_sql_when_only_frequent_terms_are_broadcast(
    spark, small_dir, caplog, name
):
    broadcast_conf = {
        BROADCAST_LIMIT_SETTING: "150000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, broadcast_conf), caplog.at_level(logging.INFO, "mailsieve"):
        assert_query_matches_sql(spark, small_dir, name)
    # The full vocabulary exceeds the broadcast limit, but its frequent terms fit.
    assert caplog.text.count("is joined instead") == 1
