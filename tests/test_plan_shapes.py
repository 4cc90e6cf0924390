"""Tests that query plans prune columns, avoid unnecessary shuffles and handle a hot key with a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from mailsieve.operators import balance, ordering
from mailsieve.queries import evaluation, features, loading, profile, splits, text
from tests.support import get_physical_plan

ROW_WISE_QUERIES = [
    text.encode_labels,
    text.normalize_text,
    text.clean_mail,
    text.tokenize_mail,
    loading.read_mail_folders_lenient,
    loading.read_csv_with_header,
    splits.split_fixed_train,
    features.count_vectors,
]
REPORT_QUERIES = [
    features.term_totals,
    profile.top_terms_by_class,
    profile.length_box_stats,
    profile.client_profile,
    profile.corpus_shape,
    evaluation.roc_curve,
    evaluation.epoch_history,
    evaluation.metrics_by_client,
]
PYTHON_OPERATOR_PATTERN = "EvalPython|InArrow|InPandas"


def parse_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: struct<(.*)", plan)
    ]


@pytest.mark.parametrize("query", REPORT_QUERIES)
def test_report_uses_no_python_udfs_or_non_equi_joins(spark, odd_dir, query):
    assert not re.search(
        f"{PYTHON_OPERATOR_PATTERN}|CartesianProduct|NestedLoop",
        get_physical_plan(query(spark, odd_dir)),
    )


def test_class_balance_prunes_email_column(spark, odd_dir):
    assert parse_scanned_columns(
        get_physical_plan(profile.class_balance(spark, odd_dir))
    ) == [["mail_id", "label"]]


def test_corpus_shape_scans_email_column_once(spark, small_dir, tiny_file_splits):
    assert sorted(
        parse_scanned_columns(get_physical_plan(profile.corpus_shape(spark, small_dir)))
    ) == [["email"], ["label"]]


def test_top_terms_uses_partial_window_group_limit(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit .* 20, Partial",
        get_physical_plan(profile.top_terms_by_class(spark, odd_dir)),
    )


def test_deduplicates_before_first_shuffle(spark):
    df = spark.range(0, 90, 1, 1).select(expr("if(id % 3 = 0, 0, id) AS key"))
    deduplicated_df = balance.deduplicate_rows(df, "key")
    plan = get_physical_plan(deduplicated_df)
    assert (
        plan.rindex("HashAggregate") > plan.rindex("Exchange")
        and deduplicated_df.count() == 61
    )


def test_stream_deduplicates_hot_key_before_state_store(spark, tmp_path):
    spark.range(0, 9000, 1, 1).select(
        expr("if(id % 3 = 0, 0, id) AS key")
    ).write.parquet(f"{tmp_path}/feed")
    stream_df = balance.deduplicate_stream(
        spark.readStream.schema("key bigint").parquet(f"{tmp_path}/feed"), "key"
    )
    query = (
        stream_df.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=f"{tmp_path}/state")
    )
    query.awaitTermination()
    state_metrics = query.lastProgress["stateOperators"][0]
    assert (
        state_metrics["numRowsTotal"],
        state_metrics["customMetrics"]["numDroppedDuplicateRows"],
    ) == (6001, 0)


def test_skewed_group_is_spread_across_range_partitions(spark, many_ranges):
    df = spark.range(24_000).withColumn(
        "group_no", expr("if(id % 3 = 0, 500, id % 1000)")
    )
    partition_sizes_df = (
        ordering.partition_by_range(df, ["group_no", "id"]).groupBy("_range").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 24_000 / 5
