"""Test that shard sizes are exact and that the shuffle is statistically uniform."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from mailsieve.llm import queries
from mailsieve.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import documents
from tests.support import assert_same_rows, get_physical_plan, read_table_rows


def assert_exact_shards(rows, n_shards):
    expected = sorted((i % n_shards, i // n_shards) for i in range(len(rows)))
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_communication_matrix_has_exact_marginals_above_a_billion_rows():
    sizes = [10**11, 0, 3, 7 * 10**9]
    matrix = sample_communication_matrix(sizes, 7, np.random.default_rng(0))
    assert (
        matrix.min() >= 0
        and matrix.sum(axis=1).tolist() == sizes
        and np.ptp(matrix.sum(axis=0)) <= 1
    )


def test_matrix_cell_follows_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    frequencies = Counter(
        sample_communication_matrix([3, 5, 4], 2, rng)[1, 0] for _ in range(40_000)
    )
    for count in range(6):
        assert frequencies[count] / 40_000 == pytest.approx(
            math.comb(6, count) * math.comb(6, 5 - count) / math.comb(12, 5), abs=0.01
        )


@pytest.mark.parametrize("n_rows, n_shards", [(0, 4), (3, 40), (203, 1), (203, 7)])
def test_assigns_all_edge_case_rows_to_shards(spark, n_rows, n_shards):
    rows = ([(None, None), (1, ""), (2, "long " * 100_000)] + [(3, "repeated")] * 200)[
        :n_rows
    ]
    sharded_rows = shuffle_into_shards(
        documents(spark, rows, ["row", "ticket", "shard"]), n_shards
    ).collect()
    assert Counter(row[:4] for row in sharded_rows) == Counter(
        (*row, "extra", "extra") for row in rows
    )
    assert_exact_shards(sharded_rows, n_shards)


def test_shard_assignment_is_uncorrelated_with_input_order_and_determined_by_seed(
    spark, tmp_path
):
    df = spark.range(20_000, numPartitions=5)
    sharded_df = shuffle_into_shards(df, 8)
    ids, shards, slots = np.array(sorted(sharded_df.collect())).T
    assert np.abs(np.corrcoef([ids, ids % 4000, shards, slots])[:2, 2:]).max() < 0.03
    assert (shards[1:] == shards[:-1]).mean() == pytest.approx(1 / 8, abs=0.01)
    assert_same_rows(
        write_shards(shuffle_into_shards(df, 8), str(tmp_path / "shards")), sharded_df
    )
    assert shuffle_into_shards(df, 8, seed=1).intersect(sharded_df).count() < 20


def test_query_fills_forty_shards_without_python_udfs_or_single_partition(
    spark, tiny_dir
):
    result_df = queries.document_shards(spark, tiny_dir)
    assert result_df.columns == [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    assert "Python" not in get_physical_plan(
        result_df
    ) and "SinglePartition" not in get_physical_plan(result_df)
    assert_exact_shards(result_df.collect(), 40)


def test_manifest_checksums_are_computed_from_shuffled_text(
    spark, tiny_dir, monkeypatch
):
    def shuffle_and_append_marker(df, n_shards):
        shuffled_df = shuffle_into_shards(df, n_shards)
        return shuffled_df.withColumn("text", concat("text", lit("!")))

    monkeypatch.setattr(queries, "shuffle_into_shards", shuffle_and_append_marker)
    texts = [
        (row["doc_id"], f"{row['text']}!".encode())
        for row in read_table_rows(tiny_dir, "documents")
    ]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert_same_rows(
        queries.document_shards(spark, tiny_dir).select("doc_id", "size", "text_crc32"),
        expected,
    )
