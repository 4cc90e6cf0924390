"""Pipelines clean each training mail only once, regardless of how many stages and folds use it. Uses synthetic data."""

from dataclasses import replace

import pytest
from pyspark.ml import Transformer
from pyspark.sql.functions import split, udf

from mailsieve.operators.lookup import Lookup
from mailsieve.operators.vectors import build_sparse_vectors
from mailsieve.runtime import create_small_dataframe

N_MAILS = 40


class CountingCleaner(Transformer):
    def __init__(self, spark):
        super().__init__()
        self.n_cleaned = spark.sparkContext.accumulator(0)

    def _transform(self, dataset):
        n_cleaned = self.n_cleaned
        return dataset.withColumn(
            "text", udf(lambda email: n_cleaned.add(1) or email)("email")
        )


@pytest.fixture
def mails(spark):
    rows = [
        (mail_id, f"{'prize' if mail_id % 2 else 'lunch'} no{mail_id}", mail_id % 2)
        for mail_id in range(N_MAILS)
    ]
    return create_small_dataframe(
        spark, rows, "mail_id int, email string, target int"
    ).coalesce(1)


def test_cleans_each_mail_once_when_vocabulary_exceeds_broadcast_limit(
    spark, mails, nothing_fits
):
    cleaner = CountingCleaner(spark)
    terms_df = create_small_dataframe(
        spark, [("lunch", 0), ("prize", 1)], "term string, term_id int"
    )
    vectors_df = build_sparse_vectors(
        cleaner.transform(mails),
        ["mail_id"],
        split("text", " "),
        Lookup(terms_df, "term"),
    )
    assert sorted(vectors_df.collect()) == [
        (mail_id, [mail_id % 2], [1]) for mail_id in range(N_MAILS)
    ]
    assert cleaner.n_cleaned.value == N_MAILS
