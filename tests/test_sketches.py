"""Check that sketch estimates stay within their error bounds and exact metrics match hand-computed values."""

from collections import Counter

import numpy as np
import pytest

from mailsieve.functions import measures
from mailsieve.operators import evaluation, sketches
from mailsieve.queries import evaluation as evaluation_queries
from mailsieve.queries import profile
from mailsieve.runtime import create_small_dataframe
from tests import brute_force
from tests.support import assert_same_rows, run_sql, read_table_rows


def load_class_texts(data_dir, target):
    return [
        mail["email"] or ""
        for mail in read_table_rows(data_dir, "mails")
        if (mail["label"] == "spam") == target
    ]


def test_small_vocabularies_are_counted_exactly(spark, data_dir):
    mails = read_table_rows(data_dir, "mails")

    def count_distinct_terms(client_id=None):
        client_mails = [
            mail for mail in mails if client_id in (None, mail["client_id"])
        ]
        return len(
            {term for mail in client_mails for term in brute_force.terms(mail["email"])}
        )

    mail_counts = Counter(mail["client_id"] for mail in mails)
    expected = [
        (client_id, n_mails, count_distinct_terms(client_id), count_distinct_terms())
        for client_id, n_mails in mail_counts.items()
    ]
    assert_same_rows(profile.approx_vocabulary_size(spark, data_dir), expected)


def test_large_vocabulary_estimate_is_accurate_and_ignores_duplicates(spark):
    mails_df = spark.range(100_001).selectExpr(
        "int(id > 0) AS client_id", "if(id > 0, concat('w', id), NULL) AS email"
    )
    baseline, with_duplicates = (
        sorted(
            sketches.estimate_vocabulary_sizes(df, ["client_id"])
            .drop("n_mails")
            .collect()
        )
        for df in (mails_df, mails_df.union(mails_df.limit(40_000)).repartition(3))
    )
    assert baseline == with_duplicates
    assert baseline[0].n_terms == 0
    assert baseline[1][1:] == pytest.approx((100_000, 100_000), rel=0.05)


def test_length_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    rows = profile.approx_length_quartiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (target, pct) for target in (0, 1) for pct in (25, 50, 75)
    ]
    for target, pct, n_mails, n_chars in rows:
        lengths = np.array([len(text) for text in load_class_texts(data_dir, target)])
        assert n_mails == len(lengths) and n_chars in lengths
        assert (lengths < n_chars).sum() <= (pct + 1) * n_mails / 100 + 1
        assert (lengths <= n_chars).sum() >= (pct - 1) * n_mails / 100 - 1


def test_top_terms_include_all_heavy_hitters_and_no_rare_terms(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    stop_words = {
        row["word"]
        for row in read_table_rows(data_dir, "stop_words")
        if row["list_name"] == "counting"
    }
    rows = profile.approx_top_terms(spark, data_dir).collect()
    for target in (0, 1):
        terms = (
            term
            for text in load_class_texts(data_dir, target)
            for term in brute_force.terms(text)
        )
        counts = Counter(term for term in terms if term not in stop_words)
        n_class, reported = counts.total(), {
            row.term: row for row in rows if row.target == target
        }
        assert {
            term for term, count in counts.items() if 500 * count >= n_class
        } <= reported.keys()
        for term, row in reported.items():
            assert row.n_class == n_class
            assert abs(row.n_estimate - counts[term]) <= n_class / 1000 <= counts[term]


def test_approx_auc_is_close_to_exact_auc(spark, data_dir):
    expected = run_sql(data_dir, evaluation_queries.AUC_FROM_SCORES_SQL)
    assert_same_rows(
        evaluation_queries.approx_auc(spark, data_dir), expected, tolerance=0.0025
    )


def test_approx_auc_is_accurate_for_tightly_clustered_scores(spark):
    score_expr = "if(id % 5 = 0, 1D, 1 - 1e-13 * (pmod(hash(id), 1000) + 300 * (1 - id % 2))) AS score"
    scored_df = spark.range(200_000).selectExpr(
        "int(id % 7 = 0) AS model", "int(id % 2) AS label", score_expr
    )
    exact_df = evaluation.compute_metrics(
        evaluation.count_labels_by_score(scored_df, ["model"]), ["model"]
    )
    assert_same_rows(
        sketches.estimate_auc(scored_df, ["model"]),
        exact_df.select("model", "n_spam", "n_ham", "auc"),
        0.0025,
    )


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (1, 0.9),
        (1, 0.5),
        (0, 0.5),
        (1, 0.4),
        (0, 0.3),
        (0, 0.2),
        (0, 0.2),
        (0, 0.1),
    ]
    scored_df = create_small_dataframe(spark, rows, "label int, score double")
    confusion_df = evaluation.count_outcomes(scored_df, []).withColumn(
        "hard_auc", measures.hard_auc()
    )
    assert_same_rows(confusion_df, [(2, 1, 1, 4, 11 / 15)])
    label_counts_df = evaluation.count_labels_by_score(scored_df, [])
    metrics_df = evaluation.compute_metrics(label_counts_df, []).select(
        "accuracy", "f1", "auc", "clipped_loss"
    )
    assert_same_rows(metrics_df, [(0.75, 2 / 3, 0.9, 0.414534)], tolerance=1e-6)
    assert (
        evaluation.compute_metrics(label_counts_df, [], inclusive=False).first().f1
        == 0.5
    )
