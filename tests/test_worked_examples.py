"""Check query results on a small synthetic dataset against hand-computed values."""

import hashlib
from datetime import datetime
from math import hypot, log, prod, sqrt

import pytest

from mailsieve.queries.catalog import all_queries
from mailsieve.sources.tables import table_path
from tests.support import assert_same_rows, write_rows

TABLES = {
    "mails": [
        (1, 7, "ham", "the tea"),
        (2, 7, "ham", "Tea, jam"),
        (3, 7, "ham", "jam pot 1"),
        (4, 8, None, None),
        (5, 8, "ham", "tea " * 502),
        (6, 8, "spam", "win the win"),
    ],
    "inbox_mails": [
        *[(1, 7, datetime(2024, 1, 1, 23), datetime(2024, 1, 5), "WIN win")] * 2,
        (2, 7, datetime(2024, 1, 1, 8), datetime(2024, 1, 1, 9), "the tea"),
        (3, 8, None, datetime(2024, 1, 2), None),
    ],
    "linear_weights": [
        ("win", 1.0),
        ("the", 0.75),
        ("tea", -0.25),
        ("(intercept)", -0.5),
    ],
    "stop_words": [("the", "counting")],
    "mail_sequences": [(seq_id, 7, [0] * 30, 0) for seq_id in range(125)],
    "score_log": [
        (1, "m", 2, "test", 7, 0, 1, 0.8),
        (1, "m", 2, "test", 7, 0, 1, 0.8),
        (2, "m", 2, "test", 7, 0, 0, 0.5),
        (3, "m", 2, "test", 7, 0, 1, 0.5),
        (4, "m", 2, "test", 8, 0, 0, 0.2),
        (5, "m", 2, "test", 8, 0, -1, 0.9),
        (6, "m", 2, "test", 8, 0, 1, float("nan")),
        (7, "m", 1, "train", 7, 0, 1, 0.0),
    ],
}
TEST_LOSS = (-log(0.8 * 0.5 * 0.5) / 3 - log(0.8)) / 2
# Across the four training mails, 'tea' has a document frequency of 2 and every other term has 1. TEA and OTHER are the
# L2-normalized TF-IDF weights for a mail containing 'tea' and one other term.
IDFS = log(5 / 3) + 1, log(5 / 2) + 1
TEA, OTHER = (idf / hypot(*IDFS) for idf in IDFS)
CLASS_TFIDF_SUMS = {
    "tea": (1 + TEA, 0),
    "jam": (OTHER, 0),
    "win": (0, 2 / sqrt(5)),
    "the": (0, 1 / sqrt(5)),
}
TERM_LIKELIHOODS = {
    term: ((ham + 1) / (5 + TEA + OTHER), (spam + 1) / (4 + 3 / sqrt(5)))
    for term, (ham, spam) in CLASS_TFIDF_SUMS.items()
}


def compute_spam_probability(**weights):
    odds = (
        prod(
            (TERM_LIKELIHOODS[term][1] / TERM_LIKELIHOODS[term][0]) ** weight
            for term, weight in weights.items()
        )
        / 3
    )
    return odds / (1 + odds)


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("examples"))
    for table_name, rows in TABLES.items():
        write_rows(table_path(data_dir, table_name), table_name, rows)
    return data_dir


def test_assign_batches(spark, example_dir):
    expected = []
    for shard_no, ids in enumerate([range(33), range(33, 66), range(66, 100)]):
        shuffled_ids = sorted(
            ids, key=lambda seq_id: hashlib.md5(f"13:{seq_id}".encode()).hexdigest()
        )
        expected += [
            (seq_id, "train", shard_no, 0, slot, 32)
            for slot, seq_id in enumerate(shuffled_ids[:32])
        ]
        expected += [
            (seq_id, "train", shard_no, 1, slot, len(ids) - 32)
            for slot, seq_id in enumerate(shuffled_ids[32:])
        ]
    for shard_no, ids in enumerate([range(100, 108), range(108, 116), range(116, 125)]):
        expected += [
            (seq_id, "test", shard_no, 0, slot, len(ids))
            for slot, seq_id in enumerate(ids)
        ]
    assert_same_rows(all_queries()["assign_batches"](spark, example_dir), expected)
