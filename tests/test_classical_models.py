"""Tests for linear models against exact optima, decision trees against exhaustive search, and model persistence."""

import logging
import math
import random
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest
from mailsieve.models.batches import unpack_lists
from mailsieve.models.features import Corpus
from mailsieve.models.linear import INTERCEPT, LinearModel
from mailsieve.operators.splits import Split
from mailsieve.queries.inputs import load_training_corpus
from mailsieve.runtime import create_small_dataframe
from tests import brute_force
from tests.optima import extract_weights
from tests.support import assert_same_rows, read_table_rows

VECTOR_SCHEMA = (
    "mail_id bigint, target int, term_ids array<bigint>, values array<double>"
)


def build_train_matrix(data_dir):
    """Return the vocabulary, dense term count matrix and -1/+1 labels of the training set."""
    stop_words = {
        row["word"]
        for row in read_table_rows(data_dir, "stop_words")
        if row["list_name"] == "cleaning"
    }
    train_mails = brute_force.train_test_split(
        read_table_rows(data_dir, "mails"), "mail_id"
    )[0]
    documents = [
        brute_force.terms(brute_force.cleaned(mail["email"], stop_words))
        for mail in train_mails
    ]
    column_by_term = {
        term: column
        for column, term in enumerate(
            sorted({term for document in documents for term in document})
        )
    }
    counts = np.zeros((len(train_mails), len(column_by_term)))
    for row, document in enumerate(documents):
        np.add.at(counts[row], [column_by_term[term] for term in document], 1)
    return (
        list(column_by_term),
        counts,
        np.array([1 if mail["label"] == "spam" else -1 for mail in train_mails]),
    )


def compute_tfidf(counts):
    tfidf = counts * (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1)
    return tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)


@pytest.fixture(scope="module")
def vectors():
    """Return sparse vectors over nine terms, including empty vectors and duplicates with conflicting labels."""
    rng, rows = random.Random(3), []
    for mail_id in range(70):
        term_ids = sorted(rng.sample(range(9), rng.randint(0, 4)))
        values = [rng.choice([0.02, 0.25, 0.9]) for _ in term_ids]
        rows.append(
            (
                mail_id,
                int(rng.random() < 0.15 + 0.6 * (2 in term_ids or 5 in term_ids)),
                term_ids,
                values,
            )
        )
    return rows


class SparseTrainingSet:
    """Sparse training set for the largest dataset, where dense matrices would be too slow."""

    def __init__(self, corpus):
        self.corpus = corpus
        self.mails = corpus.vectors.rows.toArrow()
        self.terms = (
            corpus.features.vocabulary.toArrow().sort_by("term_id")["term"].to_pylist()
        )
        self.columns, self.offsets = unpack_lists(self.mails["term_ids"])
        self.rows = np.arange(len(self.mails)).repeat(np.diff(self.offsets))
        self.signs = 2 * self.mails["target"].to_numpy() - 1

    def fit(self, estimator, feature_col):
        """Fit the estimator and return the feature values, weights, intercept and margins times the -1/+1 labels."""
        values = unpack_lists(self.mails[feature_col])[0]
        weights, intercept = extract_weights(
            estimator.fit(self.corpus).table, self.terms
        )
        return (
            values,
            weights,
            intercept,
            self.signs * (self.times(values, weights) + intercept),
        )

    def times(self, values, weights):
        return np.bincount(self.rows, values * weights[self.columns], len(self.mails))

    def transposed_times(self, values, row_weights):
        return np.bincount(
            self.columns, values * row_weights[self.rows], len(self.terms)
        )

    def dual_point(self, values, alphas):
        """Return the dual variables, scaled down to equal class sums, and their L2 penalty.

        An unregularized intercept requires equal class sums for dual feasibility.
        """
        class_sums = np.bincount(self.signs > 0, alphas)
        balanced_alphas = (
            alphas * class_sums.min() / class_sums[(self.signs > 0).astype(int)]
        )
        return (
            balanced_alphas,
            (self.transposed_times(values, balanced_alphas * self.signs) ** 2).sum()
            / 2,
        )


@pytest.fixture(scope="module")
def large(spark, data_root):
    return SparseTrainingSet(load_training_corpus(spark, str(data_root / "sf0.1")))


@pytest.mark.parametrize("route", ["tiny_arrow_batches", "nothing_fits"])
def test_margin_is_independent_of_word_order(spark, request, route):
    request.getfixturevalue(route)
    weights = {"aa": 0.1, "bb": 0.2, "cc": -0.1, "dd": -0.2}
    model = LinearModel(
        create_small_dataframe(
            spark, [*weights.items(), (INTERCEPT, 0.0)], "term string, weight double"
        )
    )
    texts = [*map(" ".join, permutations(weights)), None, "aa " * 10 + "unknown"]
    scored_df = model.score(
        create_small_dataframe(spark, list(enumerate(texts)), "id int, email string"),
        ["id"],
    )
    expected = [(i, 4, 0.0, 0) for i in range(24)] + [
        (24, 0, 0.0, 0),
        (25, 10, math.fsum([0.1] * 10), 1),
    ]
    assert_same_rows(scored_df, expected, tolerance=0)


def traverse_preorder(tree_df, node_id=1):
    """Yield tree nodes without their IDs in preorder, visiting the subtree below the threshold first."""
    nodes = {node.node_id: node for node in tree_df.collect()}
    stack = [node_id]
    while stack:
        node = nodes.pop(stack.pop())
        yield node.n_mails, node.n_spam, node.term_id, node.threshold
        stack += [node.first_child + 1, node.first_child] if node.term_id >= 0 else []
    assert not nodes


def build_reference_tree(rows):
    """Return the preorder nodes of a tree built by exhaustive search over terms and thresholds, in exact arithmetic."""

    def gini_impurity(subset):
        n_spam = sum(row[1] for row in subset)
        return Fraction(n_spam * (len(subset) - n_spam), len(subset))

    node = (len(rows), sum(row[1] for row in rows))
    candidate_splits = []
    for term_id in range(9) if gini_impurity(rows) else ():
        for threshold in {dict(zip(row[2], row[3])).get(term_id, 0.0) for row in rows}:
            right_rows = [
                row
                for row in rows
                if dict(zip(row[2], row[3])).get(term_id, 0) > threshold
            ]
            left_rows = [row for row in rows if row not in right_rows]
            if right_rows and left_rows:
                candidate_splits.append(
                    (
                        gini_impurity(right_rows) + gini_impurity(left_rows),
                        term_id,
                        threshold,
                        left_rows,
                        right_rows,
                    )
                )
    if not candidate_splits:
        return [(*node, -1, 0.0)]
    _, term_id, threshold, left_rows, right_rows = min(candidate_splits)
    return [
        (*node, term_id, threshold),
        *build_reference_tree(left_rows),
        *build_reference_tree(right_rows),
    ]


def make_corpus(spark, rows):
    mails_df = create_small_dataframe(
        spark, rows, "mail_id int, split_name string, target int, email string"
    )
    n_train = sum(row[1] == "train" for row in rows)
    return Corpus.prepare(
        Split(mails_df, {"train": n_train, "test": len(rows) - n_train}), "mail_id", ()
    )


def test_tfidf_matches_hand_computed_values(spark):
    corpus = make_corpus(spark, [(1, "train", 0, "aa aa bb"), (2, "train", 1, "bb cc")])
    tfidf_df = corpus.features.tfidf(corpus.cleaned.rows, ["mail_id"])
    assert_same_rows(
        tfidf_df,
        [
            (1, "aa", 0.942156),
            (1, "bb", 0.335176),
            (2, "bb", 0.579739),
            (2, "cc", 0.814802),
        ],
        1e-6,
    )
