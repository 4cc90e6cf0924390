"""Score raw emails with linear models stored as tables of ``term`` and ``weight``."""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, coalesce, col, lit, row_number, when

from mailsieve.errors import ModelError
from mailsieve.functions import text
from mailsieve.functions.labels import predict_by_sign
from mailsieve.operators.lookup import Lookup, find_row_indices_in_lists
from mailsieve.operators.vectors import build_term_entries

# Terms never contain parentheses, so this key cannot collide with a real term in a weight table.
INTERCEPT = "(intercept)"


def build_weight_table(weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join fitted weights to the vocabulary on ``term_id`` to build a weight table. The unmatched id is the intercept."""
    joined = weights.join(vocabulary.select("term_id", "term"), "term_id", "left")
    return joined.select(coalesce("term", lit(INTERCEPT)).alias("term"), "weight")


class LinearModel:
    """A linear model over the term counts of raw emails, backed by a weight table."""

    def __init__(self, weights: DataFrame):
        if weights.filter(col("term") == INTERCEPT).isEmpty():
            raise ModelError(f"the linear model has no {INTERCEPT} row")
        self.weights = Lookup(weights.select("term", "weight"), "term")

    def score(self, mails: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return each email's ``n_matched`` (term occurrences with a weight), ``margin`` and sign-based ``verdict``.

        ``key_cols`` must uniquely identify an email. Weights are summed within the row and rounded only once, so the
        margin does not depend on word order or partitioning.
        """

        def sum_weights(term_lists: pa.ListArray, weights: pa.RecordBatch) -> pa.Array:
            row_idx, offsets = find_row_indices_in_lists(term_lists, weights["term"])
            term_weights = weights["weight"].to_numpy()[row_idx].tolist()
            margins = pa.array(
                [
                    math.fsum(term_weights[start:end])
                    for start, end in pairwise(offsets)
                ],
                pa.float64(),
            )
            return pa.StructArray.from_arrays(
                [np.diff(offsets) - 1, margins], ["n_matched", "margin"]
            )

        terms = array_append(text.terms("email"), INTERCEPT)
        scored = self.weights.map_lists(
            mails, key_cols, terms, sum_weights, "_sums", "n_matched int, margin double"
        )
        return scored.select(*key_cols, "_sums.*").withColumn(
            "verdict", predict_by_sign(col("margin"))
        )

    def explain(
        self, mails: DataFrame, key_cols: Sequence[str], n_reasons: int = 3
    ) -> DataFrame:
        """Return the terms contributing most to each email's margin: up to ``n_reasons`` each for 'spam' and 'ham'.

        ``key_cols`` must uniquely identify an email. The result also has ``leans_to``, ``rank``, ``term``, ``n_times``,
        the term's ``contribution`` to the margin, and its ``share`` of all contributions towards that class. Ties are
        broken by code point order. Emails with no weighted terms produce no rows.
        """
        contribution = col("contribution")
        class_window = Window.partitionBy(*key_cols, "leans_to")
        ranking_cols = {
            "rank": row_number().over(
                class_window.orderBy(F.abs(contribution).desc(), "term")
            ),
            "share": contribution / F.sum(contribution).over(class_window),
        }
        return (
            build_term_entries(mails, key_cols, text.terms("email"), self.weights)
            .withColumn("contribution", col("n_times") * col("weight"))
            .filter(contribution != 0)
            .withColumn("leans_to", when(contribution > 0, "spam").otherwise("ham"))
            .withColumns(ranking_cols)
            .filter(col("rank") <= n_reasons)
            .select(
                *key_cols,
                "leans_to",
                "rank",
                "term",
                "n_times",
                "contribution",
                "share",
            )
        )
