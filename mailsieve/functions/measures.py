"""Evaluation metrics as column expressions.

Metrics for hard predictions read the confusion matrix columns ``tp``, ``fp``, ``fn`` and ``tn``, with spam as the
positive class.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

OUTCOMES = ("tp", "fp", "fn", "tn")
# Two ways to avoid an infinite loss: clip probabilities away from 0 and 1, or cap the per-row loss.
PROBABILITY_EPSILON = 1e-7
MAX_LOSS = 100.0


def confusion_counts(target: Column, prediction: Column) -> list[Column]:
    """Return aggregates for the four confusion matrix counts, given a 0/1 target and a boolean prediction."""
    is_spam = target == 1
    conditions = (
        is_spam & prediction,
        ~is_spam & prediction,
        is_spam & ~prediction,
        ~is_spam & ~prediction,
    )
    return [
        count_if(condition).alias(name) for name, condition in zip(OUTCOMES, conditions)
    ]


def row_count() -> Column:
    """Return the number of predictions."""
    return expr("tp + fp + fn + tn")


def accuracy() -> Column:
    """Return the fraction of correct predictions."""
    return try_divide(expr("tp + tn"), row_count())


def error_rate() -> Column:
    """Return the fraction of incorrect predictions."""
    return try_divide(expr("fp + fn"), row_count())


def f1() -> Column:
    """Return the F1 score for the spam class, or 0 if it is undefined."""
    return expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)")


def hard_auc() -> Column:
    """Return the AUC of hard predictions, which equals the mean per-class recall. Null if either class is absent."""
    return expr("(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2")


def clipped_loss(target: Column, score: Column) -> Column:
    """Return the cross-entropy loss, with the probability clipped to stay ``PROBABILITY_EPSILON`` away from 0 and 1."""
    probability = _target_probability(target, score)
    return -log(
        least(
            greatest(probability, lit(PROBABILITY_EPSILON)),
            lit(1 - PROBABILITY_EPSILON),
        )
    )


def capped_loss(target: Column, score: Column) -> Column:
    """Return the cross-entropy loss, capped at ``MAX_LOSS``."""
    probability = _target_probability(target, score)
    return when(probability > 0, least(-log(probability), lit(MAX_LOSS))).otherwise(
        MAX_LOSS
    )


def _target_probability(target: Column, score: Column) -> Column:
    return when(target == 1, score).otherwise(1 - score)
