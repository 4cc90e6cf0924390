"""Label encodings and decision rules that map model output to a class. Spam is always the positive class."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, signum, when

HAM = "ham"
SPAM = "spam"


def is_spam(label: Column) -> Column:
    """Return 1 if the label is exactly 'spam', else 0. Unknown and null labels count as ham."""
    return label.eqNullSafe(SPAM).cast("int")


def not_ham(label: Column) -> Column:
    """Return 0 if the label is exactly 'ham', else 1. Unknown and null labels count as spam."""
    return (~label.eqNullSafe(HAM)).cast("int")


def to_signed_label(target: Column) -> Column:
    """Convert a 0/1 target to -1/+1."""
    return target * 2 - 1


def is_probability(score: Column) -> Column:
    """Check whether the score is in [0, 1]. False for NaN."""
    return score.between(0.0, 1.0)


def predict_by_threshold(
    score: Column, *, inclusive: bool, threshold: float = 0.5
) -> Column:
    """Return 1 above the threshold (or at it, if ``inclusive``), else 0. Null if the score is not a probability."""
    is_positive = score >= threshold if inclusive else score > threshold
    return when(is_probability(score), is_positive.cast("int"))


def predict_by_sign(margin: Column) -> Column:
    """Return 1 for spam, -1 for ham and 0 if the margin is exactly zero."""
    return signum(margin).cast("int")


def sigmoid(logit: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-logit))
