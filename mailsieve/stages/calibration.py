"""Post-classifier stages that calibrate the ``score`` into a probability and select a decision threshold.

Fit them on held-out scored mail, since a classifier's scores on its own training data are overconfident.
Both aggregate label counts per distinct score, so a mass mailing reduces to one row. Rows with a null or NaN score are
ignored when fitting and produce null outputs. ``InputError`` is raised if the remaining rows are missing a class.
"""

import logging
import math
from fractions import Fraction

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, nanvl, posexplode

from mailsieve.errors import InputError
from mailsieve.functions.labels import sigmoid
from mailsieve.operators.evaluation import count_labels_by_score
from mailsieve.operators.ordering import add_running_sums
from mailsieve.stages.base import Stage, param
from mailsieve.storage import materialize

_log = logging.getLogger(__name__)


class SigmoidCalibration(Stage, Model):
    """Adds a spam ``probability`` column whose log odds are a linear function of the score."""

    slope = param(
        "slope", "the log odds that one unit of score adds", TypeConverters.toFloat
    )
    intercept = param(
        "intercept", "the log odds at a score of 0", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        log_odds = self.getOrDefault("slope") * _score_column() + self.getOrDefault(
            "intercept"
        )
        return dataset.withColumn("probability", sigmoid(log_odds))


class ScoreThresholdModel(Stage, Model):
    """Sets ``predicted`` to 1 if the score is above the threshold, and to 0 otherwise."""

    threshold = param(
        "threshold", "the highest score that passes as ham", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "predicted", (_score_column() > self.getOrDefault("threshold")).cast("int")
        )


class SigmoidCalibrator(Stage, Estimator, HasLabelCol):
    """Platt scaling (Platt, 1999): fits a logistic regression on the score.

    Targets are smoothed with Laplace's rule of succession, so the slope is finite even for separable classes.
    """

    defaults = {"labelCol": "target"}

    def _fit(self, dataset: DataFrame) -> SigmoidCalibration:
        counts_df, n_spam, n_ham = _count_scored_labels(dataset, self.getLabelCol())
        spam_weight = col("n_spam") * ((n_spam + 1) / (n_spam + 2)) + col("n_ham") / (
            n_ham + 2
        )
        weights = array(col("n_spam") + col("n_ham") - spam_weight, spam_weight)
        train_df = counts_df.select(
            array_to_vector(array("score")).alias("features"), posexplode(weights)
        )
        model = LogisticRegression(labelCol="pos", weightCol="col", tol=1e-9).fit(
            train_df
        )
        return SigmoidCalibration(
            slope=float(model.coefficients[0]), intercept=model.intercept
        )


class FalsePositiveRateLimiter(Stage, Estimator, HasLabelCol):
    """Selects the lowest threshold that keeps the expected false positive rate on new ham at or below ``maxRate``.

    A new ham mail that is exchangeable with the n calibration ham mails is equally likely to take any of the n + 1
    ranks. The threshold is therefore their k-th highest score, where k = ``floor(maxRate * (n + 1))``; scores equal to
    it are not flagged. If there is too little ham for k to reach 1, nothing is flagged.
    """

    maxRate = param(
        "maxRate",
        "the largest share of ham that may be flagged",
        TypeConverters.toFloat,
    )
    defaults = {"labelCol": "target", "maxRate": 0.01}

    def _fit(self, dataset: DataFrame) -> ScoreThresholdModel:
        if not 0 < (rate := self.getOrDefault("maxRate")) < 1:
            raise InputError(f"maxRate must lie between 0 and 1, not {rate}")
        counts_df, _, n_ham = _count_scored_labels(dataset, self.getLabelCol())
        if not (rank := math.floor(Fraction(str(rate)) * (n_ham + 1))):
            _log.warning(
                "%d ham mails cannot vouch for a false alarm rate of %g, so nothing is flagged",
                n_ham,
                rate,
            )
            return ScoreThresholdModel(threshold=math.inf)
        ranked_df = add_running_sums(
            counts_df.filter("n_ham > 0"), [], [desc("score")], ["n_ham"]
        )
        return ScoreThresholdModel(
            threshold=ranked_df.filter(col("n_ham_so_far") >= rank)
            .agg(F.max("score"))
            .first()[0]
        )


def _score_column() -> Column:
    return nanvl(col("score").cast("double"), lit(None))


def _count_scored_labels(
    scored_df: DataFrame, label_col: str
) -> tuple[DataFrame, int, int]:
    """Return ``count_labels_by_score`` for the rows that have a score, along with their spam and ham totals."""
    df = scored_df.select(
        _score_column().alias("score"),
        col(label_col).eqNullSafe(1).cast("int").alias("label"),
    )
    counts_df = materialize(count_labels_by_score(df.filter("score IS NOT NULL"), []))
    n_spam, n_ham = counts_df.agg(F.sum("n_spam"), F.sum("n_ham")).first()
    if not (n_spam and n_ham):
        raise InputError(
            f"the calibration set lacks a class: it has {n_spam or 0} spam and {n_ham or 0} ham mails"
        )
    return counts_df, n_spam, n_ham
