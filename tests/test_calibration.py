"""Tests for probability calibration and decision thresholds, using NumPy references and held-out emails."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsieve.errors import InputError
from mailsieve.operators.evaluation import compute_reliability_bins
from mailsieve.runtime import create_small_dataframe
from mailsieve.stages.calibration import (
    FalsePositiveRateLimiter,
    ScoreThresholdModel,
    SigmoidCalibration,
    SigmoidCalibrator,
)
from tests.support import assert_same_rows

SCHEMA = "score double, target int"
UNSCORED_ROWS = [(None, 1), (math.nan, 0)]


def fit_reference_sigmoid(scores, targets):
    n_spam, n_ham = targets.sum(), (1 - targets).sum()
    smoothed_targets = np.where(
        targets == 1, (n_spam + 1) / (n_spam + 2), 1 / (n_ham + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    weights = np.zeros(2)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        weights -= np.linalg.solve(
            design.T * probs * (1 - probs) @ design,
            design.T @ (probs - smoothed_targets),
        )
    return weights


@pytest.mark.parametrize("gap", [1, 20], ids=["overlapping", "separable"])
def test_sigmoid_fit_matches_reference_platt_scaling(spark, gap):
    rng = np.random.default_rng(gap)
    targets = (rng.random(300) < 0.3).astype(int)
    scores = np.round(rng.normal(gap * targets), 1)
    model = SigmoidCalibrator().fit(
        create_small_dataframe(spark, [*zip(scores, targets), *UNSCORED_ROWS], SCHEMA)
    )
    actual = [model.getOrDefault(name) for name in ("slope", "intercept")]
    assert actual == pytest.approx(fit_reference_sigmoid(scores, targets), rel=1e-3)


def test_threshold_is_ham_score_quantile_and_ties_are_not_flagged(spark, many_ranges):
    ham_scores = [float(i // 3) for i in range(99)]
    scored_df = create_small_dataframe(
        spark,
        [(score, 0) for score in ham_scores] + [(23.0, 1), (23.5, 1), *UNSCORED_ROWS],
        SCHEMA,
    )
    model = FalsePositiveRateLimiter(maxRate=0.29).fit(scored_df)
    assert model.getOrDefault("threshold") == sorted(ham_scores)[-29] == 23
    assert_same_rows(
        model.transform(scored_df).groupBy("target").sum("predicted"), [(0, 27), (1, 1)]
    )


def test_insufficient_ham_flags_nothing_after_save_and_load(spark, tmp_path):
    scored_df = create_small_dataframe(spark, [(0.0, 0)] * 98 + [(1e300, 1)], SCHEMA)
    FalsePositiveRateLimiter(maxRate=0.01).fit(scored_df).save(f"{tmp_path}/cut")
    assert (
        ScoreThresholdModel.load(f"{tmp_path}/cut")
        .transform(scored_df)
        .agg(F.sum("predicted"))
        .first()[0]
        == 0
    )


def test_unscored_rows_get_null_predictions(spark):
    calibrated_df = SigmoidCalibration(slope=2.0, intercept=-1.0).transform(
        create_small_dataframe(spark, [*UNSCORED_ROWS, (0.5, 2)], SCHEMA)
    )
    predictions_df = (
        ScoreThresholdModel(threshold=0.0).transform(calibrated_df).drop("score")
    )
    assert_same_rows(predictions_df, [(1, None, None), (0, None, None), (2, 0.5, 1)])


def test_rejects_invalid_params_and_training_data(spark):
    with pytest.raises(InputError, match="0 spam and 1 ham"):
        SigmoidCalibrator().fit(
            create_small_dataframe(spark, [(0.5, None), *UNSCORED_ROWS], SCHEMA)
        )
    with pytest.raises(InputError, match="0 spam and 0 ham"):
        FalsePositiveRateLimiter().fit(create_small_dataframe(spark, [], SCHEMA))
    with pytest.raises(InputError, match="between 0 and 1"):
        FalsePositiveRateLimiter(maxRate=1.0).fit(
            create_small_dataframe(spark, [], SCHEMA)
        )


def test_reliability_bins_match_hand_computed_values(spark):
    scored_df = create_small_dataframe(
        spark,
        [(0.0, 0), (0.25, 0), (0.25, 1), (0.75, 1), (1.0, 1)],
        "score double, label int",
    )
    assert_same_rows(
        compute_reliability_bins(scored_df, [], 4),
        [(0, 1, 0.0, 0.0), (1, 2, 0.25, 0.5), (3, 2, 0.875, 1.0)],
    )
