"""Tests for scoring, tuning curves, cross-validation, confidence intervals, blends and stored results."""

import numpy as np
import pandas as pd
import pytest

from stargauge.evaluation.errors import out_of_fold_predictions, score
from stargauge.evaluation.intervals import rmse_interval
from stargauge.plans import bias_model
from stargauge.sources.tables import create_small_dataframe
from tests import brute_force
from tests.helpers import assert_rows_equal, settings, table


def make_predictions_df(spark, *rows):
    return create_small_dataframe(spark, rows, "rating double, prediction double")


@pytest.mark.parametrize("missing", [None, float("nan"), float("inf")])
def test_score_is_null_when_prediction_is_missing(spark, missing):
    predictions_df = make_predictions_df(
        spark, (4.0, 3.0), (2.0, missing), (None, None)
    )
    assert_rows_equal(score(predictions_df), [(2, 1, None)])


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_out_of_fold_predictions_equal_five_separate_fits(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    predictions_pdf = bias_model.cross_validate_bias_model(spark, data_dir).toPandas()
    assert len(predictions_pdf) == len(brute_force.read_complete_ratings(data_dir))
    assert predictions_pdf.prediction.isna().any()
    for fold, holdout_pdf in predictions_pdf.groupby("fold"):
        expected = brute_force.predict_bias(
            predictions_pdf[predictions_pdf.fold != fold], holdout_pdf
        )
        np.testing.assert_allclose(holdout_pdf.prediction, expected, atol=1e-9)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_rmse_interval_approximates_large_reference_bootstrap(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train, test = (
        brute_force.read_complete_ratings(data_dir, name)
        for name in ("ratings", "test_ratings")
    )
    squared_errors = (
        ((test.rating - brute_force.predict_bias(train, test)) ** 2).dropna().to_numpy()
    )
    resampled = np.random.default_rng(0).choice(
        squared_errors, (20_000, len(squared_errors))
    )
    bounds = np.quantile(np.sqrt(resampled.mean(axis=1)), [0.025, 0.975])

    actual = bias_model.bootstrap_rmse_interval(spark, data_dir).first()
    assert (actual.n_scored, actual.rmse) == (
        len(squared_errors),
        pytest.approx(np.sqrt(squared_errors.mean())),
    )
    assert [actual.lower, actual.upper] == pytest.approx(
        bounds, abs=0.1 * (bounds[1] - bounds[0])
    )


def test_bootstrap_resamples_preserve_sample_size(spark):
    constant_error_df = make_predictions_df(spark, *[(4.0, 2.0)] * 101)
    assert_rows_equal(
        rmse_interval(constant_error_df, level=1.0), [(101, 2.0, 2.0, 2.0)]
    )
