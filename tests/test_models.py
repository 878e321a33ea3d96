"""Test the closed-form models against hand-computed results and pandas."""

import numpy as np
import pytest

from stargauge.evaluation.errors import score
from stargauge.models.bias import BiasModel, ItemModel, MeanModel
from stargauge.models.genre import GenreModel
from stargauge.sources.tables import Tables
from tests import samples
from tests.helpers import assert_rows_equal, collect_sorted_rows, table

HAND_COMPUTED_CASES = {
    "mean": (
        lambda train, movies, test: MeanModel.fit(train).predict(test),
        [3.5, 3.5, 3.5, 3.5, 3.5],
        1.072381,
    ),
    "item": (
        lambda train, movies, test: ItemModel.fit(train).predict(test),
        [3.5, 2.0, 4.25, 4.0, 3.0],
        0.782624,
    ),
    "item and user": (
        lambda train, movies, test: BiasModel.fit(train).predict(test),
        [3.75, 2.25, 3.916667, 4.416667, 2.0],
        0.357460,
    ),
    "shrunken item": (
        lambda train, movies, test: ItemModel.fit(train).predict(test, lam=1),
        [3.5, 2.75, 4.0, 3.875, 3.125],
        0.786607,
    ),
    "genre": (
        lambda train, movies, test: GenreModel.fit(train, movies).predict(test, lam=0),
        [4.125, 2.25, 3.75, 4.333333, 2.0],
        0.342073,
    ),
    "shrunken genre": (
        lambda train, movies, test: GenreModel.fit(train, movies).predict(test, lam=1),
        [3.9375, 2.25, 3.833333, 4.375, 2.0],
        0.337088,
    ),
}


@pytest.mark.parametrize("case", HAND_COMPUTED_CASES)
def test_predictions_match_hand_computed_values(spark, case):
    predict, expected, expected_rmse = HAND_COMPUTED_CASES[case]
    predictions_df = predict(
        table(spark, "ratings", samples.TRAIN),
        table(spark, "movies", samples.MOVIES),
        table(spark, "test_ratings", samples.TEST),
    )
    actual = [row.prediction for row in predictions_df.orderBy("row_id").collect()]
    assert actual == pytest.approx(expected, abs=1e-6)
    assert_rows_equal(score(predictions_df), [(5, 0, expected_rmse)], tolerance=1e-6)


def test_residuals_sum_to_zero_per_user(spark, awkward_dir):
    ratings = Tables(spark, awkward_dir)["ratings"]
    sums_df = (
        BiasModel.fit(ratings).residuals(ratings).groupBy("user_id").sum("residual")
    )
    np.testing.assert_allclose([row[1] for row in sums_df.collect()], 0, atol=1e-9)


def test_strong_regularization_reduces_genre_model_to_bias_model(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    train = tables["ratings"]
    test = tables.pairs("test_ratings")
    regularized_df = GenreModel.fit(train, tables["movies"]).predict(test, lam=1e12)
    assert_rows_equal(
        regularized_df, collect_sorted_rows(BiasModel.fit(train).predict(test))
    )


def test_save_and_load_preserves_predictions(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    train = tables["ratings"]
    test = tables.pairs("test_ratings")
    for model in (BiasModel.fit(train), GenreModel.fit(train, tables["movies"])):
        model_dir = str(tmp_path / type(model).__name__)
        model.save(model_dir)
        assert collect_sorted_rows(
            model.load(spark, model_dir).predict(test)
        ) == collect_sorted_rows(model.predict(test))
