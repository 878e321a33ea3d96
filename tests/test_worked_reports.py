"""Test complex reports against results computed by hand or with pandas instead of SQL."""

from math import sqrt

import numpy as np
import pandas as pd
import pytest
from stargauge.plans import bias_model, ingest, profile
from tests import brute_force, samples
from tests.helpers import assert_rows_equal


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    earlier = samples.NEW_YEAR.replace(year=2024)
    later = samples.NEW_YEAR
    # The last three lines are intentionally malformed.
    lines = ["1::01::4::0", "1::2::4.2::0", "1::1::NA::0", "1::1::4", ""]
    tables = {
        "ratings": [(1, 1, 3.0, 0), (2, 1, 3.0, 0), (2, 2, 4.5, 0), (None, 9, 1.0, 0)],
        "movies": [
            (1, "Twin", "Docu-Drama"),
            (2, "Twin", "Comedy|Drama"),
            (3, "Twin", "Romance"),
        ],
        "rating_lines": [("a", line) for line in lines],
        "movie_lines": [("m", "1::One::War")],
        "test_ratings": [(0, 1, 1, 4.0, 0), (1, 1, 7, 2.0, 0), (2, 1, 1, None, 0)],
        "model_runs": [
            (1, "a", 2.0, later),
            (2, "a", 1.0, earlier),
            (3, "B", None, later),
        ],
        "run_predictions": [(run, row, 3.0) for run in (1, 1, 2) for row in (0, 1, 5)]
        + [(3, 0, 3.5), (3, 1, float("nan"))],
    }
    return samples.write_input_tables(tmp_path_factory.mktemp("tiny"), tables)


def test_descriptive_report(spark, tiny_dir):
    def make_row(question, n, value=None, item=None, title=None, genres=None):
        return question, value, item, title, genres, n

    genre_counts = {"Drama": 3, "Comedy": 1, "Thriller": 0, "Romance": 0}
    expected = [
        make_row(*pair)
        for pair in [("rows", 4), ("columns", 6), ("users", 3), ("items", 3)]
    ]
    expected += [make_row("rating_equals", 0, 0.0), make_row("rating_equals", 2, 3.0)]
    expected += [
        make_row("genre_match", n, genres=genre) for genre, n in genre_counts.items()
    ]
    expected += [make_row("most_rated", 2, None, 1, "Twin", "Docu-Drama")]
    expected += [
        make_row("top_rating", *pair) for pair in [(2, 3.0), (1, 4.5), (1, 1.0)]
    ]
    expected += [make_row("fraction", 3, 0.0), make_row("fraction", 1, 0.5)]
    assert_rows_equal(profile.descriptive_report(spark, tiny_dir), expected)


def test_explore_dataset_writes_expected_tables(spark, tiny_dir, tmp_path):
    profile.explore_dataset(spark, tiny_dir, str(tmp_path))
    items_df, shared_titles_df, incomplete_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("items", "shared_titles", "incomplete_ratings")
    )
    assert_rows_equal(
        items_df.drop("genres"), [(1, "Twin", 2), (2, "Twin", 1), (9, None, 1)]
    )
    assert_rows_equal(
        shared_titles_df.select("item_id", "n", "n_ids"), [(1, 2, 2), (2, 1, 2)]
    )
    assert_rows_equal(
        incomplete_df.select("user_id", "item_id", "title"), [(None, 9, None)]
    )


def test_rating_file_audit(spark, tiny_dir):
    assert_rows_equal(
        ingest.rating_file_audit(spark, tiny_dir), [("a", 5, 2, 2, 1, 1, 1)]
    )


def test_rmse_reports_skipped_row_count(spark, tiny_dir):
    assert_rows_equal(bias_model.bias_model_rmse(spark, tiny_dir), [(1, 1, 1.0)])


def test_alternating_bias_effects_match_pandas(spark, awkward_dir):
    train = brute_force.read_complete_ratings(awkward_dir)
    deviations = train.rating - train.rating.mean()
    fixed_bias = 0
    effects_by_kind = {}
    for kind in ("item", "user") * 10:
        residuals = (deviations - fixed_bias).groupby(train[f"{kind}_id"])
        effects_by_kind[kind] = pd.DataFrame(
            {"n": residuals.size(), "effect": residuals.sum() / (residuals.size() + 1)}
        )
        fixed_bias = train[f"{kind}_id"].map(effects_by_kind[kind].effect)
    expected = [
        (kind, *row)
        for kind, effects in effects_by_kind.items()
        for row in effects.itertuples()
    ]
    assert_rows_equal(bias_model.alternating_bias_effects(spark, awkward_dir), expected)
