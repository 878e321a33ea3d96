"""Test that every job with a SQL specification returns the same results as that SQL."""

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from stargauge.operators.lookup import HotKeyProfile
from stargauge.plans.registry import get_all_jobs
from stargauge.session import run_concurrently
from stargauge.sources.tables import Tables
from tests.helpers import assert_rows_equal, run_sql

JOBS = get_all_jobs()


def get_sql_specification(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("name", [name for name in JOBS if get_sql_specification(name)])
def test_job_matches_sql_specification(spark, small_dir, awkward_dir, empty_dir, name):
    def assert_matches_sql(data_dir: str) -> None:
        columns, expected = run_sql(data_dir, get_sql_specification(name))
        result_df = JOBS[name](spark, data_dir)
        assert result_df.columns == columns
        assert_rows_equal(result_df, expected, note=data_dir)

    run_concurrently(
        spark,
        [
            partial(assert_matches_sql, path)
            for path in (small_dir, awkward_dir, empty_dir)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "enrich_ratings",
        "bias_residuals",
        "predict_regularized_genre_bias",
    ],
)
def test_salted_joins_match_sql_specification(
    spark, skewed_dir, without_broadcast, name
):
    assert HotKeyProfile(Tables(spark, skewed_dir)["ratings"]).salts(["user_id"])
    assert_rows_equal(
        JOBS[name](spark, skewed_dir),
        run_sql(skewed_dir, get_sql_specification(name))[1],
    )
