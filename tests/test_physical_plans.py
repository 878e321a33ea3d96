"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from stargauge.models.bias import compute_item_means
from stargauge.models.genre import GenreModel
from stargauge.operators.catalog import count_ratings_by_item
from stargauge.operators.genres import count_user_combinations, count_user_genres
from stargauge.operators.histograms import (
    compute_activity_counts,
    compute_log_histograms,
)
from stargauge.operators.lookup import RepeatedLookups, lookup
from stargauge.plans.genres import user_genre_counts
from stargauge.sources.scratch import Scratch, materialize
from stargauge.sources.tables import Tables
from stargauge.workflows.backtest import backtest
from tests import samples
from tests.helpers import collect_sorted_rows, settings


@pytest.fixture
def executed_plan(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def tables(spark, small_dir) -> Tables:
    return Tables(spark, small_dir)


def test_item_means_push_down_filters_and_prune_timestamp_column(tables, executed_plan):
    plan = executed_plan(compute_item_means(tables["ratings"]))
    assert (
        "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id), IsNotNull(rating)]"
        in plan
    )
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan


def test_catalog_join_reuses_aggregation_partitioning(
    tables, without_broadcast, executed_plan
):
    plan = executed_plan(count_ratings_by_item(tables["ratings"], tables["movies"]))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.index("Join") < plan.index("partial_count")


def test_user_histograms_share_one_scan(tables, executed_plan):
    plan = executed_plan(
        compute_log_histograms(
            compute_activity_counts(tables["ratings"], tables["movies"])
        )
    )
    assert len(re.findall(r"FileScan parquet \[user_id", plan)) == 1


def test_small_lookup_prefilters_large_table_with_broadcast_semi_join(
    spark, executed_plan
):
    large_df = materialize(
        spark.range(100_000).selectExpr("id", "xxhash64(id) AS value")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        result_df = lookup(spark.range(-1, 3), large_df, "id")
        assert re.search(r"BroadcastHashJoin .* LeftSemi", executed_plan(result_df))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        spark.range(-1, 3).join(large_df, "id", "left")
    )


def test_repeated_lookups_shuffle_only_lookup_table(
    tables, without_broadcast, executed_plan
):
    ratings = tables["ratings"]
    item_means = materialize(compute_item_means(ratings))
    with RepeatedLookups(ratings) as lookups:
        lookups.join(item_means, "item_id")
        second_join_df = lookups.join(item_means, "item_id")
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((\w+).*ENSURE_REQ",
            executed_plan(second_join_df),
        )
        assert shuffle_keys == ["_table_item_id"]
        assert collect_sorted_rows(second_join_df) == collect_sorted_rows(
            lookup(ratings, item_means, "item_id")
        )


def assert_repartitioned_before_aggregation(plan: str) -> None:
    """Assert that the last shuffle repartitions raw rows by user, with no map-side partial count."""
    exchange, upstream_plan = plan.split("Exchange hashpartitioning(", 1)[1].split(
        "\n", 1
    )
    assert exchange.startswith("user_id") and "REPARTITION_BY_NUM" in exchange
    assert "partial_count" not in upstream_plan


@pytest.fixture
def taste_plans(monkeypatch, executed_plan) -> list[str]:
    plans, original_keep = [], Scratch.keep

    def capture_plan(scratch, df):
        if "tastes" in df.columns:
            plans.append(executed_plan(df))
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", capture_plan)
    return plans


@pytest.mark.parametrize("count", [count_user_combinations, count_user_genres])
def test_genre_counts_repartition_before_aggregation(tables, executed_plan, count):
    assert_repartitioned_before_aggregation(
        executed_plan(count(tables["ratings"], tables["movies"]))
    )


def test_genre_model_fit_repartitions_before_aggregation(tables, taste_plans):
    GenreModel.fit(tables["ratings"], tables["movies"])
    assert_repartitioned_before_aggregation(*taste_plans)


def test_backtest_explodes_ratings_by_year_only_after_shuffle(tables, taste_plans):
    backtest(tables["ratings"], tables["movies"])
    assert_repartitioned_before_aggregation(*taste_plans)


def test_backtest_computes_item_means_and_later_years_once(tables, taste_plans):
    backtest(tables["ratings"], tables["movies"])
    _, per_rating_plan = taste_plans[0].split("REPARTITION_BY_NUM", 1)
    assert per_rating_plan.count("filter(active") == 1
    assert "total" not in per_rating_plan


def test_wide_table_partition_count_scales_with_ratings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stargauge.operators.lookup._ROWS_PER_TASK", 50)
    rows_by_table = {
        "ratings": [(user, 1, 3.0, 0) for user in range(1000)],
        "movies": [(1, "", "a|b")],
    }
    counts_df = user_genre_counts(
        spark,
        samples.write_input_tables(tmp_path / "data", rows_by_table),
        str(tmp_path),
    )
    assert set(collect_sorted_rows(counts_df)) == {
        (user, genre, 1) for user in range(1000) for genre in "ab"
    }
    assert len(list(tmp_path.glob("wide/*.parquet"))) >= 20


def test_genre_model_partition_count_scales_with_users(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr("stargauge.models.genre._USERS_PER_TASK", 5, raising=False)
    ratings = spark.range(400).selectExpr(
        "id AS user_id", "1L AS item_id", "id % 5 + 1D AS rating"
    )
    model = GenreModel.fit(ratings, spark.sql("SELECT 1L AS item_id, 'a|b' AS genres"))
    predictions_df = model.predict(ratings.filter("user_id < 10"))
    assert predictions_df.rdd.getNumPartitions() >= 80
    assert collect_sorted_rows(predictions_df) == [
        (user, 1, user % 5 + 1, user % 5 + 1) for user in range(10)
    ]


def test_hot_user_does_not_trigger_reshuffle_of_all_counts(
    spark, without_broadcast, executed_plan
):
    ratings = spark.range(9000).selectExpr(
        "if(id % 2 = 0, 0, id) AS user_id", "id % 3 AS item_id"
    )
    movies = spark.range(3).selectExpr(
        "id AS item_id", "'' AS title", "concat('a|', id) AS genres"
    )
    counts_by_chart = compute_activity_counts(
        materialize(ratings).selectExpr("*", "3D rating", "0L ts"), movies
    )
    for name, expected_total in (("user", 9000), ("user_genre", 18_000)):
        plan_above_union, _ = executed_plan(counts_by_chart[name]).split("Union")
        assert "Exchange" not in plan_above_union
        assert sum(row.n for row in counts_by_chart[name].collect()) == expected_total
