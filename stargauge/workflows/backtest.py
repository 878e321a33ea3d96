"""Expanding-window backtest that predicts each year's ratings from prior years only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    posexplode,
    struct,
)

from stargauge.functions.metrics import rmse
from stargauge.functions.ratings import is_complete
from stargauge.models.genre import fit_user_effects, with_genre_evidence
from stargauge.operators.genres import item_genres
from stargauge.operators.lookup import (
    HotKeyProfile,
    lookup,
    aggregate_with_skew_handling,
)
from stargauge.sources.scratch import materialize
from stargauge.sources.tables import create_small_dataframe
from stargauge.workflows.leaderboard import closed_forms

# 2099-12-31 23:59:59 UTC. Larger timestamps, such as epoch milliseconds, are treated as invalid.
MAX_EPOCH_SECONDS = 4_102_444_799


def backtest(
    ratings: DataFrame, movies: DataFrame, item_lam: float = 1.0, genre_lam: float = 1.0
) -> DataFrame:
    """Return ``year, method, n_train, n_rows, n_scored, rmse`` for the six closed-form predictors.

    A row is scored if both its user and its item appear in earlier UTC years. Rows without a valid
    timestamp are excluded. The models for all years are fitted in the same shuffles, and user
    effects are fitted only for the years in which that user has ratings.
    """
    valid_df = ratings.filter(
        is_complete() & col("ts").between(1, MAX_EPOCH_SECONDS)
    ).selectExpr(
        "user_id",
        "item_id",
        "rating",
        "year(date_from_unix_date(int(ts DIV 86400))) AS year",
    )
    rating_aggs = count("*").alias("n"), F.sum("rating").alias("total")
    item_years = materialize(valid_df.groupBy("item_id", "year").agg(*rating_aggs))
    year_totals = _compute_prior_year_totals(item_years)
    rows_per_year = dict(year_totals.select("year", "n_rows").collect())
    item_aggs = collect_list(struct("year", "n", "total")).alias("past"), F.sum(
        "n"
    ).alias("n")
    items = (
        item_years.groupBy("item_id")
        .agg(*item_aggs)
        .join(item_genres(movies), "item_id", "left")
    )
    items = materialize(_add_prior_year_means(items, list(rows_per_year)))
    user_aggs = collect_set("year").alias("active"), count("*").alias("n")
    users = materialize(valid_df.groupBy("user_id").agg(*user_aggs))

    hot_keys = _census(valid_df, items, users, sum(rows_per_year.values()))
    items, users = items.drop("n"), users.drop("n")
    later_years = expr("filter(active, later -> later > year) AS later")
    train_df = lookup(valid_df, users, "user_id", census=hot_keys).filter(
        "year < array_max(active)"
    )
    train_df = train_df.select(*valid_df.columns[:3], later_years)
    features_df = lookup(train_df, items, "item_id", census=hot_keys).selectExpr(
        "user_id",
        "rating",
        "genre_list",
        "later",
        "transform(later, y -> mean_before[y]) AS means",
    )

    # A rating is training data for each later active year of its user; explode after the shuffle.
    def fit_by_year(df: DataFrame) -> DataFrame:
        exploded_df = df.selectExpr(
            "*", "inline(arrays_zip(later, means)) AS (year, item_mean)"
        )
        return fit_user_effects(exploded_df, ["user_id", "year"])

    user_effects = materialize(
        aggregate_with_skew_handling(features_df, "user_id", fit_by_year, hot_keys)
    )
    test_df = _select_item_stats_as_of_year(
        lookup(valid_df, items, "item_id", census=hot_keys)
    )
    scored_df = lookup(
        test_df, user_effects, ["user_id", "year"], "inner", census=hot_keys
    )
    scored_df = with_genre_evidence(scored_df.filter("n_i > 0")).join(
        broadcast(year_totals), "year"
    )
    predictors = closed_forms(item_lam, genre_lam)
    rmse_array = array(*map(rmse, predictors.values())).alias("errors")
    metrics_df = scored_df.groupBy("year").agg(count("*").alias("n_scored"), rmse_array)
    return (
        year_totals.join(metrics_df, "year", "left")
        .select("*", posexplode(lit(list(predictors))).alias("index", "method"))
        .fillna(0, ["n_scored"])
        .selectExpr(
            "year", "method", "n_train", "n_rows", "n_scored", "errors[index] AS rmse"
        )
    )


def _census(
    ratings: DataFrame, items: DataFrame, users: DataFrame, n_rows: int
) -> HotKeyProfile:
    """Build the hot key profile of ``ratings`` from precomputed item and user counts ``n``."""
    hot_keys = HotKeyProfile(ratings)
    hot_keys.use_counts(["item_id"], items, n_rows)
    hot_keys.use_counts(["user_id"], users, n_rows)
    # A user's total rating count is an upper bound on their count in any single year.
    hot_keys.use_counts(
        ["user_id", "year"], users.withColumn("year", explode("active")), n_rows
    )
    return hot_keys


def _compute_prior_year_totals(item_years: DataFrame) -> DataFrame:
    """Return each year's ``n_rows``, plus the count ``n_train`` and mean ``mu`` of prior years.

    There are at most 130 years, so the totals are safe to collect to the driver.
    """
    year_totals, n_train, train_sum = [], 0, 0.0
    for year, n_rows, year_sum in sorted(
        item_years.groupBy("year").sum("n", "total").collect()
    ):
        year_totals.append(
            (year, n_rows, n_train, train_sum / n_train if n_train else None)
        )
        n_train = n_train + n_rows
        train_sum = train_sum + year_sum
    schema = "year int, n_rows bigint, n_train bigint, mu double"
    return create_small_dataframe(item_years.sparkSession, year_totals, schema)


def _add_prior_year_means(items: DataFrame, years: list[int]) -> DataFrame:
    """Replace ``past`` with the year-keyed maps ``n_before`` and ``mean_before``.

    They hold each item's rating count and mean rating over all prior years.
    """
    prior_sums_sql = (
        "aggregate(filter(past, p -> p.year < y), (0L AS n, 0D AS total),"
        " (sum, p) -> (sum.n + p.n AS n, sum.total + p.total AS total))"
    )
    with_years = items.withColumn("years", lit(years).cast("array<int>"))
    return with_years.withColumn(
        "sums", expr(f"transform(years, y -> {prior_sums_sql})")
    ).selectExpr(
        "item_id",
        "n",
        "genre_list",
        "map_from_arrays(years, sums.n) AS n_before",
        "map_from_arrays(years, transform(sums, s -> try_divide(s.total, s.n))) AS mean_before",
    )


def _select_item_stats_as_of_year(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (n_before, mean_before)",
        "n_before[year] AS n_i",
        "mean_before[year] AS item_mean",
    )
