"""The bias model extended with per-user genre effects.

A user's effect for a genre is ``sum(residual) / (n + lam)`` over their ratings of that genre.
``b_g`` averages the user's effects over all genres of an item. Genres the user never rated count
as 0, and an item without genres has ``b_g = 0``. The model stores sums and counts, which do not
depend on ``lam``, so the shrinkage can be changed without refitting.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stargauge.functions.ratings import is_complete
from stargauge.models.bias import ItemModel, compute_item_means
from stargauge.operators.genres import item_genres
from stargauge.operators.lookup import (
    HotKeyProfile,
    is_broadcastable,
    lookup,
    aggregate_with_skew_handling,
)
from stargauge.sources.scratch import materialize
from stargauge.sources.tables import read_tables, write_tables

# Approximate limit on the users, each with a ``tastes`` map, that one join task has to sort.
_USERS_PER_TASK = 50_000


def _genre_effect_sql(lam: float) -> str:
    total = f"aggregate(evidence, 0D, (total, e) -> total + e.residual_sum / (e.n + {float(lam)}D))"
    return f"coalesce(try_divide({total}, size(genre_list)), 0)"


def genre_effect(lam: float) -> Column:
    """Compute ``b_g`` from the columns added by :meth:`GenreModel.attach`."""
    return expr(_genre_effect_sql(lam))


def genre_prediction(lam: float) -> Column:
    """Compute ``mu + b_i + b_u + b_g`` from the columns added by :meth:`GenreModel.attach`."""
    return expr(f"item_mean + b_u + {_genre_effect_sql(lam)}")


def fit_user_effects(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_u``, ``b_u`` and ``tastes`` per key from ``rating, item_mean, genre_list``.

    A genre's residual sum is ``sum(rating - item_mean) - n * b_u``, which avoids joining the user
    effects back to the ratings.
    """
    # Append a null genre to every row so that its group holds the user's overall totals.
    exploded = ratings.selectExpr(
        *keys,
        "explode_outer(array_append(genre_list, string(NULL))) AS genre",
        "rating - item_mean AS deviation",
    )
    genre_totals = exploded.groupBy(*keys, "genre").agg(
        count("*").alias("n"), F.sum("deviation").alias("total")
    )
    users = genre_totals.groupBy(*keys).agg(
        expr("sum(n) FILTER (WHERE genre IS NULL) AS n_u"),
        expr("sum(total / n) FILTER (WHERE genre IS NULL) AS b_u"),
        expr(
            "collect_list((genre, (n, total))) FILTER (WHERE genre IS NOT NULL) AS sums"
        ),
    )
    genre_stats = expr(
        "transform_values(map_from_entries(sums),"
        " (genre, s) -> named_struct('n', s.n, 'residual_sum', s.total - s.n * b_u))"
    )
    return users.withColumn("tastes", genre_stats).drop("sums")


def with_genre_evidence(df: DataFrame) -> DataFrame:
    """Replace the ``tastes`` map with ``evidence``, an array of its stats for the item's genres."""
    evidence = expr("array_compact(transform(genre_list, genre -> tastes[genre]))")
    return df.withColumn("evidence", evidence).drop("tastes")


@dataclass(frozen=True)
class GenreModel:
    """Predicts ``mu + b_i + b_u + b_g`` with one item lookup and one user lookup.

    ``items`` has ``item_id, n_i, item_mean, genre_list`` and includes unrated catalog items.
    ``users`` has ``user_id, n_u, b_u`` and ``tastes``, a map from genre to its ``n`` and
    ``residual_sum``. The map size is bounded by the number of genres, not the user's rating count.
    """

    items: DataFrame
    users: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, movies: DataFrame) -> "GenreModel":
        """Fit item effects, then user and genre effects on the residuals."""
        items = materialize(
            compute_item_means(train).join(item_genres(movies), "item_id", "full")
        )
        ratings = train.filter(is_complete()).select("user_id", "item_id", "rating")
        joined = lookup(ratings, items.drop("n_i"), "item_id")
        users = aggregate_with_skew_handling(
            joined,
            "user_id",
            lambda df: fit_user_effects(df, ["user_id"]),
            HotKeyProfile(ratings),
        )
        return cls(items, materialize(users))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "GenreModel":
        """Load a model written by :meth:`save`. Scoring needs neither ratings nor the catalog."""
        return cls(*read_tables(spark, folder, "items", "users"))

    def save(self, folder: str) -> None:
        """Write the model to a new directory."""
        write_tables(folder, items=self.items, users=self.users)

    @cached_property
    def item_model(self) -> ItemModel:
        """The underlying item effects model."""
        return ItemModel(self.items.filter("n_i IS NOT NULL").drop("genre_list"))

    @cached_property
    def _user_tasks(self) -> int:
        return (
            1
            if is_broadcastable(self.users)
            else ceil(self.users.count() / _USERS_PER_TASK)
        )

    def effects(self, lam: float = 1.0) -> DataFrame:
        """Return ``n``, ``residual_sum`` and ``effect`` for each user and genre they rated."""
        return self.users.selectExpr(
            "user_id", "explode(tastes) AS (genre, taste)"
        ).selectExpr(
            "user_id",
            "genre",
            "taste.*",
            f"taste.residual_sum / (taste.n + {float(lam)}D) AS effect",
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join in the item and user columns, and the user's ``evidence`` for the item's genres."""
        hot_key_profile = HotKeyProfile(df)
        df = lookup(df, self.items, "item_id", census=hot_key_profile)
        df = lookup(
            df,
            self.users,
            "user_id",
            census=hot_key_profile,
            min_tasks=self._user_tasks,
        )
        return with_genre_evidence(df)

    def attach_scorable(self, df: DataFrame) -> DataFrame:
        """Like :meth:`attach`, but keep only rated rows whose user and item appear in training."""
        joined = self.attach(df.filter(is_complete()))
        return joined.filter("item_mean IS NOT NULL AND b_u IS NOT NULL")

    def predict(self, df: DataFrame, lam: float = 1.0) -> DataFrame:
        """Add ``prediction = mu + b_i + b_u + b_g``. Only the genre effects are shrunk."""
        prediction = genre_prediction(lam).alias("prediction")
        return self.attach(df).select(*df.columns, prediction)

    def predict_with_fallback(self, df: DataFrame, lam: float = 1.0) -> DataFrame:
        """Like :meth:`predict`, but missing effects are 0 and ``is_cold`` flags cold-start rows."""
        prediction_sql = (
            f"coalesce(item_mean, mu) + coalesce(b_u, 0) + {_genre_effect_sql(lam)}"
        )
        return self.item_model.with_mu(self.attach(df)).select(
            *df.columns,
            expr(f"{prediction_sql} AS prediction"),
            expr("item_mean IS NULL OR b_u IS NULL AS is_cold"),
        )
