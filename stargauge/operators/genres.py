"""Genre aggregations and encodings that scale to any vocabulary size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    posexplode,
)

from stargauge.functions.genres import explode_genres, genre_list
from stargauge.functions.ratings import has_ids, is_complete, star_fraction
from stargauge.operators.catalog import count_by
from stargauge.operators.lookup import (
    HotKeyProfile,
    lookup,
    aggregate_with_skew_handling,
)
from stargauge.operators.ordering import number_rows
from stargauge.session import get_shuffle_partitions


def item_genres(movies: DataFrame) -> DataFrame:
    """Return ``item_id`` and ``genre_list``, splitting genres once per item, not per rating."""
    return movies.select("item_id", genre_list().alias("genre_list"))


def explode_by_genre(
    df: DataFrame, movies: DataFrame, census: HotKeyProfile | None = None
) -> DataFrame:
    """Explode each row into one row per ``genre`` of its item, dropping rows without genres."""
    joined = lookup(df, item_genres(movies), "item_id", "inner", census=census)
    return joined.select(*df.columns, explode("genre_list").alias("genre"))


def count_user_combinations(
    ratings: DataFrame,
    movies: DataFrame,
    regroup: Callable[[DataFrame], DataFrame] = lambda counts: counts,
    census: HotKeyProfile | None = None,
) -> DataFrame:
    """Count ratings ``n`` per user and full genre string (null for items not in ``movies``).

    ``regroup`` can further aggregate each user's counts within the same bounded-size tasks.
    """
    pairs = ratings.filter(has_ids()).select("user_id", "item_id")
    joined = lookup(pairs, movies.select("item_id", "genres"), "item_id")

    def count_ratings(df: DataFrame) -> DataFrame:
        return regroup(count_by(df, "user_id", "genres"))

    return aggregate_with_skew_handling(
        joined, "user_id", count_ratings, census or HotKeyProfile(pairs)
    )


def count_user_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings ``n`` per user and individual genre (null for items without genres)."""
    pairs = ratings.filter(has_ids()).select("user_id", "item_id")
    joined = lookup(pairs, item_genres(movies), "item_id")

    def count_ratings(df: DataFrame) -> DataFrame:
        return count_by(
            df.withColumn("genre", explode_outer("genre_list")), "user_id", "genre"
        )

    return aggregate_with_skew_handling(
        joined, "user_id", count_ratings, HotKeyProfile(pairs)
    )


def summarize_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating, user and item counts, mean rating and whole-star share per genre.

    Only the distinct user count needs row-level data. The other metrics are rolled up from
    per-item aggregates.
    """
    complete_ratings = ratings.filter(is_complete())
    item_totals = complete_ratings.groupBy("item_id").agg(
        count("*").alias("n"),
        F.sum("rating").alias("total"),
        count_if(star_fraction() == 0).alias("n_whole"),
    )
    genre_totals = (
        item_totals.join(movies.select("item_id", explode_genres()), "item_id")
        .groupBy("genre")
        .agg(
            expr("sum(n) AS n"),
            expr("count(*) AS n_items"),
            expr("sum(total) / sum(n) AS mean_rating"),
            expr("sum(n_whole) / sum(n) AS whole_star_share"),
        )
    )
    user_counts = (
        count_user_genres(complete_ratings, movies)
        .groupBy("genre")
        .agg(count("*").alias("n_users"))
    )
    return genre_totals.join(user_counts, "genre").select(
        "genre", "n", "n_users", "n_items", "mean_rating", "whole_star_share"
    )


@dataclass(frozen=True)
class Vocabulary:
    """The distinct genres of a set of items, indexed from 1 in code point order.

    Wide tables name their columns by index (``g01``, ``g02``, ...), because genres that differ
    only in case would collide as column names.
    """

    table: DataFrame
    size: int

    @classmethod
    def of(cls, items: DataFrame) -> "Vocabulary":
        """Derive ``genre``, ``position`` and ``n_items`` from the items' ``genre_list``."""
        genres = items.select(explode("genre_list").alias("genre"))
        numbered = number_rows(count_by(genres, "genre"), ["genre"])
        table = numbered.rows.selectExpr(
            "genre", "int(position + 1) AS position", "n AS n_items"
        )
        return cls(table, numbered.size)

    @property
    def column_names(self) -> list[str]:
        """The column name of each genre, in vocabulary order."""
        return [f"g{position:02d}" for position in range(1, self.size + 1)]

    def multi_hot(self, items: DataFrame) -> DataFrame:
        """Encode each item as 0/1 ``flags`` in vocabulary order, with their sum ``n_genres``."""
        indicators = items.selectExpr(
            "item_id", "explode_outer(genre_list) AS genre", "1 AS n"
        )
        flag_expr = "coalesce(cells[index + 1], zero)"
        return self._sparse_rows(indicators, "item_id").selectExpr(
            "item_id",
            f"transform(array_repeat(0, {self.size}), (zero, index) -> {flag_expr}) AS flags",
            "size(cells) AS n_genres",
        )

    def flag_columns(self, encoded: DataFrame) -> DataFrame:
        """Expand the output of :meth:`multi_hot` into one column per genre."""
        columns = (
            f"flags[{index}] AS {name}" for index, name in enumerate(self.column_names)
        )
        return encoded.selectExpr("item_id", *columns)

    def to_wide(
        self, counts: DataFrame, key: str = "user_id", min_tasks: int = 1
    ) -> DataFrame:
        """Pivot ``(key, genre, n)`` rows into one row per key with a count column per genre.

        Each task sorts its whole partition, so ``min_tasks`` should scale with the input size.
        """
        indexed_names = enumerate(self.column_names, start=1)
        columns = (
            f"coalesce(cells[{position}], 0) AS {name}"
            for position, name in indexed_names
        )
        return self._sparse_rows(counts, key, min_tasks).selectExpr(key, *columns)

    def to_long(self, wide_df: DataFrame, key: str = "user_id") -> DataFrame:
        """Unpivot a wide table of counts into one ``(key, genre, n)`` row per non-zero cell."""
        counts = array(*self.column_names).cast("array<bigint>")
        cells = wide_df.select(key, posexplode(counts).alias("index", "n")).filter(
            "n != 0"
        )
        indexed_cells = cells.selectExpr(key, "index + 1 AS position", "n")
        return lookup(indexed_cells, self.table, "position").select(key, "genre", "n")

    def _sparse_rows(
        self, counts: DataFrame, key: str, min_tasks: int = 1
    ) -> DataFrame:
        """Return one row per key with a ``cells`` map from genre position to ``n``."""
        entries_expr = "collect_list((position, n)) FILTER (WHERE position IS NOT NULL)"
        # These rows grow when zero-filled, so their partitions must not be coalesced.
        return (
            lookup(counts, self.table, "genre")
            .repartition(
                max(min_tasks, get_shuffle_partitions(counts.sparkSession)), key
            )
            .groupBy(key)
            .agg(expr(f"map_from_entries({entries_expr}) AS cells"))
        )
