"""Per-item rating counts and the catalog reports derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from stargauge.operators.lookup import lookup

# Genres included in the standard report.
HEADLINE_GENRES = ("Drama", "Comedy", "Thriller", "Romance")


def enrich_with_movies(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres`` to every row; both are null for items not in ``movies``."""
    return lookup(df, movies.select("item_id", "title", "genres"), "item_id")


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count ``n`` per key, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def count_ratings_by_item(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``item_id``, ``title``, ``genres`` and rating count ``n``, including the null id.

    Ratings are aggregated before the join, so popular items do not skew it.
    """
    counts = count_by(ratings, "item_id").join(movies, "item_id", "left")
    return counts.select("item_id", "title", "genres", "n")


def rated_items(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Like :func:`count_ratings_by_item`, but exclude ratings with a null ``item_id``."""
    return count_ratings_by_item(ratings.filter("item_id IS NOT NULL"), movies)


def shared_titles(items: DataFrame) -> DataFrame:
    """Return items with an exact duplicate title, and the item count ``n_ids`` for that title.

    Null titles are treated as equal.
    """
    duplicate_titles = (
        items.groupBy("title").agg(count("*").alias("n_ids")).filter("n_ids > 1")
    )
    return lookup(items, duplicate_titles, "title", "inner", null_safe=True)


def count_ratings_by_pattern(
    items: DataFrame, patterns: Sequence[str] = HEADLINE_GENRES
) -> DataFrame:
    """For each regex, count the ratings whose genre string contains a match (0 if none do)."""

    def count_matches(pattern: str) -> Column:
        total = F.sum(when(col("genres").rlike(pattern), col("n")))
        return struct(lit(pattern).alias("pattern"), coalesce(total, lit(0)).alias("n"))

    return items.agg(array(*map(count_matches, patterns)).alias("counts")).select(
        inline("counts")
    )
