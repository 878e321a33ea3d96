"""Low-cost approximate aggregations using sketches whose size does not grow with the data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from stargauge.functions.ratings import has_ids
from stargauge.operators.catalog import count_by
from stargauge.operators.genres import explode_by_genre

# 2**14 registers: 8 KB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14
_TASK_GROUPS = 256
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000

_ENTITY_TYPES = ("user", "item")


def _build_hll_sketch(*columns: str) -> Column:
    """Aggregate ``columns`` into a HyperLogLog sketch, ignoring rows where any of them is null.

    Hashing first supports composite keys and the empty string, which the sketch would otherwise
    skip.
    """
    all_not_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    return hll_sketch_agg(when(all_not_null, xxhash64(*columns)), _REGISTER_BITS)


def _partial_merge_key() -> Column:
    """Return a grouping key for two-stage aggregation, so no single task merges every sketch."""
    return (spark_partition_id() % _TASK_GROUPS).alias("task_group")


def _estimate_cardinality(sketch_col: str) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch.

    The self-union makes the estimate depend only on the registers, and not on row order.
    """
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))


def estimate_distinct_values(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate distinct counts of users, items, user-item pairs, titles and genre combinations."""

    def build_sketches(df: DataFrame, **column_sets: Sequence[str]) -> DataFrame:
        partial_sketches = df.groupBy(_partial_merge_key()).agg(
            *(
                _build_hll_sketch(*columns).alias(name)
                for name, columns in column_sets.items()
            )
        )
        merged = partial_sketches.agg(
            *(hll_union_agg(name).alias(name) for name in column_sets)
        )
        return merged.unpivot([], None, "subject", "sketch")

    rated_movies = movies.join(ratings.select("item_id").distinct(), "item_id")
    id_sketches = build_sketches(
        ratings, users=["user_id"], items=["item_id"], pairs=["user_id", "item_id"]
    )
    movie_sketches = build_sketches(
        rated_movies, titles=["title"], combinations=["genres"]
    )
    return id_sketches.union(movie_sketches).select(
        "subject", _estimate_cardinality("sketch").alias("estimate")
    )


def build_genre_rater_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a mergeable summary per genre: an exact row count and an HLL sketch of ``raters``."""
    genre_ratings = explode_by_genre(
        ratings.filter(has_ids()).select("user_id", "item_id"), movies
    )
    grouped = genre_ratings.groupBy("genre", _partial_merge_key())
    return merge_genre_rater_sketches(
        grouped.agg(count("*").alias("n"), _build_hll_sketch("user_id").alias("raters"))
    )


def merge_genre_rater_sketches(*summaries: DataFrame) -> DataFrame:
    """Merge partial summaries by genre, summing row counts and counting each rater once."""
    return (
        reduce(DataFrame.unionByName, summaries)
        .groupBy("genre")
        .agg(F.sum("n").alias("n"), hll_union_agg("raters").alias("raters"))
    )


def estimate_genre_raters(summaries: DataFrame) -> DataFrame:
    """Estimate each genre's distinct rater count from its sketch."""
    return summaries.select(
        "genre", "n", _estimate_cardinality("raters").alias("users_estimate")
    )


def estimate_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of the number of ratings per user and per item."""
    valid_ratings = ratings.filter(has_ids())
    counts = reduce(
        DataFrame.unionByName,
        (
            count_by(valid_ratings, f"{entity}_id").selectExpr(
                f"'{entity}' AS kind", "n"
            )
            for entity in _ENTITY_TYPES
        ),
    )
    values = percentile_approx(
        "n", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    by_percent = map_from_arrays(lit(list(percentiles)), values).alias("by_percent")
    quantiles = counts.groupBy("kind").agg(by_percent)
    return quantiles.select("kind", explode("by_percent").alias("percent", "value"))


def find_heavy_hitters(ratings: DataFrame, share: float = 0.005) -> DataFrame:
    """Return users and items that account for more than ``share`` of the ratings, with counts.

    A frequent-items sketch with ``2 / share`` counters finds a superset of candidates. A second
    scan counts only those, so neither scan shuffles more than a few hundred rows per task.
    """
    valid_ratings = ratings.filter(has_ids())
    candidates = valid_ratings.freqItems(
        [f"{entity}_id" for entity in _ENTITY_TYPES], share / 2
    ).first()
    # Group non-candidate ids under one null key per kind, so the same scan also yields the total.
    keys = [
        expr(
            f"if({entity}_id IN ({', '.join(map(str, ids or [0]))}), {entity}_id, NULL)"
        ).alias(entity)
        for entity, ids in zip(_ENTITY_TYPES, candidates)
    ]
    counts = count_by(
        valid_ratings.select(keys).unpivot([], None, "kind", "id"), "kind", "id"
    )
    return (
        counts.selectExpr("*", "sum(n) OVER (PARTITION BY kind) AS total")
        .filter(col("id").isNotNull() & (col("n") > share * col("total")))
        .selectExpr("kind", "id", "n AS estimate")
    )
