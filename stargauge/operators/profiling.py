"""Data profiling for ratings: cardinalities, null counts, duplicates and rating frequencies."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, inline, lit

from stargauge.functions.ratings import has_ids, star_fraction
from stargauge.operators import catalog
from stargauge.operators.ordering import top_k_with_ties
from stargauge.session import run_concurrently
from stargauge.sources.scratch import materialize
from stargauge.sources.tables import RATING_COLUMNS

ENRICHED_COLUMNS = (*RATING_COLUMNS, "title", "genres")

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row count DataFrames into one row with all columns, filling nulls with 0."""
    unioned = reduce(_union, summaries)
    return unioned.selectExpr(
        *(f"coalesce(max({name}), 0) AS {name}" for name in unioned.columns)
    )


def count_distinct_values(ratings: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Return exact distinct counts of users, items, titles and genre combinations.

    Null counts as one distinct value. ``item_counts`` is the output of
    :func:`~stargauge.operators.catalog.count_ratings_by_item` for ``ratings``.
    """
    return combine_summaries(
        ratings.select("user_id").distinct().selectExpr("count(*) AS n_users"),
        item_counts.selectExpr("count(*) AS n_items"),
        item_counts.select("title").distinct().selectExpr("count(*) AS n_titles"),
        item_counts.select("genres")
        .distinct()
        .selectExpr("count(*) AS n_combinations"),
    )


def count_nulls(ratings: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Count nulls in each column of the enriched ratings, without a row-level join."""
    return combine_summaries(
        ratings.selectExpr(
            *(f"count_if({name} IS NULL) AS null_{name}" for name in RATING_COLUMNS)
        ),
        item_counts.selectExpr(
            "sum(if(title IS NULL, n, 0)) AS null_title",
            "sum(if(genres IS NULL, n, 0)) AS null_genres",
        ),
    )


def find_incomplete_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return enriched ratings that contain a null, listing the null columns in ``missing``."""
    null_name_exprs = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in ENRICHED_COLUMNS
    )
    return (
        catalog.enrich_with_movies(ratings, movies)
        .filter(" OR ".join(f"{name} IS NULL" for name in ENRICHED_COLUMNS))
        .selectExpr("*", f"concat_ws(',', {null_name_exprs}) AS missing")
    )


def find_duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Return user-item pairs with multiple rows; ``n_versions`` is 1 if all are identical."""
    return (
        catalog.count_by(ratings.filter(has_ids()), *RATING_COLUMNS)
        .groupBy("user_id", "item_id")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_versions"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .filter("n > 1")
    )


def summarize_activity(ratings: DataFrame, entity: str, other_entity: str) -> DataFrame:
    """Compute row count, distinct ``other_entity`` count and mean rating per user or item."""
    return (
        ratings.filter(f"{entity}_id IS NOT NULL")
        .groupBy(f"{entity}_id")
        .agg(
            count("*").alias("n"),
            count_distinct(f"{other_entity}_id").alias(f"n_{other_entity}s"),
            avg("rating").alias("mean_rating"),
        )
    )


def count_rating_values(
    frequencies: DataFrame, values: Sequence[float] = (0, 3)
) -> DataFrame:
    """Return the count for each of ``values`` from ``(rating, n)`` frequencies, or 0 if absent."""
    count_exprs = ", ".join(
        f"named_struct('rating', {value}D, 'n', coalesce(sum(if(rating = {value}D, n, 0)), 0))"
        for value in map(float, values)
    )
    return frequencies.selectExpr(f"array({count_exprs}) AS counts").select(
        inline("counts")
    )


def count_star_fractions(frequencies: DataFrame) -> DataFrame:
    """Aggregate ``(rating, n)`` frequencies by star fraction: whole, half or other."""
    return frequencies.groupBy(star_fraction().alias("fraction")).agg(
        F.sum("n").alias("n")
    )


def profile_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build the standard profiling report for a ratings dataset, with one row per result.

    The ratings are read in three single-column scans. All other metrics are derived from the
    counts per item and per rating value.
    """
    item_counts, frequencies = run_concurrently(
        ratings.sparkSession,
        [
            lambda: materialize(catalog.count_ratings_by_item(ratings, movies)),
            lambda: materialize(catalog.count_by(ratings, "rating")),
        ],
    )
    metrics = {
        "rows": frequencies.selectExpr("coalesce(sum(n), 0) AS n"),
        "columns": ratings.sparkSession.sql(f"SELECT {len(ENRICHED_COLUMNS)}L AS n"),
        "users": ratings.select("user_id").distinct().selectExpr("count(*) AS n"),
        "items": item_counts.selectExpr("count(*) AS n"),
        "rating_equals": count_rating_values(frequencies).toDF("value", "n"),
        "genre_match": catalog.count_ratings_by_pattern(item_counts).toDF(
            "genres", "n"
        ),
        "most_rated": top_k_with_ties(item_counts, "n", 1),
        "top_rating": top_k_with_ties(frequencies, "n", 5).withColumnRenamed(
            "rating", "value"
        ),
        "fraction": count_star_fractions(frequencies).toDF("value", "n"),
    }
    report = reduce(
        _union, (df.withColumn("question", lit(name)) for name, df in metrics.items())
    )
    return report.select("question", "value", "item_id", "title", "genres", "n")
