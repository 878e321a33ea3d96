"""Jobs that aggregate ratings by genre and by genre combination."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from stargauge.functions.genres import explode_genres
from stargauge.operators import catalog
from stargauge.operators.genres import (
    Vocabulary,
    count_user_combinations,
    count_user_genres,
    item_genres,
    summarize_genres,
)
from stargauge.operators.lookup import HotKeyProfile, lookup
from stargauge.operators.ordering import top_k_with_ties
from stargauge.plans.profile import item_catalog
from stargauge.sources.scratch import allocate_output_folder, materialize
from stargauge.sources.tables import Tables, write_table, write_tables


def items_per_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rated items per genre combination."""
    return catalog.count_by(item_catalog(spark, data_dir), "genres")


def top_combinations(spark: SparkSession, data_dir: str, *, k: int = 30) -> DataFrame:
    """Return the top ``k`` genre combinations by descending rated item count, including ties."""
    counts_df = materialize(items_per_combination(spark, data_dir))
    return top_k_with_ties(counts_df, "n", k).orderBy(desc("n"), "genres")


def exact_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings of items whose only genre is Drama, Comedy, Thriller or Romance."""
    items_df = item_catalog(spark, data_dir).filter(
        col("genres").isin(*catalog.HEADLINE_GENRES)
    )
    return items_df.groupBy("genres").agg(F.sum("n").alias("n"))


def genre_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings whose genre string contains Drama, Comedy, Thriller or Romance."""
    return catalog.count_ratings_by_pattern(item_catalog(spark, data_dir))


def ratings_matching(
    spark: SparkSession, data_dir: str, *, pattern: str = "Drama"
) -> DataFrame:
    """Return the enriched ratings whose genre string contains a match for the regex ``pattern``."""
    tables = Tables(spark, data_dir)
    matching_movies_df = tables["movies"].filter(col("genres").rlike(pattern))
    return lookup(tables["ratings"], matching_movies_df, "item_id", "inner")


def user_combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's ratings per genre combination, to show how sparse the data is."""
    tables = Tables(spark, data_dir)
    return count_user_combinations(tables["ratings"], tables["movies"])


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the individual genres of the rated items and count the items per genre."""
    return Vocabulary.of(item_genres(item_catalog(spark, data_dir))).table


def genre_multi_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multi-hot encode each rated item's genres as 0/1 flags.

    Also writes the flags as a ``wide`` table with one column per genre, and its ``vocabulary``.
    """
    output_dir = output_dir or allocate_output_folder(spark, "genre_multi_hot")
    items_df = materialize(item_genres(item_catalog(spark, data_dir)))
    vocabulary = Vocabulary.of(items_df)
    _, encoded_df = write_tables(
        output_dir, vocabulary=vocabulary.table, flags=vocabulary.multi_hot(items_df)
    )
    write_table(vocabulary.flag_columns(encoded_df), join(output_dir, "wide"))
    return encoded_df


def user_genre_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each user's ratings per genre.

    Writes the ``wide`` table with one column per genre and its ``vocabulary``, and returns the
    non-zero counts in long format.
    """
    output_dir = output_dir or allocate_output_folder(spark, "user_genre_counts")
    tables = Tables(spark, data_dir)
    vocabulary = Vocabulary.of(item_genres(item_catalog(spark, data_dir)))
    counts_df = count_user_genres(tables["ratings"], tables["movies"])
    wide_df = vocabulary.to_wide(
        counts_df, min_tasks=HotKeyProfile(tables["ratings"]).n_tasks
    )
    _, wide_df = write_tables(output_dir, vocabulary=vocabulary.table, wide=wide_df)
    return vocabulary.to_long(wide_df)


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating, user and item counts, mean rating and whole-star share per genre."""
    tables = Tables(spark, data_dir)
    return summarize_genres(tables["ratings"], tables["movies"])


def most_rated_per_genre(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` items by rating count in each genre, including ties."""
    items_df = materialize(item_catalog(spark, data_dir)).select(
        explode_genres(), "item_id", "title", "n"
    )
    return top_k_with_ties(items_df, "n", k, ["genre"]).select(
        "genre", "item_id", "rank", "title", "n"
    )
