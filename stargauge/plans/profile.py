"""Jobs that profile a ratings table before modelling, including duplicates and rows with nulls."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.operators import catalog, profiling
from stargauge.operators.components import summarize_rating_components
from stargauge.operators.histograms import (
    compute_activity_counts,
    compute_log_histograms,
)
from stargauge.operators.ordering import top_k_with_ties
from stargauge.sources.scratch import allocate_output_folder, materialize
from stargauge.sources.tables import Tables, write_tables


def explore_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize row count, distinct counts, duplicate titles and null counts in one row.

    Also writes the detail tables ``items``, ``shared_titles`` and ``incomplete_ratings``.
    """
    output_dir = output_dir or allocate_output_folder(spark, "explore_dataset")
    tables = Tables(spark, data_dir)
    ratings_df = tables["ratings"]
    movies_df = tables["movies"]
    item_counts_df = materialize(catalog.count_ratings_by_item(ratings_df, movies_df))
    rated_items_df = item_counts_df.filter("item_id IS NOT NULL")
    _, duplicate_titles_df, incomplete_df = write_tables(
        output_dir,
        items=rated_items_df,
        shared_titles=catalog.shared_titles(rated_items_df),
        incomplete_ratings=profiling.find_incomplete_rows(ratings_df, movies_df),
    )
    return profiling.combine_summaries(
        item_counts_df.selectExpr("sum(n) AS n_rows"),
        profiling.count_distinct_values(ratings_df, item_counts_df),
        duplicate_titles_df.selectExpr("count(*) AS n_shared_title_items"),
        profiling.count_nulls(incomplete_df, item_counts_df),
    )


def descriptive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report descriptive statistics: shape, users, items, genres, top item and rating values."""
    tables = Tables(spark, data_dir)
    return profiling.profile_ratings(tables["ratings"], tables["movies"])


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five 30-bin log-scale histograms of rating activity across items, users and genres."""
    tables = Tables(spark, data_dir)
    return compute_log_histograms(
        compute_activity_counts(tables["ratings"], tables["movies"])
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the enriched ratings."""
    ratings_df = Tables(spark, data_dir)["ratings"]
    n_columns = len(profiling.ENRICHED_COLUMNS)
    return ratings_df.selectExpr("count(*) AS n_rows", f"{n_columns} AS n_columns")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users, items, titles and genre combinations exactly; null is one value."""
    tables = Tables(spark, data_dir)
    item_counts_df = materialize(
        catalog.count_ratings_by_item(tables["ratings"], tables["movies"])
    )
    return profiling.count_distinct_values(tables["ratings"], item_counts_df)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the enriched ratings."""
    tables = Tables(spark, data_dir)
    item_counts_df = catalog.count_ratings_by_item(tables["ratings"], tables["movies"])
    return profiling.count_nulls(tables["ratings"], item_counts_df)


def incomplete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched ratings that contain nulls, with the names of the null columns."""
    tables = Tables(spark, data_dir)
    return profiling.find_incomplete_rows(tables["ratings"], tables["movies"])


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user-item pairs, distinguishing exact duplicates from updated ratings."""
    return profiling.find_duplicate_pairs(Tables(spark, data_dir)["ratings"])


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct item count and mean rating per user."""
    return profiling.summarize_activity(
        Tables(spark, data_dir)["ratings"], "user", "item"
    )


def ratings_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct user count and mean rating per item."""
    return profiling.summarize_activity(
        Tables(spark, data_dir)["ratings"], "item", "user"
    )


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rated item with its title, genres and rating count."""
    tables = Tables(spark, data_dir)
    return catalog.rated_items(tables["ratings"], tables["movies"])


def most_rated_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item with the most ratings, including ties."""
    return top_k_with_ties(materialize(item_catalog(spark, data_dir)), "n", 1).drop(
        "rank"
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog entries, rated or not, whose title appears under multiple item IDs."""
    return catalog.shared_titles(
        Tables(spark, data_dir)["movies"].select("item_id", "title")
    )


def duplicate_title_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated items with duplicate titles and the rating count for each item ID."""
    duplicate_titles_df = catalog.shared_titles(
        materialize(item_catalog(spark, data_dir))
    )
    return duplicate_titles_df.select("item_id", "title", "genres", "n_ids", "n")


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings of exactly zero and of exactly three stars."""
    return profiling.count_rating_values(_count_by_rating(spark, data_dir))


def top_rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rating values by descending frequency, including ties."""
    frequencies_df = materialize(_count_by_rating(spark, data_dir))
    return top_k_with_ties(frequencies_df, "n", 5).orderBy("rank", "rating")


def rating_fraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whole-star, half-star and other ratings."""
    return profiling.count_star_fractions(_count_by_rating(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-item rating graph.

    Bias effects and latent factors are not comparable across components.
    """
    return summarize_rating_components(Tables(spark, data_dir)["ratings"])


def _count_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.count_by(Tables(spark, data_dir)["ratings"], "rating")
