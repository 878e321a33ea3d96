"""Approximate aggregation jobs for tables too large to count exactly on every run."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from stargauge.operators import sketches
from stargauge.sources.scratch import allocate_output_folder
from stargauge.sources.tables import Tables, write_table


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users, items, titles, genre combinations and user-item pairs."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_distinct_values(tables["ratings"], tables["movies"])


def approx_raters_per_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct raters per genre, saving the sketches to ``summaries`` for later merges."""
    tables = Tables(spark, data_dir)
    path = join(
        output_dir or allocate_output_folder(spark, "approx_raters_per_genre"),
        "summaries",
    )
    summaries = sketches.build_genre_rater_sketches(tables["ratings"], tables["movies"])
    return sketches.estimate_genre_raters(write_table(summaries, path))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of user and item rating counts to guide regularization and detect skew."""
    return sketches.estimate_activity_quantiles(Tables(spark, data_dir)["ratings"])


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: users and items that account for more than ``share`` of all ratings."""
    return sketches.find_heavy_hitters(Tables(spark, data_dir)["ratings"], share)
