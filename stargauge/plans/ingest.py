"""Jobs that parse raw rating and movie files into typed tables and clean them.

The ``rating_lines`` and ``movie_lines`` tables store text files as one row per line. Jobs that
read files first restore them under ``<output_dir>/raw``.
"""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from stargauge.functions.lines import movie_fields, replace_delimiter
from stargauge.operators import parsing
from stargauge.operators.catalog import enrich_with_movies
from stargauge.operators.cleaning import with_status
from stargauge.operators.splitting import Split
from stargauge.sources.scratch import allocate_output_folder, scratch_scope
from stargauge.sources.tables import Tables, write_table, write_tables
from stargauge.sources.text import (
    read_lines,
    restore_files,
    restore_inputs,
    write_lines,
)
from stargauge.workflows.loading import load_files


def read_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the rating files into a typed table and quarantine malformed lines."""
    output_dir = output_dir or allocate_output_folder(spark, "read_ratings")
    files = restore_files(Tables(spark, data_dir), "rating_lines", output_dir)
    parsed_df = parsing.parse_rating_lines(read_lines(spark, files))
    stored_df = write_table(
        parsed_df, join(output_dir, "ratings"), partition_by=["status"]
    )
    return parsing.valid_ratings(stored_df).drop("file_name")


def read_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the movie files into a typed catalog with one row per line, preserving titles."""
    output_dir = output_dir or allocate_output_folder(spark, "read_movies")
    files = restore_files(Tables(spark, data_dir), "movie_lines", output_dir)
    return write_table(
        read_lines(spark, files).select(movie_fields()), join(output_dir, "movies")
    )


def rating_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines, off-scale ratings and unknown items per file before loading."""
    tables = Tables(spark, data_dir)
    return parsing.audit_rating_lines(tables["rating_lines"], tables["movie_lines"])


def convert_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the rating files to TSV for tools that need a single-character delimiter."""
    path = join(
        output_dir or allocate_output_folder(spark, "convert_rating_lines"),
        "tab_separated",
    )
    lines_df = Tables(spark, data_dir)["rating_lines"]
    write_lines(lines_df.withColumn("line", replace_delimiter()), path)
    return read_lines(spark, path)


def enrich_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each rating with its item's title and genres, and write the result."""
    tables = Tables(spark, data_dir)
    path = join(
        output_dir or allocate_output_folder(spark, "enrich_ratings"),
        "enriched_ratings",
    )
    return write_table(enrich_with_movies(tables["ratings"], tables["movies"]), path)


def load_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and join the raw files, then write a development set and a 10% validation set."""
    output_dir = output_dir or allocate_output_folder(spark, "load_dataset")
    paths = restore_inputs(Tables(spark, data_dir), output_dir)
    dataset = load_files(spark, *paths, output_dir)
    return Split(dataset.dev, dataset.validation).labelled("dev", "validation")


def clean_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_ratings: int = 5
) -> DataFrame:
    """Quarantine incomplete, off-scale and superseded ratings, and low-activity users and items.

    Writes the ``kept`` ratings, the ``quarantine`` with each row's status, and ``status_counts``.
    """
    with scratch_scope(spark):
        classified_df = with_status(Tables(spark, data_dir)["ratings"], min_ratings)
        valid_df, quarantine_df, _ = write_tables(
            output_dir or allocate_output_folder(spark, "clean_ratings"),
            kept=classified_df.filter("status = 'kept'").drop("status"),
            quarantine=classified_df.filter("status != 'kept'"),
            status_counts=classified_df.groupBy("status").count(),
        )
    return valid_df.selectExpr("*", "'kept' AS status").union(quarantine_df)
