"""Helpers for reading corpus tables and preserving input columns across an operator."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from stargauge.session import shuffle_cleanup_scope, setting
from stargauge.sources.scratch import Scratch


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` under ``base_path``."""
    return spark.read.parquet(join(base_path, f"{name}.parquet"))


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column_name, lit(""))


def doc_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    # Cast to the key's type in a stored table, so joins leave rows partitioned by the key itself.
    key = struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )
    return key.alias("doc_key")


def nest_input_columns(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, nesting all input columns in a ``row`` struct to avoid name conflicts."""
    return docs.select(struct("*").alias("row"), *columns)


def restore_input_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Unnest the struct from :func:`nest_input_columns`, adding or replacing the named columns."""
    row = col("row")
    for name in column_names:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch tables for a block in which each write deletes its shuffle files when done.

    Otherwise shuffle files remain until the next garbage collection, and a multi-step job needs
    enough disk space for all of its steps at once.
    """
    with shuffle_cleanup_scope(spark), Scratch(spark) as scratch:
        yield scratch


def limit_arrow_batch_size(
    spark: SparkSession, max_bytes: int = 2 << 20
) -> AbstractContextManager:
    """Temporarily cap the size of Arrow batches sent to Python, as each is held in several copies."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))
