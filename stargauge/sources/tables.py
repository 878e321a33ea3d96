"""Schemas and read/write helpers for the rating service's Parquet tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import join

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stargauge.session import run_concurrently

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")

_RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"

SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "movies": "item_id bigint, title string, genres string",
    "test_ratings": f"row_id bigint, {_RATING_SCHEMA}",
    "validation_ratings": f"row_id bigint, {_RATING_SCHEMA}",
    "rating_events": f"event_id bigint, {_RATING_SCHEMA}, received_at timestamp",
    "rating_lines": "file_name string, line string",
    "movie_lines": "file_name string, line string",
    "model_runs": "run_id bigint, method string, lam double, finished_at timestamp",
    "run_predictions": "run_id bigint, row_id bigint, prediction double",
}


@dataclass(frozen=True)
class Tables:
    """Reader for a folder of tables, each stored as a ``<name>.parquet`` file or folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return join(self.folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def pairs(self, name: str) -> DataFrame:
        """Return a holdout table without labels: only ``row_id``, ``user_id`` and ``item_id``."""
        return self[name].select("row_id", "user_id", "item_id")

    def development(self) -> DataFrame:
        """Return the final model's training data: the rating history plus the tuning set."""
        return self["ratings"].unionByName(self["test_ratings"].drop("row_id"))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write new tables concurrently, each to ``<folder>/<name>``, and read them back."""
    write_actions = [
        partial(write_table, df, join(folder, name)) for name, df in tables.items()
    ]
    return run_concurrently(next(iter(tables.values())).sparkSession, write_actions)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read tables written by :func:`write_tables`."""
    return [spark.read.parquet(join(folder, name)) for name in names]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and scans need no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
