"""Test helpers for row comparison, DuckDB queries, Spark metrics and fault injection."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Event

import duckdb
import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

from stargauge.sources.tables import SCHEMAS, create_small_dataframe

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def table(spark: SparkSession, name: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the named input table."""
    return create_small_dataframe(spark, rows, SCHEMAS[name])


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their exact values first, so floating-point error cannot change the order."""

    def sort_key(row: tuple):
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_rows_equal(
    actual: DataFrame,
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
    note: str = "",
) -> None:
    """Assert that the rows match in any order, including duplicates, within ``tolerance``."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(expected_rows), note
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert list(row) == [
                pytest.approx(value, abs=tolerance) for value in expected_row
            ], note


def assert_valid_split(rows: list[Row], holdout_name: str) -> None:
    """Assert that 10% of each rating quartile stratum is held out, rounded up.

    A held-out row belongs to the holdout set only if its user and item appear in the training rows.
    """
    ratings = [row.rating for row in rows]
    quartiles = set(np.quantile(ratings, [0.25, 0.5, 0.75])) - {min(ratings)}
    train_users = {row.user_id for row in rows if not row.held_out}
    train_items = {row.item_id for row in rows if not row.held_out}
    for row in rows:
        assert row.stratum == sum(quartile < row.rating for quartile in quartiles)
        is_covered = row.user_id in train_users and row.item_id in train_items
        assert (row.subset == holdout_name) == (row.held_out and is_covered)
    stratum_sizes = Counter(row.stratum for row in rows)
    held_out_counts = Counter(row.stratum for row in rows if row.held_out)
    assert held_out_counts == {
        stratum: (size + 9) // 10 for stratum, size in stratum_sizes.items()
    }


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    """Temporarily override Spark session configs, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by ``action``, using local-mode executor metrics."""
    sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    counter = sources.head().metricRegistry().counter("shuffleBytesWritten")
    initial_count = counter.getCount()
    action()
    return counter.getCount() - initial_count


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows ``action`` reads from files, using local-mode executor metrics."""
    sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    counter = sources.head().metricRegistry().counter("recordsRead")
    initial_count = counter.getCount()
    action()
    return counter.getCount() - initial_count


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> None:
    """Assert that ``job`` returns the same rows when some of its shuffle output is lost."""
    expected = collect_sorted_rows(job())
    with settings(spark, NO_COALESCE_SETTINGS), losing_shuffle_output(
        spark
    ) as affected_ids:
        assert_rows_equal(job(), expected, tolerance=1e-6)
    assert expected and affected_ids


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering one map output of each completed shuffle.

    Spark must recompute that task, and its output must be consistent with the surviving map
    outputs. Yields the IDs of the affected shuffles.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    executor = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.02):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                # A shuffle may be cleaned up at any moment.
                with suppress(Py4JJavaError):
                    if tracker.findMissingPartitions(shuffle_id).get().isEmpty():
                        tracker.unregisterMapOutput(shuffle_id, 0, executor)
                        affected_ids.add(shuffle_id)

    existing_ids = get_shuffle_ids()
    affected_ids = set()
    stop_event = Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield affected_ids
        finally:
            stop_event.set()
        future.result()
