"""Skew-aware lookup joins and aggregations for large tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from stargauge.session import get_shuffle_partitions
from stargauge.sources.tables import create_small_dataframe

# Fraction of rows sampled to detect hot keys. It affects the plan, never the result.
_SAMPLE_FRACTION = 0.01
# Hot keys are salted so that this many salt buckets fill an average shuffle partition.
_SPLITS_PER_PARTITION = 8
# Sample counts below this are treated as noise rather than evidence of a hot key.
_MIN_SAMPLE_COUNT = 16
# Approximate maximum rows per task in :func:`lookup` and :func:`aggregate_with_skew_handling`.
_ROWS_PER_TASK = 500_000


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


class HotKeyProfile:
    """Hot key statistics for a table, computed lazily and cached.

    Share one profile across chained or repeated lookups, so that it scans the base table once
    instead of recomputing upstream joins. For a stream, use the profile of a similar batch table.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._measured: dict[tuple[str, ...], tuple[int, dict[int, int]]] = {}

    @cached_property
    def n_tasks(self) -> int:
        """The number of tasks needed to keep the row count per task bounded."""
        parallelism = self._rows.sparkSession.sparkContext.defaultParallelism
        return max(parallelism, ceil(self._rows.count() / _ROWS_PER_TASK))

    def salts(self, keys: Sequence[str]) -> dict[int, int]:
        """Return the number of salt buckets for each hot key, keyed by its hash.

        There are at most a few hot keys per task, regardless of table size.
        """
        return self._sample(tuple(keys))[1]

    def join_tasks(self, keys: Sequence[str]) -> int:
        """Estimate the number of bounded-size tasks needed, using the :meth:`salts` sample."""
        return self._sample(tuple(keys))[0]

    def use_counts(self, keys: Sequence[str], counts: DataFrame, n_rows: int) -> None:
        """Profile ``keys`` from precomputed counts instead of scanning the table.

        ``counts`` has one row per key, with its row count (or an upper bound) in ``n``.
        ``n_rows`` is the total row count.
        """
        spark = self._rows.sparkSession
        n_tasks = max(1, ceil(n_rows / _ROWS_PER_TASK))
        self.n_tasks = max(spark.sparkContext.defaultParallelism, n_tasks)
        if is_broadcastable(self._rows):
            return
        bucket_size = max(
            1,
            n_rows
            / (_SPLITS_PER_PARTITION * max(n_tasks, get_shuffle_partitions(spark))),
        )
        hot_keys = counts.filter(
            col("n") > int(max(bucket_size, _MIN_SAMPLE_COUNT / _SAMPLE_FRACTION))
        )
        salt_counts = hot_keys.select(xxhash64(*keys), F.ceil(col("n") / bucket_size))
        self._measured[tuple(keys)] = n_tasks, dict(salt_counts.collect())

    def _sample(self, keys: tuple[str, ...]) -> tuple[int, dict[int, int]]:
        if keys not in self._measured:
            self._measured[keys] = (
                (1, {}) if is_broadcastable(self._rows) else self._measure(keys)
            )
        return self._measured[keys]

    def _measure(self, keys: Sequence[str]) -> tuple[int, dict[int, int]]:
        sampled_keys = self._rows.select(xxhash64(*keys).alias("key")).sample(
            _SAMPLE_FRACTION, 0
        )
        counts = sampled_keys.groupBy("key").count()
        n_tasks = F.ceil(F.sum("count") / (_SAMPLE_FRACTION * _ROWS_PER_TASK))
        n_partitions = greatest(
            n_tasks, lit(get_shuffle_partitions(self._rows.sparkSession))
        )
        bucket_size = counts.agg(
            F.sum("count") / (_SPLITS_PER_PARTITION * n_partitions)
        ).scalar()
        n_salts = F.ceil(col("count") / bucket_size)
        hot_keys = counts.filter(col("count") >= _MIN_SAMPLE_COUNT).select(
            "key", n_salts.alias("salts")
        )
        # Hashes are never null, so a null key can serve as the sentinel for the task count.
        salt_counts = dict(
            hot_keys.filter("salts > 1").union(counts.agg(lit(None), n_tasks)).collect()
        )
        return salt_counts.pop(None) or 1, salt_counts


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    census: HotKeyProfile | None = None,
    may_broadcast: bool = True,
    min_tasks: int = 1,
) -> DataFrame:
    """Join ``table`` to ``rows`` without sending all rows of a hot key to one task.

    If ``table`` is within the broadcast threshold, Spark broadcasts it. If ``rows`` is within the
    threshold instead, its keys prefilter ``table`` with a semi join. Otherwise hot keys are
    salted, and only the matching table rows are replicated per salt. Each task then sorts its
    partition of both sides, so the task count scales with ``rows``. Set ``min_tasks`` if
    ``table`` needs more tasks.

    The result has the columns of ``rows``, followed by the non-key columns of ``table``. With
    ``null_safe``, null keys match each other. Spark estimates a stored table by its compressed
    size, so disable ``may_broadcast`` for tables that are much larger in memory.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    keys = [on] if isinstance(on, str) else list(on)
    if may_broadcast and is_broadcastable(table):
        return _join(rows, table, keys, how, null_safe)
    if may_broadcast and not rows.isStreaming and is_broadcastable(rows):
        filtered_table = _join(
            table, rows.select(keys).distinct(), keys, "left_semi", null_safe
        )
        return _join(rows, filtered_table, keys, how, null_safe)
    census = census or HotKeyProfile(rows)
    salt_counts = census.salts(keys)
    n_tasks = max(min_tasks, census.join_tasks(keys))
    if salt_counts:
        table = _replicate_table_by_salt(table, rows.select(keys).schema, salt_counts)
        rows = _salt_rows(rows, keys, salt_counts)
        keys = [*keys, "_salt"]
    if (
        n_tasks > rows.sparkSession.sparkContext.defaultParallelism
        and not rows.isStreaming
    ):
        rows = rows.repartition(
            max(n_tasks, get_shuffle_partitions(rows.sparkSession)), *keys
        )
    return _join(
        rows, table if may_broadcast else table.hint("merge"), keys, how, null_safe
    )


def aggregate_with_skew_handling(
    rows: DataFrame,
    key: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    census: HotKeyProfile,
) -> DataFrame:
    """Run ``aggregate_fn(rows)`` in bounded-size tasks. All of its groupings must include ``key``.

    When a key has few rows spread across partitions, map-side aggregation saves little and builds
    a hash table as large as the task's input, so rows are repartitioned by key first. Only hot
    keys, which would overload a single task, are partially aggregated before the shuffle.
    """
    hot_key_hashes = list(census.salts([key]))
    if not hot_key_hashes:
        return aggregate_fn(rows.repartition(census.n_tasks, key))
    is_hot = xxhash64(key).isin(hot_key_hashes)
    non_hot_rows = rows.filter(~is_hot).repartition(census.n_tasks, key)
    return aggregate_fn(non_hot_rows).union(aggregate_fn(rows.filter(is_hot)))


class RepeatedLookups:
    """Context manager for joining the same rows to a series of tables in an iterative algorithm.

    The first time a table is too large to broadcast, the rows are salted, partitioned and sorted
    by the join key. That layout is cached, so later lookups on the key shuffle only the table.
    Lost cache partitions are recomputed from lineage.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._census = HotKeyProfile(rows)
        self._layouts: dict[str, DataFrame] = {}

    def join(self, table: DataFrame, key: str) -> DataFrame:
        """Left join ``table`` on ``key``; equivalent to ``lookup(rows, table, key)``."""
        if is_broadcastable(table) or is_broadcastable(self._rows):
            return _join(self._rows, table, [key], "left", null_safe=False)
        keys = [key, "_salt"]
        salt_counts = self._census.salts([key])
        if key not in self._layouts:
            n_partitions = get_shuffle_partitions(table.sparkSession)
            layout = _salt_rows(self._rows, [key], salt_counts).repartition(
                n_partitions, *keys
            )
            self._layouts[key] = layout.sortWithinPartitions(keys).persist()
            self._layouts[key].count()
        table = _replicate_table_by_salt(
            table, self._rows.select(key).schema, salt_counts
        )
        return _join(self._layouts[key], table, keys, "left", null_safe=False)

    def __enter__(self) -> "RepeatedLookups":
        return self

    def __exit__(self, *_) -> None:
        for layout in self._layouts.values():
            layout.unpersist()


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop("_salt", *key_aliases.values())


def _salt_rows(
    rows: DataFrame, keys: Sequence[str], salt_counts: Mapping[int, int]
) -> DataFrame:
    """Assign each row to one of its key's salt buckets.

    Hashing a second id column distributes a key's rows, and hashing the input partition id
    distributes exact duplicates. Unlike a random salt, both are deterministic across task retries.
    """
    other_id_cols = [
        name for name, dtype in rows.dtypes if dtype == "bigint" and name not in keys
    ]
    salt = pmod(F.hash(spark_partition_id(), *other_id_cols[:1]), "_salts")
    return _with_salt(rows, rows.select(*keys).schema, salt_counts, salt)


def _replicate_table_by_salt(
    table: DataFrame, key_schema: StructType, salt_counts: Mapping[int, int]
) -> DataFrame:
    """Replicate each table row once per salt bucket of its key."""
    return _with_salt(
        table, key_schema, salt_counts, expr("explode(sequence(0, _salts - 1))")
    )


def _with_salt(
    df: DataFrame, key_schema: StructType, salt_counts: Mapping[int, int], salt: Column
) -> DataFrame:
    hot_keys = broadcast(
        create_small_dataframe(
            df.sparkSession, salt_counts.items(), "_hot bigint, _salts int"
        )
    )
    key_hash = xxhash64(
        *(col(field.name).try_cast(field.dataType) for field in key_schema)
    )
    joined = df.join(hot_keys, key_hash == col("_hot"), "left").fillna(1, ["_salts"])
    return joined.withColumn("_salt", salt).drop("_hot", "_salts")
