"""Streaming sinks that resume from a checkpoint without losing or duplicating rows."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from posixpath import join
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stargauge.session import is_local
from stargauge.sources.folders import exists
from stargauge.sources.scratch import materialize, scratch_scope
from stargauge.sources.tables import create_small_dataframe
from stargauge.sources.versioned import VersionedTable

# State grows with the input, so keep it on disk in RocksDB and upload only each batch's changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


class Sink(ABC):
    """A stream together with the folder that holds its ``checkpoint``."""

    def __init__(self, stream: DataFrame, base_dir: str):
        self._spark = stream.sparkSession
        self._stream = stream
        self._checkpoint_path = join(base_dir, "checkpoint")
        self._metadata_path = join(self._checkpoint_path, "metadata")

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer().option("checkpointLocation", self._checkpoint_path)
        with _query_start_lock, _apply_state_store_defaults(self._spark):
            return writer.trigger(**trigger).start()

    @cached_property
    def _stream_id(self) -> str:
        """The query ID assigned on first start, stable for the lifetime of the checkpoint."""
        return self._spark.read.json(self._metadata_path, "id string").first()["id"]

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer, configured except for checkpoint location and trigger."""


class TableSink(Sink):
    """Base class for sinks that write to a table in ``<base_dir>/table``."""

    def __init__(self, stream: DataFrame, base_dir: str):
        super().__init__(stream, base_dir)
        self._table_path = join(base_dir, "table")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed batch. Safe to call while the query runs."""


class AppendSink(TableSink):
    """Appends each row to a Parquet table exactly once."""

    def __init__(
        self, stream: DataFrame, base_dir: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(stream, base_dir)
        self._partition_by = partition_by

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._stream.schema).parquet(self._table_path)

    def _writer(self) -> DataStreamWriter:
        writer = self._stream.writeStream.format("parquet").partitionBy(
            *self._partition_by
        )
        return writer.option("path", self._table_path)


class UpsertSink(TableSink):
    """Upserts the updated rows of a streaming aggregation. Replaying a batch is idempotent."""

    def __init__(
        self, stream: DataFrame, base_dir: str, key: Sequence[str], max_deltas: int = 32
    ):
        super().__init__(stream, base_dir)
        schema = stream.schema.toNullable().toDDL()
        self._table = VersionedTable(
            self._spark, self._table_path, schema, key, max_deltas
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self) -> DataStreamWriter:
        writer = self._stream.writeStream.outputMode("update")
        return writer.foreachBatch(lambda batch_df, _: self._table.upsert(batch_df))


class MergeSink(TableSink):
    """Upserts ``compute_changes(batch_df, target_df)`` once per batch, or appends without a key.

    Use this sink for joins with large tables. A streaming query's plan is fixed at startup, but
    ``compute_changes`` receives each batch materialized and can plan for it: a small batch filters
    the other side of the join instead of shuffling it, and a key is salted in the same batch in
    which it becomes hot. A new checkpoint reprocesses the source from the beginning, so it writes
    to a new table.
    """

    def __init__(
        self,
        stream: DataFrame,
        base_dir: str,
        compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
        schema: str,
        key: Sequence[str] = (),
    ):
        super().__init__(stream, base_dir)
        self._changes = compute_changes
        self._schema = schema
        self._key = key

    def read(self) -> DataFrame:
        has_started = exists(self._spark, self._metadata_path)
        return (
            self._table().read()
            if has_started
            else create_small_dataframe(self._spark, [], self._schema)
        )

    def _table(self) -> VersionedTable:
        path = join(self._table_path, self._stream_id)
        return VersionedTable(self._spark, path, self._schema, self._key)

    def _writer(self) -> DataStreamWriter:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                # Consume replayed batches too, or the streaming state would not advance.
                materialized_df = materialize(batch_df)
                table = self._table()
                if table.version <= batch_id:
                    table.upsert(self._changes(materialized_df, table.read()))

        return self._stream.writeStream.foreachBatch(merge_batch)


class BatchSink(Sink):
    """Calls ``process_batch(batch_df, batch_id, stream_id)`` for each micro-batch.

    The callback must ignore replayed batches. A new checkpoint gets a new stream ID and restarts
    batch IDs at 0.
    """

    def __init__(
        self,
        stream: DataFrame,
        base_dir: str,
        process_batch: Callable[[DataFrame, int, str], None],
    ):
        super().__init__(stream, base_dir)
        self._apply = process_batch

    def _writer(self) -> DataStreamWriter:
        writer = self._stream.writeStream
        return writer.foreachBatch(
            lambda df, batch_id: self._apply(df, batch_id, self._stream_id)
        )


def process_available_data(*sinks: Sink) -> None:
    """Run the sinks concurrently until they have processed all available data."""
    queries = []
    try:
        for sink in sinks:
            queries.append(sink.start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition opens a state store, and streaming never coalesces partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
