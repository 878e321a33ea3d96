"""Message passing for fits that alternate between users and items over ratings partitioned once.

Each half-iteration is one Python call per task, which solves for the task's ids and sends the
results to the other side (see :mod:`stargauge.models.messages`). Small fits shuffle a copy of each
vector to every shard that needs it. The number of copies grows with the shard count, so large fits
instead write each vector once to shared storage for all tasks to read. Both modes give identical
results.
"""

from collections.abc import Callable, Mapping
from contextlib import ExitStack, nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.types import StructType

from stargauge.models.cell_blocks import OTHER_SIDE, Shape, lay_out
from stargauge.models.messages import EVERYONE, MESSAGES, picked_up, posted, routed
from stargauge.session import run_concurrently
from stargauge.sources.scratch import Scratch, get_current_scratch
from stargauge.sources.tables import create_small_dataframe

# Checkpoint shuffled messages to shared storage this often to limit recomputation after a failure.
PASSES_PER_CHECKPOINT = 10
# Iterations run in a dedicated session so that these settings do not affect other queries.
_SESSION_SETTINGS = {
    # The plan is fixed, and replanning after each stage would cost as much as the stage itself.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.exchange.reuse": "false",
    "spark.sql.ui.explainMode": "simple",
    # A union of co-partitioned tables gives each task its messages followed by its blocks.
    "spark.sql.unionOutputPartitioning": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small because a single row can be several megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "parquet.page.size.row.check.min": "1",
}
_ONE_FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}
_PARQUET_OPTIONS = {
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(8 << 20),
}


class Exchange(ExitStack):
    """Context manager that holds the user and item rating blocks and passes messages between them.

    ``rows`` has ``user_id, item_id, fold, residual`` and the per-id row counts ``n_u`` and ``n_i``.
    """

    def __init__(self, rows: DataFrame, shape: Shape):
        super().__init__()
        self._spark = rows.sparkSession
        self._shape = shape
        self._posts = shape.posts_vectors()
        self._message_type = StructType.fromDDL(MESSAGES)
        self._session, self._layout = self._spark.newSession(), self.enter_context(
            ExitStack()
        )
        settings = _SESSION_SETTINGS | (
            _ONE_FILE_PER_TASK_SETTINGS if self._posts else {}
        )
        for name, value in settings.items():
            self._session.conf.set(name, value)
        self._session.conf.set("spark.sql.shuffle.partitions", shape.cores)

        if self._posts:
            self._call = create_small_dataframe(
                self._session, [(EVERYONE, "block", None, None)], MESSAGES
            )
            self.replace_blocks(
                {kind: lay_out(rows, shape, kind) for kind in OTHER_SIDE}
            )
        else:
            stored = self._store(lay_out(rows, shape), self._layout)
            self._hold(
                {kind: stored.filter(col("side") == kind) for kind in OTHER_SIDE}
            )

    def replace_blocks(self, blocks_by_side: Mapping[str, DataFrame]) -> None:
        """Store each side's blocks as ``address, values`` and release the previous blocks."""
        with self._layout.pop_all():
            writes = [
                partial(self._store, blocks, self._layout)
                for blocks in blocks_by_side.values()
            ]
            self._hold(dict(zip(blocks_by_side, run_concurrently(self._spark, writes))))

    def alternate(
        self,
        kind: str,
        init_step: Callable,
        update_step: Callable,
        n_iterations: int,
        storage: ExitStack,
    ) -> DataFrame:
        """Initialize side ``kind``, run ``n_iterations`` and return that side's final messages.

        ``storage`` owns the most recently stored messages.
        """
        messages = self.send(kind, init_step, None, storage)
        for remaining in reversed(range(n_iterations)):
            should_checkpoint = (
                not self._posts and remaining % PASSES_PER_CHECKPOINT == 0
            )
            with (
                storage.pop_all() if should_checkpoint or self._posts else nullcontext()
            ):
                for side in (OTHER_SIDE[kind], kind):
                    messages = self.send(side, update_step, messages, storage)
                if should_checkpoint:
                    messages = storage.enter_context(Scratch(self._spark)).keep(
                        messages
                    )
        return messages

    def send(
        self, kind: str, step: Callable, messages: DataFrame | None, storage: ExitStack
    ) -> DataFrame:
        """:meth:`run` a step and return its messages, which are valid until ``storage`` closes."""
        outgoing = self.run(
            kind, partial(step, dispatch=posted if self._posts else routed), messages
        )
        return self._store(outgoing, storage, "zstd") if self._posts else outgoing

    def run(
        self,
        kind: str,
        step: Callable,
        messages: DataFrame | None,
        schema: str | None = None,
    ) -> DataFrame:
        """Deliver any ``messages`` to the shards of side ``kind`` and run ``step`` on each one."""
        blocks = self._blocks[kind]
        schema = schema or self._message_type
        if messages is None:
            return blocks.mapInArrow(step, schema)
        if self._posts:
            delivered = self._with_post(blocks, messages)
            return delivered.mapInArrow(
                lambda batches: step(picked_up(batches)), schema
            )
        delivered = messages.repartition(self._shape.shards(kind), "address")
        return delivered.union(blocks).mapInArrow(step, schema)

    def keep(self, result: DataFrame) -> DataFrame:
        """Materialize a result of :meth:`run` and return it in the caller's session."""
        path = get_current_scratch(self._spark).new_path()
        result.write.parquet(path, compression="zstd")
        return self._spark.read.schema(result.schema).parquet(path)

    def _with_post(self, blocks: DataFrame, messages: DataFrame) -> DataFrame:
        """Combine each task's blocks with the stored messages using a shuffle-free nested loop join.

        Messages match one null placeholder row per task, and blocks match a single sentinel row
        appended to the messages.
        """
        is_first = monotonically_increasing_id() % (1 << 33) == 0
        padded_blocks = blocks.withColumn("is_first", is_first).selectExpr(
            "address AS home",
            "explode(if(is_first, array(NULL, values), array(values))) AS block",
        )
        is_recipient_sql = f"block IS NULL AND address IN (home, {EVERYONE})"
        join_condition = expr(
            f"if(content = 'block', block IS NOT NULL, {is_recipient_sql})"
        )
        message_stream = messages.union(self._call).coalesce(1)
        return message_stream.join(
            padded_blocks.hint("shuffle_replicate_nl"), join_condition
        ).selectExpr(
            "home AS address", "content", "ids", "coalesce(block, values) AS values"
        )

    def _hold(self, blocks_by_side: Mapping[str, DataFrame]) -> None:
        self._blocks = {}
        for kind, stored in blocks_by_side.items():
            blocks = stored.selectExpr(
                "address",
                "'block' AS content",
                "CAST(NULL AS array<bigint>) AS ids",
                "values",
            )
            if not self._posts:
                blocks = blocks.repartition(
                    self._shape.shards(kind), "address"
                ).persist()
                self._layout.callback(blocks.unpersist)
            self._blocks[kind] = blocks

    def _store(
        self, rows: DataFrame, storage: ExitStack, compression: str = "none"
    ) -> DataFrame:
        path = storage.enter_context(Scratch(self._spark)).new_path()
        rows.write.options(**_PARQUET_OPTIONS).parquet(path, compression=compression)
        return self._session.read.schema(rows.schema).parquet(path)
