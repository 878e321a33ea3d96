"""Store a corpus as a single stream of token ids in grammar-compressed shards.

A store is a directory containing two Parquet tables:

- ``shards`` has one row per shard of whole documents: its partition (``part``), its ``offset``
  within that partition, ``n_tokens``, the ordered ``doc_ids`` and ``doc_lengths``, and the four
  arrays of its :class:`~stargauge.llm.grammar.Grammar`. Each array is serialized as a one-byte
  element width followed by the elements as little-endian unsigned integers.
- ``parts`` has the ``start`` of each partition in the stream. It is written last and marks the
  store as complete.
"""

from collections.abc import Iterator
from itertools import accumulate
from posixpath import join

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stargauge.llm.arrays import lengths_to_offsets, find_run_offsets
from stargauge.llm.frames import workspace
from stargauge.llm.grammar import Grammar, compress, decompress_range
from stargauge.llm.texts import to_binary_array, iter_chunk_slices
from stargauge.llm.tokenizer import ID_TYPE, Encoder, read_tokenizer
from stargauge.sources.tables import create_small_dataframe

_CHUNK_BYTES = 8 << 20
_SHARDS_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    + ", ".join(f"{name} binary" for name in Grammar._fields)
)
_PARTS_SCHEMA = "part int, start bigint, n_tokens bigint"
# Use small row groups so readers hold few shards in memory and can skip to the one they need.
_PARQUET_OPTIONS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}


def write_token_store(
    docs: DataFrame,
    store_path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 1 << 18,
) -> None:
    """Tokenize all texts, append ``end_id`` to each, and write a new store in ``doc_id`` order.

    Each shard holds about ``shard_tokens`` tokens, or more if a single document is longer. A null
    or empty text is stored as just ``end_id``. Null ids sort last, and rows that share an id are
    all stored, ordered by a hash of their text. Other columns are ignored. Empty input produces an
    empty store.
    """
    spark = docs.sparkSession
    tokenizer_definition = read_tokenizer(tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_SHARDS_SCHEMA))

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        tokens_written = 0
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                token_ids, offsets = encoder.encode(batch["text"][chunk], end_id)
                shard_bounds = find_run_offsets(offsets[:-1] // shard_tokens)
                for start, end in zip(shard_bounds, shard_bounds[1:]):
                    grammar = compress(token_ids[offsets[start] : offsets[end]])
                    shard = {
                        "part": TaskContext.get().partitionId(),
                        "offset": tokens_written + offsets[start],
                        "n_tokens": offsets[end] - offsets[start],
                        "doc_ids": batch["doc_id"][chunk][start:end].to_pylist(),
                        "doc_lengths": np.diff(offsets[start : end + 1]),
                        **dict(zip(Grammar._fields, map(_to_bytes, grammar))),
                    }
                    yield pa.RecordBatch.from_pylist([shard], schema)
                tokens_written += len(token_ids)

    # Break ties by input partition so a heavily duplicated row is spread across tasks, avoiding skew.
    input_partition = spark_partition_id().alias("origin")
    texts_df = docs.select(col("doc_id").cast("long"), "text", input_partition)
    sorted_df = texts_df.orderBy(
        asc_nulls_last("doc_id"), xxhash64("text"), "origin"
    ).drop("origin")
    with workspace(spark):
        writer = sorted_df.mapInArrow(encode_shards, _SHARDS_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        )
        writer.parquet(join(store_path, "shards"), compression="zstd")
    # Safe to collect: one row per sort partition.
    part_sizes = sorted(
        _read_shards(spark, store_path).groupBy("part").sum("n_tokens").collect()
    )
    part_starts = accumulate((size for _, size in part_sizes), initial=0)
    part_rows = [
        (part, start, size) for (part, size), start in zip(part_sizes, part_starts)
    ]
    create_small_dataframe(spark, part_rows, _PARTS_SCHEMA).coalesce(1).write.parquet(
        join(store_path, "parts")
    )


def read_documents(spark: SparkSession, store_path: str) -> DataFrame:
    """Read every document as ``doc_id``, ``start`` (offset in the stream), ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids as little-endian 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            token_ids = decompress_range(grammar, 0, shard["n_tokens"]).astype(ID_TYPE)
            offsets = lengths_to_offsets(shard["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets).cast(pa.binary()),
                }
            )

    shards_df = _with_global_start(
        _read_shards(spark, store_path), _read_parts(spark, store_path)
    )
    return shards_df.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_range(spark: SparkSession, store_path: str, start: int, end: int) -> DataFrame:
    """Read the token ids in ``[start, end)`` as ``start, ids`` rows, one per overlapping shard.

    Only the row groups of those shards are read, and only the symbols in the range are expanded.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            local_start = max(start - shard["start"], 0)
            token_ids = decompress_range(
                grammar, local_start, min(end - shard["start"], shard["n_tokens"])
            )
            row = {
                "start": shard["start"] + local_start,
                "ids": token_ids.astype(ID_TYPE).tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])

    overlap_filter = f"greatest(start, {start}) < least(start + n_tokens, {end})"
    parts_df = _read_parts(spark, store_path).where(overlap_filter)
    min_part, max_part = parts_df.agg(F.min("part"), F.max("part")).first()
    shards_df = _read_shards(spark, store_path).where(
        col("part").between(min_part, max_part)
    )
    return (
        _with_global_start(shards_df, parts_df)
        .where(overlap_filter)
        .mapInArrow(decode, "start bigint, ids binary")
    )


def _read_shards(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(join(store_path, "shards"))


def _read_parts(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(_PARTS_SCHEMA).parquet(join(store_path, "parts"))


def _with_global_start(shards_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    joined_df = shards_df.join(broadcast(parts_df.select("part", "start")), "part")
    return joined_df.withColumn("start", expr("start + offset"))


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield shard, Grammar(
                *(_from_bytes(shard[name]) for name in Grammar._fields)
            )


def _to_bytes(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1)
