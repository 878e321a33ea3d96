"""Pack documents into training sequences with vector best-fit (Panigrahy et al., 2011)."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from stargauge.llm.arrays import lengths_to_offsets, offsets_to_run_ids
from stargauge.llm.frames import (
    limit_arrow_batch_size,
    restore_input_columns,
    nest_input_columns,
)
from stargauge.llm.texts import to_binary_array, iter_chunk_slices
from stargauge.llm.tokenizer import Encoder, read_tokenizer
from stargauge.operators.ordering import number_rows
from stargauge.sources.scratch import materialize

_CHUNK_BYTES = 4 << 20
_SEQUENCES_PER_GROUP = 2**32


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the weight given to unused capacity in each dimension.

    A piece consumes its length from ``tokens``, one slot from ``documents``, and its squared length
    from ``attention``. The default attention budget fits exactly one full-length piece.
    """

    tokens: int = 2048
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def limits(self) -> np.ndarray:
        """Return the token, document and attention limits as a vector."""
        return np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2], float
        )


def tokenize_and_split(
    docs: DataFrame,
    max_tokens: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and return ``doc_id, piece, start, length, ids``.

    Only documents longer than ``max_tokens`` are split. The first piece holds the remainder and all
    others are full-length. ``ids`` are little-endian 32-bit integers. A null or empty text yields
    only ``end_id``. Rows are split independently regardless of id, and other columns are dropped.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                ids, offsets = encoder.encode(batch["text"][chunk], end_id)
                piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // max_tokens))
                doc_indices = offsets_to_run_ids(piece_offsets)
                pieces_after = (
                    piece_offsets[doc_indices + 1] - np.arange(len(doc_indices)) - 1
                )
                bounds = np.append(
                    0, offsets[doc_indices + 1] - pieces_after * max_tokens
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_indices),
                        "piece": (
                            np.arange(len(doc_indices)) - piece_offsets[doc_indices]
                        ).astype(np.int32),
                        "start": bounds[:-1] - offsets[doc_indices],
                        "length": np.diff(bounds),
                        "ids": to_binary_array(ids, bounds).cast(pa.binary()),
                    }
                )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, schema
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    group_size: int = 8192,
) -> DataFrame:
    """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and an ``offset`` within it.

    Pieces are sorted by hash and distributed round-robin into groups of up to ``group_size``, and
    each group is packed using only the lengths. This mixes lengths, spreads any number of
    duplicates across groups, and makes assignments independent of input partitioning and order.
    Duplicate rows are all packed. A piece with a null length is left unassigned; one that exceeds
    the capacity of an empty sequence raises an error.

    Empty input produces empty output. Other columns pass through unless an output column has the
    same name.
    """
    hashable_cols = [
        col("row")[name] for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    row_hash = xxhash64(*hashable_cols).alias("lot")
    row_id = monotonically_increasing_id().alias("key")
    with limit_arrow_batch_size(pieces.sparkSession):
        keyed = materialize(
            nest_input_columns(pieces, "length").select("*", row_hash, row_id)
        )
    ordered, n_pieces = number_rows(keyed.drop("row").dropna(), ["lot"])
    grouped = ordered.withColumn(
        "group", col("position") % max(1, ceil(n_pieces / group_size))
    )

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("position", "ascending")])
        sequence_indices, offsets = pack_best_fit(rows["length"].to_numpy(), capacity)
        sequence_ids = (
            rows["group"].to_numpy() * _SEQUENCES_PER_GROUP + sequence_indices
        )
        return pa.table(
            {"key": rows["key"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = "key bigint, sequence_id bigint, offset bigint"
    assignments = grouped.groupBy("group").applyInArrow(pack_group, schema)
    return restore_input_columns(
        keyed.join(assignments, "key", "left"), "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, ids, doc_ids, lengths`` rows."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (done, next) -> concat(done, next)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return the sequence index and offset of each.

    Among the sequences where it fits in every dimension, a piece goes to the one whose remaining
    capacity, normalized by the limits, has the smallest weighted norm. If it fits in none, a new
    sequence is opened.
    """
    limits = capacity.limits()
    weights = np.array(capacity.weights) / limits**2
    demands = np.stack([lengths, np.ones(len(lengths)), lengths**2], axis=1)
    if (demands > limits).any():
        raise ValueError(f"a piece of {lengths.max()} tokens exceeds {capacity}")
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
    n_open = 0
    for piece, demand in enumerate(demands[:, :, None]):
        candidates = np.flatnonzero((remaining[:, :n_open] >= demand).all(axis=0))
        if len(candidates):
            best = candidates[
                (weights @ (remaining[:, candidates] - demand) ** 2).argmin()
            ]
        else:
            best, n_open = n_open, n_open + 1
        sequence_indices[piece], offsets[piece] = best, limits[0] - remaining[0, best]
        remaining[:, best] -= demand[:, 0]
    return sequence_indices, offsets
