"""A byte-level language model that mixes bit predictions from several hashed contexts.

Each text is encoded as UTF-8, with A-Z lowercased and an end-of-text byte appended. The contexts of
a byte are the preceding n-grams and the current word prefix. Each byte is encoded as a codeword of
one to three nibbles, with a single nibble for the most frequent bytes, which saves over a third of
the binary decisions. Training counts the nibbles that follow each hashed context across the corpus,
which gives the 0/1 counts of each bit. Scoring derives one logit per context and bit from those
counts, and mixes the logits online (see :mod:`stargauge.llm.mixer`).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from math import isqrt, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, octet_length

from stargauge.llm.frames import (
    limit_arrow_batch_size,
    text_or_empty,
    restore_input_columns,
    workspace,
    nest_input_columns,
)
from stargauge.llm.mixer import LOGIT_STEP, N_GATES, compute_code_lengths
from stargauge.llm.texts import (
    flatten_bytes,
    is_non_whitespace,
    to_list_array,
    iter_chunk_slices,
)
from stargauge.sources.scratch import materialize
from stargauge.sources.tables import read_tables, create_small_dataframe, write_tables

# End-of-text marker. This byte never occurs in valid UTF-8.
END = 0xFF
# Additive smoothing: the pseudocount added to both the 0 and the 1 count of a bit.
SMOOTHING = 0.4
_COUNTS_SCHEMA = "part int, cells array<int>, counts array<bigint>"
# Each hash table slot has one cell per nibble value. Cells are aggregated in fixed-size parts.
_CELLS_PER_PART = 1 << 16
_MIN_SLOT_BITS = 15
_TASKS_PER_SUM = 512
_COUNTING_BYTES = 64 << 10
_SCORING_BYTES = 256 << 10
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# A complete prefix code for the 256 byte values, ordered from most to least frequent.
BYTE_CODEWORDS = [
    f"{code:x}"
    for codes in (range(0xE), range(0xE0, 0xF2), range(0xF20, 0x1000))
    for code in codes
]


@dataclass
class ContextHasher:
    """Hashes byte n-gram and word-prefix contexts into ``2**slot_bits`` shared slots.

    ``orders`` lists the n-gram lengths. ``ranks`` maps each byte to its ``BYTE_CODEWORDS`` index.
    """

    orders: Sequence[int]
    slot_bits: int
    ranks: Sequence[int]

    def __post_init__(self) -> None:
        # The prefixes of each byte's codeword as integers, padded to length four with -1.
        codewords = (BYTE_CODEWORDS[rank] for rank in self.ranks)
        rows = [
            [int(s[: n + 1], 16) if s[n:] else -1 for n in range(4)] for s in codewords
        ]
        self._prefixes = np.array(rows, np.int16)

    def of(
        self, texts: pa.Array
    ) -> tuple[Iterator[np.ndarray], np.ndarray, np.ndarray]:
        """Return each nibble's cell index per context, its mixer gate, and per-text offsets."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        return self.of_bytes(
            np.insert(data, offsets[1:], END), offsets + np.arange(len(offsets))
        )

    def of_bytes(self, data: np.ndarray, offsets: np.ndarray) -> tuple:
        """Like :meth:`of`, for texts already encoded as bytes and terminated with ``END``."""
        prev_bytes = np.insert(data[:-1], 0, END)
        word_starts = np.flatnonzero(
            ~is_non_whitespace(prev_bytes) | (prev_bytes == END)
        )
        word_lengths = np.diff(word_starts, append=len(data))
        pos_in_word = (np.arange(len(data)) - word_starts.repeat(word_lengths)).astype(
            np.uint32
        )

        def iter_context_hashes() -> Iterator[np.ndarray]:
            prev_hash = _mix_hash(prev_bytes + _HASH_MULTIPLIERS[1])
            ngram_hash = np.zeros_like(prev_hash)
            for order in range(1, max(self.orders) + 1):
                ngram_hash = np.roll(ngram_hash, 1) * _HASH_MULTIPLIERS[2] + prev_hash
                ngram_hash[offsets[:-1]] = order
                if order in self.orders:
                    yield ngram_hash + order
            prefix_sums = np.cumsum(_mix_hash(prev_hash + pos_in_word), dtype=np.uint32)
            yield prefix_sums - prefix_sums[word_starts].repeat(word_lengths)

        prefixes = self._prefixes.take(data, axis=0).ravel()
        valid_idx = np.flatnonzero(prefixes >= 0)
        byte_idx = valid_idx >> 2
        prefixes = prefixes.take(valid_idx).astype(np.uint32)
        nibble = prefixes & 15
        prefix_hash = (prefixes >> 4) * _HASH_MULTIPLIERS[1]
        shift = 32 - self.slot_bits
        cells = (
            _mix_hash(h.take(byte_idx) + prefix_hash) >> shift << 4 | nibble
            for h in iter_context_hashes()
        )
        position_bucket = (pos_in_word > 0).view(np.uint8) + (pos_in_word > 2)
        gates = position_bucket.take(byte_idx) | (prefixes > 15) * np.uint8(N_GATES - 1)
        return cells, gates, np.searchsorted(byte_idx, offsets)


@dataclass(frozen=True)
class ByteModel:
    """A trained model: the ``contexts`` hasher and a sparse table of ``counts`` per cell."""

    contexts: ContextHasher
    counts: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ByteModel":
        """Load a model written by :meth:`save`."""
        contexts, counts = read_tables(spark, path, "contexts", "counts")
        return cls(ContextHasher(*contexts.first()), counts)

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        schema = "orders array<int>, slot_bits int, ranks array<int>"
        contexts = create_small_dataframe(
            self.counts.sparkSession, [astuple(self.contexts)], schema
        )
        write_tables(path, contexts=contexts, counts=self.counts)

    def logits(self) -> np.ndarray:
        """Return the four bit logits of each cell, packed as signed bytes into one integer."""

        def counts_to_logits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in (batch.slice(i, 1) for i in range(len(batch))):
                    logits = _compute_bit_logits(_sum_to_dense([row])).tobytes()
                    yield pa.record_batch({"part": row["part"], "logits": [logits]})

        table = np.zeros(16 << self.contexts.slot_bits, np.uint32)
        parts = self.counts.mapInArrow(
            counts_to_logits, "part int, logits binary"
        ).toArrow()
        for part, logits in zip(parts["part"].to_numpy(), parts["logits"]):
            table.reshape(-1, _CELLS_PER_PART)[part] = np.frombuffer(
                logits.as_buffer(), np.uint32
            )
        return table


def fit_byte_model(
    docs: DataFrame, orders: Sequence[int] = (1, 3, 5), max_slot_bits: int = 20
) -> ByteModel:
    """Fit a model on every byte of the corpus. Row order and partitioning do not affect the counts.

    Like a vocabulary, the hash table grows with the square root of the corpus size. Every scoring
    task holds it in memory at 64 bytes per slot, so it is capped at ``2**max_slot_bits`` slots.
    Past the cap, hash collisions increase but no context is dropped. Null texts are treated as
    empty, and duplicate rows are all counted. Empty input yields a model that predicts every bit
    with probability 0.5.
    """
    texts = docs.select("text")
    frequencies = _count_byte_frequencies(texts)
    target_bits = (32 * isqrt(frequencies.sum())).bit_length()
    slot_bits = max(min(target_bits, max_slot_bits), _MIN_SLOT_BITS)
    ranks = np.argsort(np.argsort(-frequencies, kind="stable"))
    hasher = ContextHasher(sorted(set(orders)), slot_bits, ranks.tolist())

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(16 << slot_bits, np.uint32)
        n_counted = 0
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _COUNTING_BYTES):
                for cells in hasher.of(batch["text"][chunk])[0]:
                    if n_counted + cells.size >= 2**32:
                        yield from _to_sparse_batches(counts, 0)
                        counts[:] = n_counted = 0
                    np.add.at(counts, cells.ravel().astype(np.intp), np.uint32(1))
                    n_counted += cells.size
        yield from _to_sparse_batches(counts, 0)

    def sum_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _to_sparse_batches(_sum_to_dense(batches), key[0].as_py())

    task_group = expr(f"spark_partition_id() DIV {_TASKS_PER_SUM}")
    task_counts = texts.mapInArrow(count_cells, _COUNTS_SCHEMA).withColumn(
        "neighbours", task_group
    )
    partial_sums = task_counts.groupBy("part", "neighbours").applyInArrow(
        sum_counts, _COUNTS_SCHEMA
    )
    with workspace(docs.sparkSession), limit_arrow_batch_size(docs.sparkSession):
        return ByteModel(
            hasher,
            materialize(
                partial_sums.groupBy("part").applyInArrow(sum_counts, _COUNTS_SCHEMA)
            ),
        )


def score_bytes(docs: DataFrame, model: ByteModel) -> DataFrame:
    """Add the log10 probability of each text as ``score``, and its ``bits_per_byte``.

    The end-of-text marker counts as a byte, so null and empty texts also have a finite cost. Rows
    are scored independently, so ids and duplicates do not affect the result and no shuffle is
    needed. Texts seen during training cost fewer bits than unseen ones.

    Texts are never truncated, and empty input yields empty output. Other columns are preserved,
    unless an output column of the same name replaces them.
    """
    hasher = model.contexts
    broadcast_logits = docs.sparkSession.sparkContext.broadcast(model.logits())

    def score_chunk(texts: pa.Array) -> np.ndarray:
        cells, gates, offsets = hasher.of(texts)
        logits = np.zeros((len(hasher.orders) + 1, len(gates) + 1), np.uint32)
        for row, context_cells in zip(logits, cells, strict=True):
            broadcast_logits.value.take(context_cells, out=row[:-1], mode="clip")
        return compute_code_lengths(logits, gates, offsets)

    @arrow_udf("double")
    def code_length_udf(texts: pa.Array) -> pa.Array:
        chunk_bits = [
            score_chunk(texts[chunk])
            for chunk in iter_chunk_slices(texts, _SCORING_BYTES)
        ]
        return pa.array(np.concatenate([[], *chunk_bits]))

    scored = nest_input_columns(
        docs,
        code_length_udf("text").alias("bits"),
        octet_length(text_or_empty()).alias("n_bytes"),
    )
    output_columns = {
        "score": col("bits") * -log10(2),
        "bits_per_byte": expr("bits / (n_bytes + 1)"),
    }
    return restore_input_columns(scored.withColumns(output_columns), *output_columns)


def _count_byte_frequencies(texts: DataFrame) -> np.ndarray:
    def count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(256, np.int64)
        for batch in batches:
            counts += np.bincount(
                flatten_bytes(pc.ascii_lower(batch["text"]))[0], minlength=256
            )
        yield pa.record_batch({"byte": np.arange(256), "count": counts})

    totals = (
        texts.mapInArrow(count_bytes, "byte bigint, count bigint")
        .groupBy("byte")
        .sum("count")
    )
    with limit_arrow_batch_size(texts.sparkSession):
        counts_by_byte = dict(totals.collect())
    return np.array([counts_by_byte.get(byte, 0) for byte in range(256)])


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIERS[0]
    values ^= values >> 15
    values *= _HASH_MULTIPLIERS[2]
    return values


def _to_sparse_batches(counts: np.ndarray, first_part: int) -> Iterator[pa.RecordBatch]:
    """Yield one sparse single-row batch for each part that has a nonzero count."""
    for part, part_counts in enumerate(
        counts.reshape(-1, _CELLS_PER_PART), start=first_part
    ):
        cells = np.flatnonzero(part_counts > 0).astype(np.int32)
        if len(cells):
            list_arrays = (
                to_list_array(x, [0, len(cells)])
                for x in (cells, part_counts[cells].astype(np.int64))
            )
            yield pa.record_batch(
                [np.array([part], np.int32), *list_arrays], ["part", "cells", "counts"]
            )


def _sum_to_dense(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Sum sparse rows belonging to the same part into a dense array of counts."""
    total = np.zeros(_CELLS_PER_PART, np.int64)
    for batch in batches:
        np.add.at(
            total,
            batch["cells"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
    return total


def _compute_bit_logits(counts: np.ndarray) -> np.ndarray:
    """Return the quantized log-odds of each bit of each cell's nibble, given the preceding bits."""
    logits = []
    for width in (8, 4, 2, 1):
        log_counts = np.log(counts.reshape(-1, 2, width).sum(axis=2) + SMOOTHING)
        logits.append((log_counts - log_counts[:, ::-1]).repeat(width))
    return (
        np.rint(np.stack(logits, axis=1) / LOGIT_STEP).clip(-127, 127).astype(np.int8)
    )
