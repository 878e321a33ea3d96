"""Conversions between Arrow vector columns and NumPy matrices, and tall-skinny QR (TSQR)."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from stargauge.session import get_shuffle_partitions

# Serialize these helpers with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of matrix product elements that a task computes at once (2 MB of doubles).
_CELLS_PER_CHUNK = 1 << 18
# Number of partial R factors merged per task at each level of the tree reduction.
_FAN_IN = 64


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to matrix rows. The vectors must have equal length and contain no nulls."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def iter_row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices small enough that a product with ``n_columns`` columns fits in memory."""
    chunk_size = max(1, _CELLS_PER_CHUNK // max(n_columns, 1))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def compute_qr_r_factor(df: DataFrame, vector_col: str, n_columns: int) -> np.ndarray:
    """Compute the square R factor of the QR decomposition of the row vectors in ``vector_col``.

    R encodes the Gram matrix at twice the precision of summing the inner products directly. Each
    task factors its partition, and the factors are merged by tree reduction (Demmel et al., 2012).
    """

    def factor_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factor = np.zeros((0, n_columns))
        for batch in batches:
            r_factor = np.linalg.qr(
                np.vstack([r_factor, to_matrix(batch[vector_col])]), mode="r"
            )
        yield pa.record_batch({vector_col: to_vectors(r_factor)})

    schema = f"{vector_col} array<double>"
    partial_factors = df.select(vector_col).mapInArrow(factor_partition, schema)
    n_tasks = get_shuffle_partitions(df.sparkSession)
    while True:
        n_tasks = max(1, n_tasks // _FAN_IN)
        partial_factors = partial_factors.repartition(
            n_tasks, spark_partition_id()
        ).mapInArrow(factor_partition, schema)
        if n_tasks == 1:
            break
    r_factor = np.zeros((n_columns, n_columns))
    for index, row in enumerate(partial_factors.collect()):
        r_factor[index] = row[0]
    return r_factor
