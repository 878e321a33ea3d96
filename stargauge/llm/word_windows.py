"""Task-local helpers for hashing, selecting and removing word windows (n-grams)."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stargauge.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from stargauge.llm.texts import (
    SPANS_SCHEMA,
    to_binary_array,
    flatten_bytes,
    hash_runs,
    is_non_whitespace,
    locate_runs,
    iter_chunk_slices,
    to_span_array,
)

REMOVAL_FIELDS = {
    "text": "string",
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": SPANS_SCHEMA,
}
_CHUNK_BYTES = 256 << 10


class HashedWords(NamedTuple):
    """Flattened word hashes for a batch of texts. A window's index is that of its first word."""

    hashes: np.ndarray
    offsets: np.ndarray

    def windows(self, length: int) -> np.ndarray:
        """Return the indices of all windows that do not cross a text boundary."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - length + 1, 0)
        )

    def names(self, length: int) -> np.ndarray:
        """Hash the window starting at each word by recursively combining its halves' hashes."""
        if length == 1:
            return self.hashes
        half_hashes = self.names((length + 1) // 2)
        return splitmix64(
            half_hashes * 0x9E3779B185EBCA87 + np.roll(half_hashes, -(length // 2))
        )

    def seeds(self, length: int, n_windows: int) -> np.ndarray:
        """Return, for each word, the index of the minimizer among the next ``n_windows`` windows.

        Windows are compared on the low 32 bits of their hash, with ties going to the first.
        """
        keys = self.names(length) << 32 | np.arange(len(self.hashes), dtype=np.uint64)
        covered = 1
        while covered < n_windows:
            step = min(covered, n_windows - covered)
            keys = np.minimum(keys, np.roll(keys, -step))
            covered = covered + step
        return keys.view(np.int64) & 0xFFFFFFFF

    def is_among(self, windows: np.ndarray, other_windows: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``windows`` that also appear in ``other_windows``."""
        mask = np.zeros(len(self.hashes), bool)
        mask[other_windows] = True
        return mask.take(windows)


def hash_windows(
    texts: DataFrame,
    length: int,
    selector: Callable[[HashedWords, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return ``doc_id, variant, start, name, check`` for each window chosen by ``selector``.

    ``selector`` receives the hashed words and the windows listed in the ``starts`` column.
    ``name`` is the window's hash, and ``check`` is a shorter, secondary hash.
    """

    def hash_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(chunk["text"])
        word_starts, word_ends, word_offsets = locate_runs(
            is_non_whitespace(data), offsets
        )
        words = HashedWords(hash_runs(data, word_starts, word_ends), word_offsets)
        selected = selector(
            words, _to_global_window_indices(chunk["starts"], word_offsets)[1]
        )
        row_ids = offsets_to_run_ids(word_offsets).take(selected)
        prefix_sums = lengths_to_offsets(words.hashes.view(np.int64))
        return pa.record_batch(
            {
                **{
                    key: chunk[key].to_numpy().take(row_ids)
                    for key in ("doc_id", "variant")
                },
                "start": (selected - word_offsets.take(row_ids)).astype(np.int32),
                "name": words.names(length).view(np.int64).take(selected),
                "check": (
                    prefix_sums.take(selected + length) - prefix_sums.take(selected)
                ).astype(np.int32),
            }
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                hash_chunk(batch[chunk_slice])
                for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
            )

    schema = "doc_id bigint, variant bigint, start int, name bigint, check int"
    return texts.mapInArrow(hash_partition, schema)


def remove_windows(texts: pa.Array, starts: pa.Array, length: int) -> pa.Array:
    """Remove the windows at ``starts`` from each text and return ``REMOVAL_FIELDS`` structs."""
    chunks = iter_chunk_slices(texts, _CHUNK_BYTES)
    return pa.concat_arrays(
        [
            _remove_windows_in_chunk(texts[chunk], starts[chunk], length)
            for chunk in chunks
        ]
    )


def _remove_windows_in_chunk(
    texts: pa.Array, starts: pa.Array, length: int
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    word_starts, _, word_offsets = locate_runs(is_non_whitespace(data), offsets)
    row_ids, windows = _to_global_window_indices(starts, word_offsets)
    is_span_start = run_start_mask(row_ids) | (np.diff(windows, prepend=0) > length)
    row_ids = row_ids[is_span_start]
    span_starts = windows[is_span_start]
    span_ends = windows[np.roll(is_span_start, -1)] + length
    span_offsets = np.searchsorted(row_ids, np.arange(len(offsets)))

    byte_starts = word_starts[span_starts]
    byte_ends = np.minimum(
        np.append(word_starts, len(data))[span_ends], offsets[row_ids + 1]
    )
    run_lengths = np.diff(
        np.stack([byte_starts, byte_ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    cleaned = to_binary_array(
        data[keep_mask],
        offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    fields = [
        pc.if_else(texts.is_valid(), cleaned.cast(pa.binary()).view(pa.string()), None),
        np.diff(word_offsets),
        np.diff(lengths_to_offsets(span_ends - span_starts)[span_offsets]),
        to_span_array(
            span_starts - word_offsets[row_ids],
            span_ends - word_offsets[row_ids],
            span_offsets,
        ),
    ]
    return pa.StructArray.from_arrays(fields, list(REMOVAL_FIELDS))


def _to_global_window_indices(
    starts: pa.Array, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text window starts to row indices and global window indices, both ascending."""
    row_ids = offsets_to_run_ids(
        lengths_to_offsets(starts.value_lengths().fill_null(0).to_numpy())
    )
    return row_ids, np.sort(word_offsets[row_ids] + starts.flatten().to_numpy())
