"""Utilities for processing Arrow text columns as bytes and words."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stargauge.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace. A null text has no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))


def locate_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the starts and ends of the runs of true values, and the index of each text's first run."""
    prev_mask = np.append(False, mask)
    next_mask = np.append(mask, False)
    is_boundary = prev_mask != next_mask
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_mask)
    return (
        starts,
        np.flatnonzero(is_boundary & prev_mask),
        np.searchsorted(starts, offsets),
    )


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each run of bytes, reading 8-byte blocks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_blocks(block_starts: np.ndarray, run_ends: np.ndarray) -> np.ndarray:
        remaining_bytes = run_ends - block_starts
        values = uint64_view[block_starts] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return splitmix64(splitmix64(values) + remaining_bytes.view(np.uint64))

    hashes = hash_blocks(starts, ends)
    long_runs = np.flatnonzero(ends - starts > 8)
    n_tail_blocks = (ends[long_runs] - starts[long_runs] - 1) // 8
    tail_starts = np.repeat(starts[long_runs], n_tail_blocks) + 8 * concat_ranges(
        np.ones_like(long_runs), n_tail_blocks
    )
    tail_hashes = hash_blocks(tail_starts, np.repeat(ends[long_runs], n_tail_blocks))
    hashes[long_runs] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes. Nulls become empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_span_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build an array of type ``SPANS_SCHEMA`` by splitting the spans into lists at ``offsets``."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(spans, offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def iter_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_bytes`` each. A larger text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end
