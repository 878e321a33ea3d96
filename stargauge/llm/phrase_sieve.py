"""Prune infrequent phrases before counting with the PCY algorithm (Park, Chen and Yu, 1995).

Bigrams and trigrams are hashed into slots (buckets) and counted per slot. A phrase's count cannot
exceed the slot count of any bigram or trigram it contains, so a slot below the minimum count proves
those phrases infrequent. Collisions only cause false positives, which the exact count removes.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stargauge.llm.arrays import offsets_to_run_ids, find_run_offsets, splitmix64
from stargauge.llm.texts import (
    to_binary_array,
    flatten_bytes,
    hash_runs,
    is_non_whitespace,
    locate_runs,
)

# Phrases never cross these delimiters.
_DELIMITERS = ".,;:!?\n\v\f\r"
WORD = f"[^ \t{_DELIMITERS}]+"
_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + _DELIMITERS).encode(),
    (ascii_lowercase + "\n" * len(_DELIMITERS)).encode(),
)
_NGRAM_SIZES = (2, 3)
# Slot counts are shuffled in stripes of this many slots.
_STRIPE_SIZE = 1 << 16
# Caps the bitmaps at 16 MB in total, at the cost of pruning less on larger corpora.
_MAX_SLOT_BITS = 26


class Shard(NamedTuple):
    """A tokenized batch of texts.

    ``words`` holds all words followed by each text's language. For each word, ``langs`` gives the
    index of its language in ``words``, and ``opens_piece`` marks whether it starts a text or
    follows a delimiter.
    """

    words: pa.Array
    langs: np.ndarray
    opens_piece: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Shard":
        """Normalize and tokenize a batch of ``lang, text`` rows."""
        data, offsets = flatten_bytes(batch["text"])
        data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
        in_word = is_non_whitespace(data)
        starts, ends, text_offsets = locate_runs(in_word, offsets)
        words = to_binary_array(data[in_word], np.append(0, np.cumsum(ends - starts)))
        is_boundary = np.zeros(len(words) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[np.searchsorted(starts, np.flatnonzero(data == ord("\n")))] = True
        words_and_langs = pa.concat_arrays([words, batch["lang"].cast(words.type)])
        return cls(
            words_and_langs,
            len(words) + offsets_to_run_ids(text_offsets),
            is_boundary[:-1],
        )

    def slots(
        self, hashes: np.ndarray, slot_bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the slots of bigrams, then trigrams, with a mask of those crossing no boundary."""
        word_hashes = hashes[: len(self.langs)]
        ngram_hashes = word_hashes + 3 * hashes.take(self.langs)
        is_valid = np.ones(len(word_hashes), bool)
        for size in _NGRAM_SIZES:
            ngram_hashes = splitmix64(5 * ngram_hashes[:-1] + word_hashes[size - 1 :])
            is_valid = is_valid[:-1] & ~self.opens_piece[size - 1 :]
            yield (ngram_hashes >> 64 - slot_bits).astype(np.int32), is_valid


class Sieve(NamedTuple):
    """A filter for potentially frequent phrases.

    ``is_full`` holds one bitmap per n-gram size, marking the slots that reach the minimum count.
    ``share`` is the fraction of trigrams that hash to those slots.
    """

    is_full: np.ndarray
    share: float

    @classmethod
    def of(cls, texts: DataFrame, n_bytes: int, min_count: int) -> "Sieve":
        """Build the filter in one scan of ``lang, text`` rows containing ``n_bytes`` of text."""
        if min_count == 1:
            return cls(np.full((len(_NGRAM_SIZES), 1), 255, np.uint8), 1.0)
        slot_bits = min(
            max(n_bytes // min_count // 2, _STRIPE_SIZE - 1).bit_length(),
            _MAX_SLOT_BITS,
        )
        # Counts saturate at min_count, so they usually fit in a single byte.
        count_dtype = np.min_scalar_type(min_count)

        def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = np.zeros((len(_NGRAM_SIZES), 1 << slot_bits), count_dtype)
            n_trigrams = 0
            for shard in map(Shard.of, batches):
                for table, (slots, is_valid) in zip(
                    tables, shard.slots(hash_words(shard.words), slot_bits)
                ):
                    slots = np.sort(slots[is_valid])
                    run_offsets = find_run_offsets(slots)
                    unique_slots = slots.take(run_offsets[:-1])
                    table[unique_slots] = np.minimum(
                        table.take(unique_slots) + np.diff(run_offsets), min_count
                    )
                n_trigrams += len(slots)
            for stripe, counts in enumerate(tables.reshape(-1, _STRIPE_SIZE)):
                row = (
                    [stripe],
                    [pa.compress(counts, "zstd", asbytes=True)],
                    [n_trigrams],
                )
                yield pa.record_batch(list(row), ["stripe", "values", "n_triples"])

        def build_stripe_bitmap(partials: pa.Table) -> pa.Table:
            counts = np.zeros(_STRIPE_SIZE, np.uint64)
            for compressed in partials["values"]:
                decompressed = pa.decompress(
                    compressed.as_buffer(), _STRIPE_SIZE * count_dtype.itemsize, "zstd"
                )
                counts += np.frombuffer(decompressed, count_dtype)
            return pa.table(
                {
                    "stripe": partials["stripe"][:1],
                    "values": [
                        np.packbits(counts >= min_count, bitorder="little").tobytes()
                    ],
                    "n_triples": [partials["n_triples"].to_numpy().sum()],
                    "n_rare": [int(counts[counts < min_count].sum())],
                }
            )

        # Each task allocates its own count tables, so coalesce to at most one partition per core.
        schema = "stripe bigint, values binary, n_triples bigint"
        coalesced_df = texts.coalesce(
            texts.sparkSession.sparkContext.defaultParallelism
        )
        stripes = coalesced_df.mapInArrow(count_slots, schema).groupBy("stripe")
        bitmaps = np.zeros((len(_NGRAM_SIZES), (1 << slot_bits) // 8), np.uint8)
        frequent_fraction = 1.0
        for row in stripes.applyInArrow(
            build_stripe_bitmap, f"{schema}, n_rare bigint"
        ).collect():
            bitmaps.reshape(-1, _STRIPE_SIZE // 8)[row.stripe] = np.frombuffer(
                row["values"], np.uint8
            )
            if row.stripe * _STRIPE_SIZE >> slot_bits:
                frequent_fraction -= row.n_rare / max(row.n_triples, 1)
        return cls(bitmaps, frequent_fraction)

    def reach(self, shard: Shard, hashes: np.ndarray, max_words: int) -> np.ndarray:
        """Return the length of the longest potentially frequent phrase starting at each word."""
        slots = shard.slots(hashes, self.is_full.shape[1].bit_length() + 2)
        bigram_mask, trigram_mask = (
            is_valid
            & (bitmap.take(slot >> 3) >> (slot & 7).astype(np.uint8) & 1).view(bool)
            for bitmap, (slot, is_valid) in zip(self.is_full, slots)
        )
        lengths = np.ones(len(shard.langs), np.int32)
        is_candidate = bigram_mask
        for size in range(2, max_words + 1):
            lengths[: len(is_candidate)] += is_candidate
            is_candidate = (
                is_candidate[:-1]
                & is_candidate[1:]
                & (trigram_mask if size == 2 else True)
            )
        return lengths


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    data, offsets = flatten_bytes(words)
    return hash_runs(data, offsets[:-1], offsets[1:])
