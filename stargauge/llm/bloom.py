"""A size-bounded Bloom filter implemented with native Spark joins and bitwise functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from stargauge.sources.scratch import Scratch

# Four keys per 64-bit word and four bits per key give a false positive rate of about 1 in 200.
_KEYS_PER_WORD = _BITS_PER_KEY = 4
_MAX_WORDS = 1 << 20


def apply_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return rows whose ``key`` (a 64-bit hash) occurs in ``keys_df``, plus some false positives.

    ``df`` is not shuffled. The filter is broadcast and capped at about a million words, so the
    false positive rate rises with tens of millions of keys. There are no false negatives.
    """
    n_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = shiftrightunsigned(key, 6 * _BITS_PER_KEY) % n_words
    bit_mask = lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = shiftright(key, 6 * i).bitwiseAND(63).cast("int")
        bit_mask = bit_mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_df = scratch.keep(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        bitwise_not("_bits").bitwiseAND(bit_mask) == 0
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
