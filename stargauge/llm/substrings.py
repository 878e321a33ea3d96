"""Substring deduplication by prefix doubling (Karp, Miller and Rosenberg, 1972).

A window can only repeat if the shorter windows it contains also repeat. Short seed windows are
compared across the corpus first. Only those that repeat are doubled in length and compared again,
until the target length is reached or no candidates remain.

Each level first counts just the window hashes (the ``name`` column), with partial aggregation
before the shuffle, and then joins the windows to the repeated hashes, salting hot keys. Each window
is a row of a few numbers, so the cost per word is independent of corpus size. Words are removed
only where windows match on both the 64-bit hash and a second 32-bit hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, flatten, lit, pmod

from stargauge.llm.arrays import run_start_mask
from stargauge.llm.frames import (
    limit_arrow_batch_size,
    restore_input_columns,
    workspace,
    nest_input_columns,
)
from stargauge.llm.word_windows import (
    REMOVAL_FIELDS,
    HashedWords,
    remove_windows,
    hash_windows,
)
from stargauge.operators.lookup import HotKeyProfile, lookup
from stargauge.sources.scratch import Scratch, materialize

_TEXT_KEYS = ["doc_id", "variant"]


@dataclass(frozen=True)
class PrefixDoublingConfig:
    """Performance settings for the search. They do not affect which words are removed.

    The first level uses windows of ``seed_words`` words; increase it if most of those repeat. Each
    level processes the window hashes in ``turns`` buckets, so its shuffles only need enough disk
    space for one bucket.
    """

    seed_words: int = 4
    turns: int = 2

    def __post_init__(self) -> None:
        if min(self.seed_words, self.turns) < 1:
            raise ValueError(f"seed_words and turns must be positive in {self}")

    def lengths(self) -> Iterator[int]:
        """Return an infinite iterator over the window length, in words, at each level."""
        return (self.seed_words << level for level in count())


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    doubling: PrefixDoublingConfig = PrefixDoublingConfig(),
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs under a smaller ``doc_id``.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (as word positions).
    Words are split on ASCII whitespace and are removed along with their trailing whitespace.

    Null texts and texts shorter than a window are unchanged. Rows that share an id are each
    compared against smaller ids only, so duplicate rows get identical results. Rows with a null id
    are unchanged and never cause removals from other rows.

    Texts are never truncated, and empty input produces empty output. Other columns pass through
    unless an output column has the same name.
    """
    if window_words < 1:
        raise ValueError("a window must have at least one word")
    keyed_df = _with_variant_ids(docs)
    with workspace(docs.sparkSession) as scratch:
        starts_df = _find_duplicate_windows(
            _deduplicate_texts(keyed_df), window_words, doubling, scratch
        )
    joined_df = lookup(keyed_df, starts_df, _TEXT_KEYS, may_broadcast=False)
    cleaned_df = joined_df.select(
        "row", _make_window_remover(window_words)("row.text", "starts").alias("cut")
    )
    return restore_input_columns(cleaned_df.select("row", "cut.*"), *REMOVAL_FIELDS)


def find_repeats_by_length(
    docs: DataFrame, doubling: PrefixDoublingConfig = PrefixDoublingConfig()
) -> DataFrame:
    """Find repeats at doubling window lengths until none remain, to help choose a window size.

    Returns ``doc_id, window_words, spans`` for each text and each length at which it has windows
    that repeat, in the same text or another. Duplicate rows are counted once, and rows with a null
    id are ignored.
    """

    def select_candidate_windows(
        words: HashedWords, half_starts: np.ndarray
    ) -> np.ndarray:
        windows = words.windows(length)
        if length == doubling.seed_words:
            return windows
        windows = windows[words.is_among(windows, half_starts)]
        return windows[words.is_among(windows + length // 2, half_starts)]

    level_dfs = []
    texts_df = candidates_df = _deduplicate_texts(_with_variant_ids(docs))
    with workspace(docs.sparkSession) as scratch:
        for length in doubling.lengths():
            windows = hash_windows(candidates_df, length, select_candidate_windows)
            repeated_df = _select_window_starts(
                windows.drop("check"), _filter_repeated_windows, doubling, scratch.keep
            )
            candidates_df = _with_starts(texts_df, repeated_df)
            spans = _make_window_remover(length)("text", "starts")[
                "removed_spans"
            ].alias("spans")
            level_df = candidates_df.select(
                "doc_id", lit(length).alias("window_words"), spans
            )
            level_dfs.append(materialize(level_df))
            if repeated_df.isEmpty():
                return reduce(DataFrame.unionByName, level_dfs)


def _find_duplicate_windows(
    texts_df: DataFrame,
    window_words: int,
    doubling: PrefixDoublingConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return, per text, the ``starts`` of windows that also occur under a smaller ``doc_id``.

    Each window selects one seed, based only on its content, among those with enough room to double
    (winnowing; Schleimer et al., 2003). Identical windows select the same seed and adjacent windows
    usually share one, so most short windows are never shuffled. The last level expands each seed to
    the windows that selected it.
    """
    lengths = list(takewhile(window_words.__gt__, doubling.lengths()))

    def get_window_seeds(words: HashedWords) -> np.ndarray:
        return words.seeds(lengths[0], window_words - lengths[-1] + 1).take(
            words.windows(window_words)
        )

    def select_distinct_seeds(words: HashedWords, _) -> np.ndarray:
        seeds = get_window_seeds(words)
        return seeds[run_start_mask(seeds)]

    def expand_seeds(words: HashedWords, seeds: np.ndarray) -> np.ndarray:
        windows = words.windows(window_words)
        return (
            windows[words.is_among(get_window_seeds(words), seeds)]
            if lengths
            else windows
        )

    candidates_df = texts_df
    select_starts = select_distinct_seeds
    for length in lengths:
        windows = hash_windows(candidates_df, length, select_starts).drop("check")
        repeated_df = _select_window_starts(
            windows, _filter_repeated_windows, doubling, scratch.keep
        )
        if repeated_df.isEmpty():
            return materialize(repeated_df)
        candidates_df = _with_starts(texts_df, repeated_df)
        select_starts = lambda _, seeds: seeds
    return _select_window_starts(
        hash_windows(candidates_df, window_words, expand_seeds),
        _filter_later_occurrences,
        doubling,
        materialize,
    )


def _select_window_starts(
    windows: DataFrame,
    filter_fn: Callable,
    doubling: PrefixDoublingConfig,
    persist_fn: Callable,
) -> DataFrame:
    """Return, per text, the ``starts`` of windows that pass ``filter_fn``, one hash bucket at a time."""
    spark, bucket_results = windows.sparkSession, []
    with Scratch(spark) as scratch:
        with limit_arrow_batch_size(spark):
            windows = scratch.keep(windows)
        hot_key_profile = HotKeyProfile(windows)
        for bucket in range(doubling.turns):
            bucket_df = windows.filter(pmod("name", lit(doubling.turns)) == bucket)
            by_text = (
                filter_fn(bucket_df, hot_key_profile)
                .repartition(*_TEXT_KEYS)
                .groupBy(_TEXT_KEYS)
            )
            bucket_results.append(
                scratch.keep(by_text.agg(collect_list("start").alias("starts")))
            )
        starts = flatten(collect_list("starts")).alias("starts")
        return persist_fn(
            reduce(DataFrame.union, bucket_results).groupBy(_TEXT_KEYS).agg(starts)
        )


def _filter_repeated_windows(windows: DataFrame, census: HotKeyProfile) -> DataFrame:
    repeated_hashes_df = (
        windows.groupBy("name").count().filter("count > 1").select("name")
    )
    return lookup(
        windows,
        repeated_hashes_df,
        "name",
        "left_semi",
        census=census,
        may_broadcast=False,
    )


def _filter_later_occurrences(windows: DataFrame, census: HotKeyProfile) -> DataFrame:
    join_keys = ["name", "check"]
    id_ranges_df = windows.groupBy(join_keys).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_hashes_df = id_ranges_df.filter("first < last").drop("last")
    matched_df = lookup(
        windows,
        shared_hashes_df,
        join_keys,
        "inner",
        census=census,
        may_broadcast=False,
    )
    return matched_df.filter("doc_id > first")


def _with_variant_ids(docs: DataFrame) -> DataFrame:
    """Add a ``variant`` to distinguish texts that share an id. Unique ids get 0 and skip hashing."""
    id_counts_df = docs.dropna(subset="doc_id").groupBy("doc_id").count()
    duplicate_ids_df = materialize(id_counts_df.filter("count > 1"))
    joined_df = lookup(
        nest_input_columns(docs, col("doc_id").cast("long")), duplicate_ids_df, "doc_id"
    )
    return joined_df.selectExpr(
        "row", "doc_id", "if(count > 1, xxhash64(row.text) | 1, 0) AS variant"
    )


def _deduplicate_texts(keyed_df: DataFrame) -> DataFrame:
    """Return one row per distinct non-null id and text, with ``starts`` initialized to null."""
    texts_df = keyed_df.select(*_TEXT_KEYS, "row.text").dropna()
    texts_df = texts_df.filter("variant = 0").unionByName(
        texts_df.filter("variant != 0").distinct()
    )
    return texts_df.withColumn("starts", lit(None).cast("array<int>"))


def _with_starts(texts_df: DataFrame, starts_df: DataFrame) -> DataFrame:
    return texts_df.drop("starts").join(starts_df.hint("merge"), _TEXT_KEYS)


def _make_window_remover(window_words: int) -> Callable:
    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in REMOVAL_FIELDS.items())
    )
    def remove_windows_udf(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return remove_windows(texts, starts, window_words)

    return remove_windows_udf
