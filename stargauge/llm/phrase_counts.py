"""Exact counts of all frequent phrases, stored as one weighted automaton per prefix range.

A phrase is a sequence consisting of a language followed by words. Each text shard sorts its phrases
and builds an automaton for every range of the sort order. The automata of a range are then shuffled
to one task, which unions them and sums their weights. Range boundaries can fall anywhere, so
phrases that start with a very common word or bigram are spread over many tasks. Phrases that a
first pass proves rare (see :mod:`stargauge.llm.phrase_sieve`) are pruned before automata are built.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    col,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    spark_partition_id,
    substring,
    translate,
)

from stargauge.llm.arrays import run_start_mask
from stargauge.llm.automata import (
    AUTOMATON_SCHEMA,
    Automaton,
    Entries,
    alphabet,
    lexicographic_argsort,
    union,
)
from stargauge.llm.frames import limit_arrow_batch_size, workspace
from stargauge.llm.phrase_sieve import WORD, Shard, Sieve, hash_words
from stargauge.operators.ordering import number_rows
from stargauge.session import get_shuffle_partitions
from stargauge.sources.scratch import materialize

_PARTIAL_AUTOMATA_SCHEMA = f"span int, {AUTOMATON_SCHEMA}"
_COUNTS_SCHEMA = "phrase array<binary>, count bigint"
# Range boundaries are chosen from sampled text excerpts.
_SAMPLES_PER_RANGE = 24
_SAMPLE_BYTES = 64
# Unigrams and bigrams take about this fraction of the space, however few longer phrases remain.
_MIN_SHARE = 0.1


@dataclass(frozen=True)
class PartitioningConfig:
    """Partitioning settings for phrase counting. None of them affect the counts.

    A shard holds ``shard_bytes`` of text, and a range holds the phrases from about ``range_bytes``.
    The range boundaries are sent to every task, so the number of ranges is capped at
    ``max_ranges``. Ranges are counted in ``turns`` passes, each of which reads the texts and needs
    only its share of the disk space. Automata are split into at most ``fan_out`` pieces per stage
    and merged between stages, which avoids tiny pieces. The more phrases are pruned up front, the
    fewer ranges and passes are needed.
    """

    shard_bytes: int = 6 << 20
    range_bytes: int = 3 << 20
    max_ranges: int = 1 << 18
    turns: int = 3
    fan_out: int = 128

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.turns < 1:
            raise ValueError(
                f"fan_out must be at least 2 and turns at least 1 in {self}"
            )


@dataclass(frozen=True)
class PhraseCounts:
    """Phrase counts as ``automata``, one per range ``span`` with lower bound ``starts[span]``."""

    automata: DataFrame
    starts: Sequence[list[bytes]]

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        max_words: int,
        min_count: int,
        config: PartitioningConfig = PartitioningConfig(),
    ) -> "PhraseCounts":
        """Count phrases occurring at least ``min_count`` times in non-null ``lang, text`` rows."""
        spark, pass_results = texts.sparkSession, []
        n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        with workspace(spark), limit_arrow_batch_size(spark, config.shard_bytes):
            sieve = Sieve.of(texts, n_bytes, min_count)
        retained_share = max(sieve.share, _MIN_SHARE)
        broadcast_sieve = spark.sparkContext.broadcast(sieve)
        n_ranges = min(
            ceil(retained_share * n_bytes / config.range_bytes), config.max_ranges
        )
        starts = _sample_range_boundaries(texts, n_bytes, n_ranges)
        ranges_per_pass = ceil(len(starts) / ceil(retained_share * config.turns))
        for first_span in range(0, len(starts), ranges_per_pass):
            with workspace(spark), limit_arrow_batch_size(spark, config.shard_bytes):
                bounds = starts[first_span : first_span + ranges_per_pass + 1]
                n_pass_ranges = min(ranges_per_pass, len(starts) - first_span)
                automata = _build_range_automata(
                    texts,
                    broadcast_sieve,
                    bounds,
                    n_pass_ranges,
                    max_words,
                    min_count,
                    config,
                )
                pass_results.append(
                    materialize(automata.withColumn("span", col("span") + first_span))
                )
        broadcast_sieve.unpersist()
        return cls(reduce(DataFrame.union, pass_results), starts)

    def phrases(self) -> DataFrame:
        """Return every ``phrase`` with its ``count``."""

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(_automaton_to_counts, Automaton.read(batch))

        return self.automata.mapInArrow(decode_batches, _COUNTS_SCHEMA)

    def look_up(self, queries: DataFrame) -> DataFrame:
        """Return the ``count`` of each distinct ``phrase`` in ``queries`` that is frequent.

        Each range's query phrases are built into an acceptor, which is composed with the counts.
        """
        starts = self.starts

        @arrow_udf("int")
        def find_span(phrases: pa.Array) -> pa.Array:
            return pa.array(
                [bisect_right(starts, p) - 1 for p in phrases.to_pylist()], pa.int32()
            )

        def look_up_range(query_rows: pa.Table, automaton_rows: pa.Table) -> pa.Table:
            acceptor = Automaton.build(
                Entries.of(query_rows["phrase"].combine_chunks())
            )
            empty_automaton = Automaton.build(acceptor.entries().between(0, 0))
            return pa.table(
                _automaton_to_counts(
                    acceptor.compose(
                        *Automaton.read(automaton_rows) or [empty_automaton]
                    )
                )
            )

        keyed_queries = (
            queries.select("phrase").distinct().withColumn("span", find_span("phrase"))
        )
        cogrouped = keyed_queries.groupBy("span").cogroup(self.automata.groupBy("span"))
        return cogrouped.applyInArrow(look_up_range, _COUNTS_SCHEMA)


def _automaton_to_counts(automaton: Automaton) -> pa.RecordBatch:
    entries = automaton.entries()
    return pa.record_batch({"phrase": entries.sequences(), "count": entries.counts})


def _sample_range_boundaries(
    texts: DataFrame, n_bytes: int, n_ranges: int
) -> list[list[bytes]]:
    """Return range boundaries as quantiles of excerpts sampled at a fixed step across all texts."""
    if n_ranges < 2:
        return [[]]
    step = ceil(n_bytes / n_ranges / _SAMPLES_PER_RANGE)
    first_offset_sql = (
        f"pmod(xxhash64(monotonically_increasing_id()), {step}) + 1 AS first"
    )
    excerpts = (
        texts.selectExpr("lang", "binary(text) AS text", first_offset_sql)
        .filter("first <= length(text)")
        .selectExpr("*", f"explode(sequence(first, length(text), {step}L)) AS at")
        .selectExpr(
            "lang",
            f"make_valid_utf8(string(substr(text, at, {_SAMPLE_BYTES}))) AS text",
        )
    )
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    whole_words = F.slice(
        regexp_extract_all(lowercased, lit(WORD), 0), 2, _SAMPLE_BYTES
    )
    phrase = array_prepend(whole_words, substring("lang", 1, _SAMPLE_BYTES))
    ordered, n_samples = number_rows(
        materialize(excerpts.select(phrase.cast("array<binary>").alias("phrase"))),
        ["phrase"],
    )
    quantiles = ordered.filter((col("position") + 1) % (n_samples // n_ranges + 1) == 0)
    return [
        [],
        *sorted(quantiles.select("phrase").distinct().toArrow()["phrase"].to_pylist()),
    ]


def _build_range_automata(
    texts: DataFrame,
    sieve: Broadcast,
    bounds: Sequence[list[bytes]],
    n_ranges: int,
    max_words: int,
    min_count: int,
    config: PartitioningConfig,
) -> DataFrame:
    """Build the automata for the ranges between ``bounds``. The last range overall is unbounded."""

    def split_by_range(
        entries: Entries, first_span: int, end_span: int, stride: int
    ) -> Iterator[pa.RecordBatch]:
        def find_start_index(span: int) -> int:
            indices = range(len(entries.counts))
            is_unbounded = span == len(bounds)
            return (
                len(indices)
                if is_unbounded
                else bisect_left(indices, bounds[span], key=entries.sequence)
            )

        spans = range(first_span, end_span, stride)
        for span, (start, stop) in zip(
            spans, pairwise(map(find_start_index, [*spans, end_span]))
        ):
            if start < stop:
                piece = Automaton.build(entries.between(start, stop))
                yield pa.record_batch(
                    {"span": np.array([span], np.int32), **piece.row()}
                )

    def shuffle_and_merge(
        pieces: DataFrame, stride: int, next_stride: int | None
    ) -> DataFrame:
        def merge_group(group: pa.Table) -> pa.Table:
            if next_stride is None:
                final_automaton = union(Automaton.read(group), min_count)
                merged = pa.table({"span": group["span"][:1], **final_automaton.row()})
            else:
                first_span = group["span"][0].as_py()
                entries = union(Automaton.read(group)).entries()
                end_span = min(first_span + stride, n_ranges)
                merged = pa.Table.from_batches(
                    split_by_range(entries, first_span, end_span, next_stride)
                )
            return merged.append_column(
                "source", pa.repeat(group["source"][0], len(merged))
            )

        # Salt by source partition, so a span covering several ranges is spread over as many groups.
        salted = pieces.withColumn("source", col("source") % stride)
        keyed = salted.withColumn("group", expr("span + source"))
        n_partitions = min(n_ranges, get_shuffle_partitions(texts.sparkSession))
        grouped = keyed.repartitionById(n_partitions, "group").groupBy("group", "span")
        return grouped.applyInArrow(
            merge_group, f"{_PARTIAL_AUTOMATA_SCHEMA}, source int"
        )

    strides = [ceil(n_ranges / config.fan_out)]
    while strides[-1] > 1:
        strides.append(ceil(strides[-1] / config.fan_out))

    def build_partial_automata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in map(Shard.of, batches):
            entries = _extract_sorted_phrases(
                shard, sieve.value, max_words, bounds[0], *bounds[n_ranges:]
            )
            yield from split_by_range(entries, 0, n_ranges, strides[0])

    pieces = texts.mapInArrow(
        build_partial_automata, _PARTIAL_AUTOMATA_SCHEMA
    ).withColumn("source", spark_partition_id())
    for stride, next_stride in pairwise([*strides, None]):
        pieces = shuffle_and_merge(pieces, stride, next_stride)
    return pieces.drop("source")


def _extract_sorted_phrases(
    shard: Shard,
    sieve: Sieve,
    max_words: int,
    lower_bound: list[bytes],
    upper_bound: list[bytes] | None = None,
) -> Entries:
    """Sort and count a shard's phrases whose language and first word could be within the bounds."""
    symbols, labels = alphabet(shard.words)
    langs = labels.take(shard.langs)
    max_lengths = sieve.reach(shard, hash_words(symbols).take(labels), max_words)

    def encode_bound(bound: list[bytes]) -> int:
        """Return the smallest (language, first word) key that is not below that of ``bound``."""
        lang, word = [*bound, b"", b""][:2]
        find_symbol = partial(bisect_left, symbols, key=pa.BinaryScalar.as_py)
        has_lang = symbols.slice(find_symbol(lang), 1).to_pylist() == [lang]
        return find_symbol(lang) * len(symbols) + find_symbol(word) * has_lang

    keys = langs.astype(np.int64) * len(symbols) + labels[: len(langs)]
    max_key = encode_bound(upper_bound) if upper_bound else len(symbols) ** 2
    starts = np.flatnonzero((keys >= encode_bound(lower_bound)) & (keys <= max_key))
    longest_paths = [langs.take(starts), labels.take(starts)]
    max_lengths = max_lengths.take(starts)
    for offset in range(1, max_words):
        longest_paths.append(
            np.where(
                offset < max_lengths, labels.take(starts + offset, mode="clip"), -1
            )
        )
    longest_paths = np.array(longest_paths)
    return _count_prefixes(
        symbols, longest_paths.take(lexicographic_argsort(longest_paths), axis=1)
    )


def _count_prefixes(symbols: pa.Array, sorted_paths: np.ndarray) -> Entries:
    """Count every prefix of the sorted paths that has at least one word after the language."""
    counts = np.zeros(sorted_paths.shape, np.int32)
    is_run_start = run_start_mask(sorted_paths[0])
    for labels, depth_counts in zip(sorted_paths[1:], counts[1:]):
        is_run_start |= run_start_mask(labels)
        run_starts = np.flatnonzero(is_run_start)
        depth_counts[run_starts] = np.diff(run_starts, append=len(labels)) * (
            labels.take(run_starts) >= 0
        )
    counts = counts.T.ravel()
    nonzero = np.flatnonzero(counts > 0)
    path_indices = nonzero // len(sorted_paths)
    depths = (nonzero - path_indices * len(sorted_paths)).astype(np.int32)
    prefixes = sorted_paths.take(path_indices, axis=1)
    for position in range(2, len(prefixes)):
        prefixes[position] |= -(depths < position).astype(np.int32)
    return Entries(symbols, prefixes, counts.take(nonzero).astype(np.int64))
