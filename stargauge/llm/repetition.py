"""Quality filters for within-document repetition, computed with a word-level suffix array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
)

from stargauge.llm.arrays import (
    offsets_to_run_ids,
    run_start_mask,
    sum_runs,
    stable_sort,
    merge_spans,
)
from stargauge.llm.frames import (
    text_or_empty,
    restore_input_columns,
    nest_input_columns,
)
from stargauge.llm.texts import (
    SPANS_SCHEMA,
    iter_chunk_slices,
    to_span_array,
    split_words,
)

_CHUNK_BYTES = 1 << 20
_METRIC_TYPES = {
    "n_words": "bigint",
    "n_repeat_words": "bigint",
    "n_covered_words": "bigint",
    "longest_repeat": "bigint",
    "repeat_spans": SPANS_SCHEMA,
}


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Lengths are in words, and all thresholds are inclusive.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeats of ``short_repeat`` words or more. In addition, maximal repeats of ``long_repeat``
    words or more may cover at most ``max_covered_percent`` of the text, and no repeat may be longer
    than ``max_repeat``.
    """

    min_words: int = 50
    short_repeat: int = 3
    max_repeat_percent: int = 50
    long_repeat: int = 20
    max_covered_percent: int = 30
    max_repeat: int = 200


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and the ``base_failed`` and ``kept`` flags, without a shuffle.

    Words are split on ASCII whitespace. A repeat is a word sequence that occurs at least twice in
    the text, possibly overlapping, and all its occurrences count as covered. The metrics are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words`` and ``n_covered_words``, the words covered by short and long repeats;
    - ``repeat_spans``, the union of the long repeats as word positions, and ``longest_repeat``.

    A null or empty text gets zero metrics and fails the length rule. Rows are evaluated
    independently, so ids and duplicate rows have no effect. Memory is linear in the longest text.

    Texts are never truncated, and empty input produces empty output. Other columns pass through
    unless an output column has the same name.
    """

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items())
    )
    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [_measure_repeats(texts[chunk], rules) for chunk in chunks]
        )

    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    metrics_df = (
        nest_input_columns(
            docs,
            text_or_empty().alias("text"),
            compute_metrics("text").alias("measures"),
        )
        .select("row", "text", "measures.*", lines.alias("lines"))
        .withColumn(
            "base_failed",
            (col("n_words") < rules.min_words)
            | (100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")),
        )
    )
    derived_cols = {
        "word_chars": length(regexp_replace("text", r"\s+", "")).cast("long"),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast("long"),
        "kept": ~col("base_failed")
        & (100 * col("n_covered_words") <= rules.max_covered_percent * col("n_words"))
        & (col("longest_repeat") <= rules.max_repeat),
    }
    return restore_input_columns(
        metrics_df.withColumns(derived_cols),
        *_METRIC_TYPES,
        "base_failed",
        *derived_cols,
    )


def _measure_repeats(texts: pa.Array, rules: QualityRules) -> pa.Array:
    """Compute repetition metrics for a batch of texts using a single suffix array.

    Each text gets a disjoint alphabet and its own sentinel, so repeats never match across texts.
    """
    words = split_words(texts)
    offsets = words.offsets + np.arange(len(words.offsets))
    symbols = np.insert(words.ids + 1, words.offsets[1:], 0)
    symbols = symbols + offsets_to_run_ids(offsets) * (len(words.vocabulary) + 1)
    starts, lengths = find_maximal_repeats(symbols)

    def compute_coverage(min_length: int) -> tuple[np.ndarray, pa.Array]:
        is_long_enough = lengths >= min_length
        span_starts, span_ends = merge_spans(
            starts[is_long_enough], (starts + lengths)[is_long_enough]
        )
        span_offsets = np.searchsorted(span_starts, offsets)
        shift = offsets[offsets_to_run_ids(span_offsets)]
        return sum_runs(span_ends - span_starts, span_offsets), to_span_array(
            span_starts - shift, span_ends - shift, span_offsets
        )

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat, offsets_to_run_ids(np.searchsorted(starts, offsets)), lengths
    )
    n_repeat_words, _ = compute_coverage(rules.short_repeat)
    n_covered_words, spans = compute_coverage(rules.long_repeat)
    columns = [
        np.diff(words.offsets),
        n_repeat_words,
        n_covered_words,
        longest_repeat,
        spans,
    ]
    return pa.StructArray.from_arrays(columns, list(_METRIC_TYPES))


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeats that are not contained in a longer repeat.

    The depth of the innermost LCP interval containing a suffix is the larger of its LCP values with
    its two neighbours in the suffix array. That repeat is right-maximal. It is also left-maximal
    unless the repeat starting one position earlier has the same end.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = _compute_permuted_lcp(symbols, suffix_array)[suffix_array]
    depth = np.empty_like(suffix_array)
    depth[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero((depth > 0) & run_start_mask(np.arange(len(depth)) + depth))
    return starts, depth[starts]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling (Larsson and Sadakane, 2007).

    The last symbol must be unique. Each iteration re-sorts only the suffixes that are still tied.
    """
    keys, suffix_array = stable_sort(symbols)
    rank = np.empty_like(suffix_array)
    tied = np.arange(len(suffix_array))
    depth = 1
    while len(tied):
        is_run_start = run_start_mask(keys)
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_run_start, tied, 0)
        )
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        suffixes = suffix_array[tied]
        keys, sort_order = stable_sort(
            rank[suffixes] * len(suffix_array) + rank[suffixes + depth]
        )
        suffix_array[tied] = suffixes[sort_order]
        depth *= 2
    return suffix_array


def _compute_permuted_lcp(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with its suffix array predecessor, indexed by text position.

    If both suffixes are preceded by the same symbol, the value follows from the previous position.
    The remaining (irreducible) values are found by comparing blocks of increasing width, in
    O(n log n) total time (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(suffix_array))
    predecessor = np.empty_like(suffix_array)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    match_ends, width = positions.copy(), 1
    active = np.flatnonzero(symbols[positions - 1] != symbols[predecessor - 1])
    while len(active):
        suffix_idx = match_ends[active, None] + np.arange(width)
        predecessor_idx = suffix_idx + (predecessor[active] - active)[:, None]
        is_equal = symbols.take(suffix_idx, mode="clip") == symbols.take(
            predecessor_idx, mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        match_ends[active] += np.where(all_equal, width, is_equal.argmin(axis=1))
        active = active[all_equal]
        width = min(2 * width, len(suffix_array) // max(len(active), 1))
    return np.maximum.accumulate(match_ends) - positions
