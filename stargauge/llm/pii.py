"""Detect and mask PII using regular expressions and a semi-Markov CRF."""

from bisect import bisect_right
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from stargauge.llm.crf import Lattice, Segments, SemiMarkovCrf
from stargauge.llm.frames import restore_input_columns, nest_input_columns
from stargauge.llm.pii_examples import LABELLED_SPANS_SCHEMA
from stargauge.llm.pii_features import (
    MAX_ENTITY_TOKENS,
    N_CLOSING,
    N_OPENING,
    N_WHOLE,
    Tokens,
)
from stargauge.llm.pii_patterns import KINDS, Span, base_spans, sort_spans
from stargauge.llm.texts import to_utf8_bytes, iter_chunk_slices
from stargauge.sources.scratch import Scratch

_CHUNK_BYTES = 256 << 10
_TOKENS_PER_BATCH = 1 << 16
_LATTICE_BYTES = 40_000
_STEP_BYTES = 1500
_LEARNING_RATE = 1.0
_MARGIN = 2.0
# Sentinel that never matches a real feature.
_UNKNOWN = -2
# In feature selection, one occurrence in an entity counts as this many non-entity occurrences.
_ENTITY_FEATURE_WEIGHT = 12
_BOUNDARY_COLUMNS = N_OPENING + N_CLOSING
_WHOLE_COLUMNS = range(_BOUNDARY_COLUMNS, _BOUNDARY_COLUMNS + N_WHOLE)
# Upper bound on whole-segment feature weights; negative weights are unbounded. This allows most
# segments to be pruned from their boundary features alone.
_MAX_WHOLE_WEIGHT = 0.5
# Well above the floating-point rounding error of a score.
_SCORE_TOLERANCE = 0.01
_SPAN_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def fit_span_model(
    examples: DataFrame, epochs: int = 4, examples_per_shard: int = 3000
) -> SemiMarkovCrf:
    """Fit a CRF to ``text, spans`` rows by iterative parameter mixing (McDonald et al., 2010).

    Examples should be short, such as sentences. Each epoch runs AdaGrad on shards of about
    ``examples_per_shard`` rows to maximise the likelihood, then averages the updates. The
    vocabulary includes every feature that recurs in entities or is frequent elsewhere, so model
    size grows with the training data. Blank texts are skipped.
    """
    with Scratch(examples.sparkSession) as scratch:
        examples = examples.filter(col("text").rlike(r"\w")).select("text", "spans")
        n_shards = max(1, ceil(examples.count() / examples_per_shard))
        text_hash = xxhash64("text")
        sharded_df = examples.withColumns(
            {"lot": text_hash, "shard": pmod(text_hash, lit(n_shards))}
        )
        shards = scratch.keep(sharded_df).repartitionById(
            n_shards, col("shard").cast("int")
        )

        vocabulary = _select_frequent_features(shards)
        n_rows = len(vocabulary) + _WHOLE_COLUMNS.stop
        n_labels = 1 + len(KINDS)
        # state[0] holds the parameters and state[1] their accumulated squared gradients.
        state = np.zeros((2, n_rows + n_labels, n_labels), np.float32)
        for learning_rate in np.linspace(_LEARNING_RATE, 0, epochs, endpoint=False):
            deltas_df = _changes(
                shards.sortWithinPartitions("lot"), vocabulary, state, learning_rate
            )
            index, *mean_deltas = (
                deltas_df.groupBy("index").avg("weight", "squares").toArrow().columns
            )
            state.reshape(2, -1)[:, index.to_numpy()] += np.array(mean_deltas)
    return _build_model(vocabulary, state[0].copy())


def detect_pii(docs: DataFrame, model: SemiMarkovCrf) -> DataFrame:
    """Add ``base_spans`` (regex matches) and ``spans`` (regex matches plus model predictions).

    A span is ``kind, start, end``, with offsets in code points. Predictions are the entities in the
    highest-scoring labelling of the full text, excluding those already covered by base spans, so
    spans may still partially overlap. Null and empty texts have no spans. Rows are processed
    independently without a shuffle, so ids and duplicate rows do not affect the result.

    Texts are never truncated, and empty input produces empty output. Other columns are preserved
    unless they share a name with an output column.
    """

    @arrow_udf(f"base_spans {LABELLED_SPANS_SCHEMA}, spans {LABELLED_SPANS_SCHEMA}")
    def detect_spans(column: pa.Array) -> pa.Array:
        pattern_spans, all_spans = [], []
        for chunk in iter_chunk_slices(column, _CHUNK_BYTES):
            texts = [
                text.decode(errors="replace") for text in to_utf8_bytes(column[chunk])
            ]
            for text, predicted_spans in zip(texts, predict_spans(texts, model)):
                pattern_spans.append(base_spans(text))
                all_spans.append(_combine_spans(pattern_spans[-1], predicted_spans))
        span_arrays = [
            pa.array(spans, _SPAN_TYPE) for spans in (pattern_spans, all_spans)
        ]
        return pa.StructArray.from_arrays(span_arrays, ["base_spans", "spans"])

    detected_df = nest_input_columns(docs, detect_spans("text").alias("found")).select(
        "row", "found.*"
    )
    return restore_input_columns(detected_df, "base_spans", "spans")


def mask_spans(text: Column | str = "text", spans: Column | str = "spans") -> Column:
    """Replace each span in the text with a ``<kind>`` placeholder, merging overlapping spans."""

    def mask_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    @arrow_udf("string")
    def mask_all(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                mask_text(text, row_spans) if row_spans else text
                for text, row_spans in rows
            ],
            pa.string(),
        )

    return mask_all(text, spans)


def predict_spans(texts: list[str], model: SemiMarkovCrf) -> list[list[Span]]:
    """Return the entity spans in the highest-scoring labelling of each text.

    Segments are scored in token batches and pruned if they cannot be in the best labelling. A
    single dynamic program decodes the remaining candidates, so batching does not affect the result.
    """
    tokens, spans = Tokens(texts), [[] for _ in texts]
    token_batches = np.array_split(
        np.arange(len(tokens)), 1 + len(tokens) // _TOKENS_PER_BATCH
    )
    if len(tokens):
        candidates = (
            _find_candidate_entities(tokens, token_batch, model)
            for token_batch in token_batches
        )
        first, last, label, scores = map(np.concatenate, zip(*candidates))
        order = np.argsort(first, kind="stable")
        text_ids = tokens.text_of[first]
        entities = Segments(
            (first + text_ids)[order], (last + text_ids)[order], label[order]
        )
        for i in order[model.best_entities(entities, scores[order])]:
            start = int(tokens.starts[first[i]])
            end = int(tokens.ends[last[i]])
            spans[text_ids[i]].append(Span(KINDS[label[i] - 1], start, end))
    return spans


def _find_candidate_entities(
    tokens: Tokens, token_batch: np.ndarray, model: SemiMarkovCrf
) -> tuple:
    """Return ``first, last, label, score`` for above-threshold entities ending in the batch.

    A segment's score is bounded by the sum of its closing score, the best opening score in the
    preceding window, and the maximum whole-segment score. Whole-segment features are computed only
    where this upper bound exceeds the threshold.
    """
    thresholds = np.append(np.inf, model.hurdles()[1:] - _SCORE_TOLERANCE).astype(
        np.float32
    )
    start_tokens = np.arange(
        max(token_batch[0] - MAX_ENTITY_TOKENS, 0), token_batch[-1] + 1
    )
    max_opening = model.score(tokens.opening(start_tokens))
    window = 1
    while window < MAX_ENTITY_TOKENS:
        max_opening[window:], window = (
            np.maximum(max_opening[window:], max_opening[:-window]),
            2 * window,
        )
    upper_bounds = max_opening[-len(token_batch) :] + model.score(
        tokens.closing(token_batch)
    )
    viable_indices = np.unique(
        np.nonzero(upper_bounds > thresholds - model.ceiling(_WHOLE_COLUMNS))[0]
    )

    candidates = []
    n_segments = len(viable_indices) * MAX_ENTITY_TOKENS
    for end_tokens in np.array_split(
        token_batch[viable_indices], 1 + n_segments // _TOKENS_PER_BATCH
    ):
        first, last = tokens.segments(end_tokens)
        scores = model.score(tokens.features(first, last))
        segment, label = np.nonzero(scores > thresholds)
        candidates.append(
            (first[segment], last[segment], label, scores[segment, label])
        )
    return tuple(map(np.concatenate, zip(*candidates)))


def _combine_spans(
    pattern_spans: list[Span], predicted_spans: list[Span]
) -> list[Span]:
    starts, ends = [-1], [-1]
    for span in pattern_spans:
        if span.start > ends[-1]:
            starts.append(span.start)
            ends.append(span.end)
        ends[-1] = max(ends[-1], span.end)
    return sort_spans(
        pattern_spans
        + [
            s
            for s in predicted_spans
            if s.end > ends[bisect_right(starts, s.start) - 1]
        ]
    )


def _build_model(vocabulary: np.ndarray, parameters: np.ndarray) -> SemiMarkovCrf:
    """Build a model whose weights and transitions are views of ``parameters``."""
    return SemiMarkovCrf(vocabulary, *np.split(parameters, [-parameters.shape[1]]))


def _select_frequent_features(examples: DataFrame) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _LATTICE_BYTES):
                lattice, gold = _build_labelled_lattice(batch[chunk])
                yield pa.record_batch(
                    list(_weight_gold_features(lattice, gold)), ["feature", "n"]
                )

    counts_df = examples.mapInArrow(count_features, "feature bigint, n double")
    totals_df = counts_df.groupBy("feature").agg(F.sum("n").alias("n"))
    return np.sort(
        totals_df.filter(col("n") > _ENTITY_FEATURE_WEIGHT).toArrow()["feature"]
    )


def _weight_gold_features(
    lattice: Lattice, gold: Segments
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features of the gold segments and their weighted counts."""
    gold_last, weights = np.full((2, lattice.offsets[-1]), -1)
    gold_last[gold.first] = gold.last
    weights[gold.first] = np.where(gold.label, _ENTITY_FEATURE_WEIGHT, 1)
    is_gold = gold_last[lattice.first] == lattice.last
    features, inverse = np.unique(
        lattice.features[is_gold].ravel(), return_inverse=True
    )
    return features, np.bincount(
        inverse, weights[lattice.first[is_gold]].repeat(_WHOLE_COLUMNS.stop)
    )


def _changes(
    shards: DataFrame,
    vocabulary: np.ndarray,
    initial_state: np.ndarray,
    learning_rate: float,
) -> DataFrame:
    """Train on each partition for one epoch and return the parameter and accumulator deltas."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deltas = (
            (
                _run_adagrad_epoch(initial_state, vocabulary, batches, learning_rate)
                - initial_state
            )
            .reshape(2, -1)
            .astype(float)
        )
        index = np.flatnonzero(deltas[0])
        yield pa.record_batch(
            [index, *deltas[:, index]], ["index", "weight", "squares"]
        )

    return shards.mapInArrow(
        train_partition, "index bigint, weight double, squares double"
    )


def _run_adagrad_epoch(
    initial_state: np.ndarray,
    vocabulary: np.ndarray,
    batches: Iterator[pa.RecordBatch],
    learning_rate: float,
) -> np.ndarray:
    """Run one AdaGrad epoch. Non-entity tokens and unknown boundary features keep a zero score.

    Every other step drops out either the whole-segment features or the boundary features, so each
    group learns to distinguish entities from plain text independently.
    """
    parameters, squared_gradients = state = initial_state.copy()
    model = _build_model(vocabulary, parameters)
    max_weights = np.where(
        np.isin(model.columns(), _WHOLE_COLUMNS), _MAX_WHOLE_WEIGHT, np.inf
    )
    max_weights = np.append(
        max_weights, np.full(len(model.transitions), _MAX_WHOLE_WEIGHT)
    )
    minibatches = (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], _STEP_BYTES)
    )
    for step, examples in enumerate(minibatches):
        lattice, gold = _build_labelled_lattice(examples)
        if step % 4 == 1:
            lattice = lattice._replace(features=lattice.features[:, :_BOUNDARY_COLUMNS])
        elif step % 4 == 3:
            lattice.features[:, :_BOUNDARY_COLUMNS] = _UNKNOWN
        gradients = np.vstack(model.gradients(lattice, gold, _MARGIN))
        gradients[:, 0] = gradients[len(model.weights)] = 0
        gradients[len(vocabulary) : len(vocabulary) + _BOUNDARY_COLUMNS] = 0
        rows, labels = np.divmod(np.flatnonzero(gradients != 0), gradients.shape[1])
        squared_gradients[rows, labels] += gradients[rows, labels] ** 2
        update = (
            learning_rate
            * gradients[rows, labels]
            / np.sqrt(squared_gradients[rows, labels] + 0.1)
        )
        parameters[rows, labels] = np.minimum(
            parameters[rows, labels] - update, max_weights[rows]
        )
    return state


def _build_labelled_lattice(examples: pa.RecordBatch) -> tuple[Lattice, Segments]:
    """Build the lattice and gold segments for a batch of examples.

    A labelled span that matches no candidate segment cannot be learned and counts as non-entity.
    """
    tokens = Tokens(examples["text"].to_pylist())
    lattice = tokens.lattice()
    starts = tokens.starts
    ends = tokens.ends
    text_ids = tokens.text_of[lattice.first]
    last = np.arange(len(starts))
    label = np.zeros(len(starts), np.int64)
    for text_id, spans in enumerate(examples["spans"].to_pylist()):
        for span in spans or []:
            matches_span = (starts[lattice.first] == span["start"]) & (
                ends[lattice.last] == span["end"]
            )
            for match in np.flatnonzero(matches_span & (text_ids == text_id)):
                token_slice = slice(lattice.first[match], lattice.last[match] + 1)
                last[token_slice], label[token_slice] = lattice.last[
                    match
                ], 1 + KINDS.index(span["kind"])
    last, first = np.unique(last, return_index=True)
    return lattice, Segments(first, last, label[first])
