"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments. Label 0 marks a single token outside any entity.
The dynamic programs over a full lattice are vectorized across sequences and advance one position
at a time. If label 0 and its transitions score zero, :meth:`SemiMarkovCrf.best_entities` finds the
same labelling using only the few segments that score above the pruning thresholds from
:meth:`SemiMarkovCrf.hurdles`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from stargauge.llm.arrays import offsets_to_run_ids, find_run_offsets, stable_sort

_LOG_ZERO = -1e9
_NEGLIGIBLE_THRESHOLD = 1e-4
_COLUMN_BITS = 6


def encode_feature_columns(
    hashes: Sequence[np.ndarray], first_column: int
) -> np.ndarray:
    """Stack hashes into one row per lattice column, with the column index in the low bits."""
    features = np.stack(hashes)
    features <<= _COLUMN_BITS
    features |= np.arange(first_column, first_column + len(hashes))[:, None]
    return features


class Lattice(NamedTuple):
    """Candidate segments for a batch of sequences, with tokens indexed across the whole batch.

    A candidate spans tokens ``first`` to ``last`` inclusive and has one row of hashed
    ``features``. Every single-token span must be a candidate, and no sequence may be empty.
    """

    offsets: np.ndarray
    first: np.ndarray
    last: np.ndarray
    features: np.ndarray


class Segments(NamedTuple):
    """Labelled segments in token order."""

    first: np.ndarray
    last: np.ndarray
    label: np.ndarray


@dataclass
class SemiMarkovCrf:
    """A semi-Markov CRF over hashed features.

    ``weights`` has one row per feature in the sorted ``vocabulary`` and one column per label. It
    ends with one extra row per lattice feature column, used for out-of-vocabulary features.
    ``transitions[i, j]`` is the score of label ``i`` followed by label ``j``.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def __post_init__(self) -> None:
        self._index = _build_vocabulary_index(self.vocabulary)

    def decode(self, lattice: Lattice) -> Segments:
        """Viterbi-decode every sequence, choosing segment boundaries and labels jointly."""
        scores = self._scores(lattice, self._rows(lattice.features))
        alpha_start, alpha_end = self._forward(lattice, scores, np.max)
        seq_starts = lattice.offsets[:-1]
        last = lattice.offsets[1:] - 1
        label = alpha_end[last].argmax(axis=1)
        segments = []
        while len(last):
            starts = np.maximum(last[:, None] - np.arange(scores.shape[1]), 0)
            first = last - (
                alpha_start[starts, label[:, None]] + scores[last, :, label]
            ).argmax(1)
            segments.append(np.stack([first, last, label]))
            has_prev = first > seq_starts
            seq_starts = seq_starts[has_prev]
            last = first[has_prev] - 1
            label = (alpha_end[last] + self.transitions.T[label[has_prev]]).argmax(
                axis=1
            )
        segments = np.hstack(segments)
        return Segments(*segments[:, np.argsort(segments[0])])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Sum the weights of features from :func:`encode_feature_columns` per segment and label."""
        total = np.zeros((features.shape[1], len(self.transitions)), self.weights.dtype)
        for column in features:
            total += self.weights.take(
                self._rows(column, column[:1] % 2**_COLUMN_BITS), axis=0
            )
        return total

    def columns(self) -> np.ndarray:
        """Return the feature column index of each weight row."""
        oov_columns = np.arange(len(self.weights) - len(self.vocabulary))
        return np.append(self.vocabulary % 2**_COLUMN_BITS, oov_columns)

    def ceiling(self, columns: range) -> np.ndarray:
        """Return a per-label upper bound on the score contributed by the given feature columns."""
        row_columns = self.columns()
        return sum(
            self.weights[row_columns == column].max(axis=0) for column in columns
        )

    def hurdles(self) -> np.ndarray:
        """Return per-label pruning thresholds.

        An entity scoring below its threshold loses to label 0 regardless of the adjacent labels.
        """
        return -self.transitions.max(axis=0) - self.transitions.max(axis=1)

    def best_entities(self, entities: Segments, scores: np.ndarray) -> list[int]:
        """Return indices of the entities in the best labelling. Input must be sorted by start."""
        transitions = self.transitions.tolist()
        backpointers = []
        # A path is a tuple of (score, index of its last entity).
        best_closed, open_heap, adjacent, position = (0.0, -1), [], [], -1
        for index, (first, last, label) in enumerate(
            zip(*(field.tolist() for field in entities))
        ):
            if first > position:
                best_closed = max(
                    [best_closed, *(path for path, _ in adjacent)], key=itemgetter(0)
                )
                adjacent, position = [], first
            while open_heap and open_heap[0][0] < first:
                end, path, prev_label = heappop(open_heap)
                if end == first - 1:
                    adjacent.append((path, prev_label))
                else:
                    best_closed = max(best_closed, path, key=itemgetter(0))
            adjacent_paths = (
                (path_score + transitions[prev_label][label], i)
                for (path_score, i), prev_label in adjacent
            )
            path_score, prev_index = max(
                [best_closed, *adjacent_paths], key=itemgetter(0)
            )
            heappush(
                open_heap, (last, (path_score + float(scores[index]), index), label)
            )
            backpointers.append(prev_index)
        final_paths = [
            best_closed,
            *(path for path, _ in adjacent),
            *(path for _, path, _ in open_heap),
        ]
        backtrace = [max(final_paths, key=itemgetter(0))[1]]
        while backtrace[-1] >= 0:
            backtrace.append(backpointers[backtrace[-1]])
        return backtrace[-2::-1]

    def gradients(
        self, lattice: Lattice, gold: Segments, margin: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and transition gradients of the negative log-likelihood of ``gold``.

        Gold entities must win by ``margin``, so false negatives cost more than false positives.
        """
        rows = self._rows(lattice.features)
        scores = self._scores(lattice, rows)
        gold_idx = gold.last, gold.last - gold.first, gold.label
        scores[gold_idx] -= margin * (gold.label > 0)
        score_grad, transition_grad = self._expectations(lattice, scores)
        score_grad[gold_idx] -= 1
        non_initial = np.flatnonzero(~np.isin(gold.first, lattice.offsets))
        np.subtract.at(
            transition_grad, (gold.label[non_initial - 1], gold.label[non_initial]), 1
        )

        score_grad = score_grad[lattice.last, lattice.last - lattice.first]
        candidate, label = np.nonzero(abs(score_grad) > _NEGLIGIBLE_THRESHOLD)
        weight_grad = np.zeros_like(self.weights)
        np.add.at(
            weight_grad,
            (rows[candidate], label[:, None]),
            score_grad[candidate, label, None],
        )
        return weight_grad, transition_grad

    def _rows(
        self, features: np.ndarray, columns: np.ndarray | None = None
    ) -> np.ndarray:
        padded_vocabulary, slot_to_row = self._index
        rows = slot_to_row.take(_hash_to_slots(features, len(slot_to_row)))
        collisions = np.nonzero(rows < 0)
        rows[collisions] = np.searchsorted(self.vocabulary, features[collisions])
        columns = np.arange(rows.shape[1]) if columns is None else columns
        return np.where(
            padded_vocabulary.take(rows) == features,
            rows,
            len(self.vocabulary) + columns,
        )

    def _scores(self, lattice: Lattice, rows: np.ndarray) -> np.ndarray:
        """Return segment scores indexed by ``[last token, length - 1, label]``."""
        extent = lattice.last - lattice.first
        shape = lattice.offsets[-1], extent.max() + 1, len(self.transitions)
        scores = np.full(shape, _LOG_ZERO, np.float32)
        scores[lattice.last, extent] = sum(
            self.weights.take(column, axis=0) for column in rows.T
        )
        scores[:, 1:, 0] = _LOG_ZERO
        return scores

    def _forward(
        self, lattice: Lattice, scores: np.ndarray, reduce_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return forward scores, per token and label, for starting and ending a segment there."""
        alpha_start, alpha_end = np.zeros((2, len(scores), len(self.transitions)))
        for position, tokens in enumerate(_group_tokens_by_position(lattice)):
            if position:
                alpha_start[tokens] = reduce_fn(
                    alpha_end[tokens - 1, :, None] + self.transitions, axis=1
                )
            starts = tokens[:, None] - np.arange(min(position + 1, scores.shape[1]))
            alpha_end[tokens] = reduce_fn(
                alpha_start[starts] + scores[tokens, : position + 1], axis=1
            )
        return alpha_start, alpha_end

    def _expectations(
        self, lattice: Lattice, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's marginal probability and each transition's expected count."""
        alpha_start, alpha_end = self._forward(lattice, scores, _logsumexp)
        marginals = np.zeros_like(scores)
        transition_counts = np.zeros_like(self.transitions)
        start_probs, end_probs = np.zeros((2, *alpha_end.shape))
        last_tokens = lattice.offsets[1:] - 1
        end_probs[last_tokens] = np.exp(
            alpha_end[last_tokens] - _logsumexp(alpha_end[last_tokens], axis=1)[:, None]
        )
        for position, tokens in reversed(
            list(enumerate(_group_tokens_by_position(lattice)))
        ):
            starts = tokens[:, None] - np.arange(min(position + 1, scores.shape[1]))
            path_scores = alpha_start[starts] + scores[tokens, : position + 1]
            probs = end_probs[tokens, None] * np.exp(
                path_scores - alpha_end[tokens, None]
            )
            marginals[tokens, : position + 1] = probs
            start_probs[starts] += probs
            if position:
                path_scores = alpha_end[tokens - 1, :, None] + self.transitions
                probs = start_probs[tokens, None] * np.exp(
                    path_scores - alpha_start[tokens, None]
                )
                end_probs[tokens - 1] = probs.sum(axis=2)
                transition_counts += probs.sum(axis=0)
        return marginals, transition_counts


def _build_vocabulary_index(vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary plus a sentinel, and a slot-to-row hash table with -1 on collisions."""
    slot_to_row = np.full(8 << len(vocabulary).bit_length(), len(vocabulary), np.int32)
    slots = _hash_to_slots(vocabulary, len(slot_to_row))
    slot_to_row[slots] = np.arange(len(slots))
    slot_to_row[slots[slot_to_row[slots] != np.arange(len(slots))]] = -1
    return np.append(vocabulary, -1), slot_to_row


def _hash_to_slots(features: np.ndarray, n_slots: int) -> np.ndarray:
    return (features * 0x5851F42D4C957F2D >> 65 - n_slots.bit_length()) & n_slots - 1


def _group_tokens_by_position(lattice: Lattice) -> list[np.ndarray]:
    """Group token indices by position in their sequence: all first tokens, all second, etc."""
    positions = (
        np.arange(lattice.offsets[-1])
        - lattice.offsets[offsets_to_run_ids(lattice.offsets)]
    )
    positions, tokens = stable_sort(positions)
    return np.split(tokens, find_run_offsets(positions)[1:-1])


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis=axis)) + max_values.squeeze(axis)
