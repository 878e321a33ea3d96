"""Weighted acyclic automata that map word sequences to counts (Daciuk et al., 2000; Mohri, 2009).

Each arc consumes one word. Its weight is the count of the sequence ending at that arc, or 0 if the
automaton does not contain that sequence. Operations are vectorized over all paths and advance one
word at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stargauge.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_start_mask,
    find_run_offsets,
    sum_runs,
    stable_sort,
)
from stargauge.llm.texts import to_binary_array, to_list_array

AUTOMATON_SCHEMA = (
    "symbols array<binary>, fan_outs array<int>, labels array<int>, weights array<bigint>,"
    " targets array<int>"
)


class Entries(NamedTuple):
    """Distinct sequences in ascending order, one per column of ``paths``, with their ``counts``.

    Each path holds indices into the sorted ``symbols`` and is padded with -1.
    """

    symbols: pa.Array
    paths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, sequences: pa.ListArray) -> "Entries":
        """Build entries from distinct sequences in any order, each with a count of 1."""
        symbols, labels = alphabet(sequences.flatten())
        lengths = sequences.value_lengths().to_numpy()
        paths = np.full((len(lengths), lengths.max(initial=1)), -1, np.int32)
        paths[np.arange(paths.shape[1]) < lengths[:, None]] = labels
        return cls(
            symbols,
            paths.T[:, lexicographic_argsort(paths.T)],
            np.ones(len(lengths), np.int64),
        )

    def sequence(self, index: int) -> list[bytes]:
        """Return the words of the entry at ``index``."""
        return [
            self.symbols[label].as_py() for label in self.paths[:, index] if label >= 0
        ]

    def sequences(self) -> pa.ListArray:
        """Return the words of all entries, one list per entry."""
        is_word = self.paths.T >= 0
        return to_list_array(
            self.symbols.take(self.paths.T[is_word]),
            lengths_to_offsets(is_word.sum(axis=1)),
        )

    def between(self, start: int, end: int) -> "Entries":
        """Return the entries in the index range ``[start, end)``."""
        return Entries(self.symbols, self.paths[:, start:end], self.counts[start:end])


class _TrieLayer(NamedTuple):
    """Arcs at one trie depth, sorted by ``parents`` (arcs of the previous layer) and ``labels``."""

    parents: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


class Automaton(NamedTuple):
    """A deterministic automaton with no equivalent states at the same depth.

    ``fan_outs`` holds each state's out-degree, and arcs are sorted by state and label. State 0 has
    no outgoing arcs, and the last state is the start state.
    """

    symbols: pa.Array
    fan_outs: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    @classmethod
    def build(cls, entries: Entries) -> "Automaton":
        """Build an automaton from sorted entries.

        Each entry reuses the arcs of the prefix it shares with the previous entry and adds arcs
        for the remaining suffix.
        """
        lengths = (entries.paths >= 0).sum(axis=0, dtype=np.int16)
        has_diverged = np.zeros(len(lengths), bool)
        parent_arcs = np.zeros(len(lengths), np.int64)
        layers = []
        for depth, labels in enumerate(entries.paths, start=1):
            has_diverged |= run_start_mask(labels)
            adds_arc = has_diverged & (labels >= 0)
            entry_indices = np.flatnonzero(adds_arc)
            weights = entries.counts.take(entry_indices) * (
                lengths.take(entry_indices) == depth
            )
            layers.append(
                _TrieLayer(
                    parent_arcs.take(entry_indices), labels.take(entry_indices), weights
                )
            )
            parent_arcs = np.cumsum(adds_arc) - 1
        return _build_minimal_automaton(entries.symbols, layers)

    @classmethod
    def read(cls, table: pa.Table) -> list["Automaton"]:
        """Deserialize one automaton per row of a table with the ``AUTOMATON_SCHEMA`` columns."""
        return [
            cls(symbols.values, *(array.values.to_numpy() for array in arrays))
            for symbols, *arrays in zip(*table.select(cls._fields).columns)
        ]

    def row(self) -> dict[str, pa.Array]:
        """Serialize the automaton as single-row columns matching ``AUTOMATON_SCHEMA``."""
        return {
            name: to_list_array(array, [0, len(array)])
            for name, array in self._asdict().items()
        }

    def entries(self) -> Entries:
        """Return all sequences with a positive count."""
        states = self._start()
        paths = np.zeros((0, 1), np.int32)
        entries_by_depth = []
        while len(states):
            sources, arcs = self._leaving(states)
            states = self.targets[arcs]
            paths = np.vstack([paths[:, sources], self.labels[arcs]])
            has_count = self.weights[arcs] > 0
            entries_by_depth.append(
                (paths[:, has_count], self.weights[arcs[has_count]])
            )
        depth = len(entries_by_depth)
        counts = np.concatenate([counts for _, counts in entries_by_depth])
        padded_paths = [
            np.pad(p, [(0, depth - len(p)), (0, 0)], constant_values=-1)
            for p, _ in entries_by_depth
        ]
        paths = np.hstack(padded_paths)
        order = lexicographic_argsort(paths)
        return Entries(self.symbols, paths[:, order], counts[order])

    def compose(self, other: "Automaton") -> "Automaton":
        """Intersect two automata, multiplying the weights of their shared sequences."""
        n_labels = len(other.symbols) + 1
        label_map = (
            pc.index_in(self.symbols, other.symbols).fill_null(n_labels - 1).to_numpy()
        )
        arc_keys = np.append(
            offsets_to_run_ids(lengths_to_offsets(other.fan_outs)) * n_labels
            + other.labels,
            2**62,
        )
        states = self._start()
        other_states = other._start()
        layers = []
        while len(states):
            sources, arcs = self._leaving(states)
            lookup_keys = (
                other_states[sources].astype(np.int64) * n_labels
                + label_map[self.labels[arcs]]
            )
            other_arcs = np.searchsorted(arc_keys, lookup_keys)
            is_match = arc_keys[other_arcs] == lookup_keys
            arcs = arcs[is_match]
            other_arcs = other_arcs[is_match]
            weights = self.weights[arcs] * other.weights[other_arcs]
            layers.append(_TrieLayer(sources[is_match], self.labels[arcs], weights))
            states = self.targets[arcs]
            other_states = other.targets[other_arcs]
        return _build_minimal_automaton(self.symbols, layers)

    def _start(self) -> np.ndarray:
        return np.array([len(self.fan_outs) - 1])

    def _leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(source index in states, arc index)`` arrays for all outgoing arcs."""
        out_degrees = self.fan_outs.take(states)
        arcs = concat_ranges(
            lengths_to_offsets(self.fan_outs).take(states), out_degrees
        )
        return np.repeat(np.arange(len(states)), out_degrees), arcs


def union(automata: Sequence[Automaton], min_count: int = 1) -> Automaton:
    """Merge automata, summing the counts of identical sequences.

    A sequence with a total count below ``min_count`` is pruned along with all its extensions.
    """
    symbols, ranks = alphabet(pa.concat_arrays([fsa.symbols for fsa in automata]))
    symbol_offsets = lengths_to_offsets([len(fsa.symbols) for fsa in automata])
    state_offsets = lengths_to_offsets([len(fsa.fan_outs) for fsa in automata])
    disjoint_union = Automaton(
        symbols,
        np.concatenate([fsa.fan_outs for fsa in automata]),
        np.concatenate(
            [
                ranks[offset:].take(fsa.labels)
                for fsa, offset in zip(automata, symbol_offsets)
            ]
        ),
        np.concatenate([fsa.weights for fsa in automata]),
        np.concatenate(
            [fsa.targets + offset for fsa, offset in zip(automata, state_offsets)]
        ),
    )
    states = state_offsets[1:] - 1
    parent_arcs = np.zeros(len(automata), np.int64)
    layers = []
    while len(states):
        sources, arcs = disjoint_union._leaving(states)
        keys, order = stable_sort(
            parent_arcs.take(sources) * len(symbols) + disjoint_union.labels[arcs]
        )
        arcs = arcs.take(order)
        run_offsets = find_run_offsets(keys)
        weight_sums = sum_runs(disjoint_union.weights.take(arcs), run_offsets)
        run_lengths = np.diff(run_offsets)
        keep_mask = (weight_sums == 0) | (weight_sums >= min_count)
        layers.append(
            _TrieLayer(
                *np.divmod(keys[run_offsets[:-1][keep_mask]], len(symbols)),
                weight_sums[keep_mask]
            )
        )
        states = disjoint_union.targets.take(arcs[np.repeat(keep_mask, run_lengths)])
        parent_arcs = offsets_to_run_ids(lengths_to_offsets(run_lengths[keep_mask]))
    return _build_minimal_automaton(symbols, layers)


def alphabet(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted vocabulary and the vocabulary index of each input word."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order).cast(pa.binary()), ranks.take(
        encoded.indices.to_numpy()
    )


def lexicographic_argsort(paths: np.ndarray) -> np.ndarray:
    """Return the indices that sort the columns lexicographically.

    Uses a radix sort that packs as many labels as possible into each key.
    """
    label_bits = (int(paths.max(initial=0)) + 1).bit_length()
    labels_per_key = max(1, (63 - paths.shape[1].bit_length()) // label_bits)
    order = np.arange(paths.shape[1])
    for end in range(len(paths), 0, -labels_per_key):
        keys = np.zeros(len(order), np.int64)
        for labels in paths[max(end - labels_per_key, 0) : end]:
            keys = keys << label_bits | labels + 1
        order = order.take(stable_sort(keys.take(order))[1])
    return order


def _build_minimal_automaton(
    symbols: pa.Array, layers: Sequence[_TrieLayer]
) -> Automaton:
    """Minimize a trie bottom-up, merging states in each layer that have identical outgoing arcs."""
    fan_outs = [np.zeros(1, np.int64)]
    arcs = []
    n_states = 1
    incoming_arcs = states = np.zeros(0, np.int64)
    for layer in reversed(layers):
        arc_table = np.zeros((len(layer.labels), 3), np.int64)
        arc_table[:, 0], arc_table[:, 1], arc_table[incoming_arcs, 2] = (
            layer.labels,
            layer.weights,
            states,
        )
        run_offsets = find_run_offsets(layer.parents)
        signature_ids = (
            to_binary_array(arc_table.ravel(), 3 * run_offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_first = run_start_mask(np.maximum.accumulate(signature_ids))
        incoming_arcs = layer.parents.take(run_offsets[:-1])
        states = n_states + signature_ids
        fan_outs.append(np.diff(run_offsets)[is_first])
        arcs.append(
            arc_table.compress(np.repeat(is_first, np.diff(run_offsets)), axis=0)
        )
        n_states += len(fan_outs[-1])
    labels, weights, targets = np.concatenate(arcs).T
    is_used = np.zeros(len(symbols), bool)
    is_used[labels] = True
    used_labels = np.flatnonzero(is_used)
    label_map = np.empty(len(symbols), np.int32)
    label_map[used_labels] = np.arange(len(used_labels))
    return Automaton(
        symbols.take(used_labels),
        np.concatenate(fan_outs).astype(np.int32),
        label_map[labels],
        weights.copy(),
        targets.astype(np.int32),
    )
