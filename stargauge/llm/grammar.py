"""Re-Pair compression of an id sequence (Larsson and Moffat, 2000), with many pairs per pass."""

from typing import NamedTuple

import numpy as np

from stargauge.llm.arrays import lengths_to_offsets, find_run_offsets, stable_sort

# Odd hash multiplier, used to break ties between equally frequent pairs pseudo-randomly.
_HASH_MULTIPLIER = 2654435761


class Grammar(NamedTuple):
    """A compressed ``sequence`` of symbols and the rules needed to expand it.

    The lowest symbols are terminals that map to the ids in ``alphabet``. The rest are nonterminals,
    each defined by a row of ``rules`` holding a pair of earlier symbols. ``rule_lengths`` is the
    number of ids that each rule expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray


def compress(ids: np.ndarray, min_uses: int = 5) -> Grammar:
    """Replace frequent pairs with new symbols until no pair occurs ``min_uses`` times.

    Each pass replaces every occurrence of a pair that is more frequent than the pairs overlapping
    it. An infrequent pair cannot become frequent when its symbols are merged into others, so each
    pass only scans the positions that were frequent in the previous pass.
    """
    if min_uses < 2:
        raise ValueError("a rule must be used at least twice")
    is_used = np.bincount(ids) > 0
    symbols = (np.cumsum(is_used) - 1).take(ids)
    lengths = np.ones(is_used.sum(), np.int64)
    rules = [np.empty((0, 2), np.int64)]
    left = np.arange(len(ids) - 1)
    right = left + 1
    while len(left):
        keys, order = stable_sort(
            symbols.take(left) * len(lengths) + symbols.take(right)
        )
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        counts = np.diff(run_offsets)
        pair_ids = np.empty_like(order)
        pair_ids[order] = np.repeat(np.arange(len(keys)), counts)

        overlaps_next = right[:-1] == left[1:]
        skipped = _find_overlapping_pairs(pair_ids, overlaps_next)
        counts -= np.bincount(pair_ids[skipped], minlength=len(keys))
        pair_priorities = (
            counts << 32 | np.arange(len(keys)) * _HASH_MULTIPLIER % 2**32
        ) * (counts >= min_uses)
        priority = pair_priorities.take(pair_ids)
        is_active = priority > 0
        is_selected = is_active.copy()
        is_selected[:-1] &= ~overlaps_next | (priority[:-1] >= priority[1:])
        is_selected[1:] &= ~overlaps_next | (priority[1:] >= priority[:-1])
        is_selected[skipped] = False

        selected = np.flatnonzero(is_selected)
        is_rule = np.bincount(pair_ids.take(selected), minlength=len(keys)) >= min_uses
        selected = selected.compress(is_rule.take(pair_ids.take(selected)))
        new_symbols = len(lengths) + np.cumsum(is_rule) - 1
        symbols[left.take(selected)] = new_symbols.take(pair_ids.take(selected))
        symbols[right.take(selected)] = -1
        rules.append(np.stack(np.divmod(keys[is_rule], len(lengths)), axis=1))
        lengths = np.append(lengths, lengths[rules[-1]].sum(axis=1))

        with_successor = selected.compress(
            np.append(overlaps_next, False).take(selected)
        )
        left[with_successor + 1] = left.take(with_successor)
        is_active[selected] = False
        active = np.flatnonzero(is_active)
        left = left.take(active)
        right = right.take(active)
    alphabet = np.flatnonzero(is_used)
    sequence = symbols.compress(symbols >= 0)
    return Grammar(alphabet, np.concatenate(rules), lengths[len(alphabet) :], sequence)


def _find_overlapping_pairs(
    pair_ids: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Return every second position in each run of one symbol, where a pair overlaps itself."""
    repeats = np.flatnonzero(overlaps_next & (pair_ids[:-1] == pair_ids[1:])) + 1
    run_offsets = find_run_offsets(repeats - np.arange(len(repeats)))
    return repeats[
        (np.arange(len(repeats)) - np.repeat(run_offsets[:-1], np.diff(run_offsets)))
        % 2
        == 0
    ]


def decompress_range(grammar: Grammar, start: int, end: int) -> np.ndarray:
    """Decompress the ids in ``[start, end)`` without expanding symbols outside that range."""
    n_terminals = len(grammar.alphabet)
    lengths = np.append(np.ones(n_terminals, np.int64), grammar.rule_lengths)
    left_symbols, right_symbols = grammar.rules.reshape(-1, 2).T.astype(np.int64)
    offsets = lengths_to_offsets(lengths.take(grammar.sequence)) - start
    symbol_slice = slice(
        np.searchsorted(offsets, 0, "right") - 1, np.searchsorted(offsets, end - start)
    )
    symbols = grammar.sequence[symbol_slice].astype(np.int64)
    offsets = offsets[symbol_slice]
    ids = np.empty(end - start, np.int64)
    while len(symbols):
        terminal_idx = np.flatnonzero(symbols < n_terminals)
        ids[offsets.take(terminal_idx)] = symbols.take(terminal_idx)
        nonterminal_idx = np.flatnonzero(symbols >= n_terminals)
        rule_ids = symbols.take(nonterminal_idx) - n_terminals
        offsets = offsets.take(nonterminal_idx)
        symbols = np.append(left_symbols.take(rule_ids), right_symbols.take(rule_ids))
        offsets = np.append(offsets, offsets + lengths.take(symbols[: len(rule_ids)]))
        in_range = (offsets < len(ids)) & (offsets + lengths.take(symbols) > 0)
        symbols = symbols[in_range]
        offsets = offsets[in_range]
    return grammar.alphabet.take(ids)
