"""Test automaton counts and collocation mining against brute-force n-gram counting."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stargauge.llm import jobs
from stargauge.llm.automata import Automaton, Entries, union
from stargauge.llm.collocations import (
    CandidateCriteria,
    top_k_per_language,
    collocation_score,
    mine_collocations,
)
from stargauge.llm.phrase_counts import PhraseCounts, PartitioningConfig
from stargauge.sources.tables import create_small_dataframe
from tests.helpers import measure_shuffle_bytes
from tests.llm.samples import (
    make_edge_case_documents,
    generate_text,
    count_row_occurrences,
    add_conflicting_columns,
)

WORDS = st.sampled_from([b"", b"a", b"ab", b"b", b"\xff"])
COUNTS = st.dictionaries(
    st.lists(WORDS, min_size=1, max_size=4).map(tuple), st.integers(1, 3)
)


def build_automaton(counts: dict[tuple, int]) -> Automaton:
    entries = Entries.of(pa.array(list(counts), pa.list_(pa.binary())))
    weights = np.array([counts[key] for key in sorted(counts)], np.int64)
    return Automaton.build(entries._replace(counts=weights))


def list_automaton_entries(automaton: Automaton) -> list[tuple]:
    entries = automaton.entries()
    return list(zip(map(tuple, entries.sequences().to_pylist()), entries.counts))


def reference_ngram_counts(docs: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in docs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                for start in range(len(words) - size + 1):
                    counts[
                        "und" if lang is None else lang, *words[start : start + size]
                    ] += 1
    return counts


def compute_expected_rows(docs: list[tuple], criteria: CandidateCriteria) -> Counter:
    counts = reference_ngram_counts(docs, criteria.max_words)
    totals = Counter()
    result = Counter()
    for (lang, *words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key) > 2 and freq >= criteria.min_count
    }
    subsumed = {
        (lang, *words[start:end])
        for (lang, *words), parent_freq in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * parent_freq
        >= criteria.covered_percent * counts[lang, *words[start:end]]
    }
    for lang, *words in candidates.keys() - subsumed:
        freq, n = counts[lang, *words], totals[lang]
        splits = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * freq * n // (split[0] * split[1])
        )
        result[
            lang,
            " ".join(words),
            freq,
            left,
            right,
            n,
            1000 * freq * n // (left * right),
        ] += 1
    return result


@settings(max_examples=300, deadline=None, database=None)
@given(COUNTS, COUNTS)
def test_automata_share_suffixes_and_match_reference_union_and_compose(
    counts_a, counts_b
):
    automaton_a = build_automaton(counts_a)
    automaton_b = build_automaton(counts_b)
    assert list_automaton_entries(automaton_a) == sorted(counts_a.items())
    assert list_automaton_entries(union([automaton_a, automaton_b])) == sorted(
        (Counter(counts_a) + Counter(counts_b)).items()
    )
    products = {
        key: counts_a[key] * counts_b[key] for key in counts_a.keys() & counts_b.keys()
    }
    assert list_automaton_entries(automaton_a.compose(automaton_b)) == sorted(
        products.items()
    )

    prefixes = {key[:size] for key in counts_a for size in range(len(key))}
    suffix_sets = {
        (
            len(p),
            frozenset(
                (k[len(p) :], n) for k, n in counts_a.items() if k != p == k[: len(p)]
            ),
        )
        for p in prefixes
    }
    assert len(automaton_a.fan_outs) == 1 + len(suffix_sets)


@pytest.mark.parametrize(
    "rules, ranges",
    [
        (CandidateCriteria(min_count=2), PartitioningConfig()),
        (
            CandidateCriteria(3, 3, 60),
            PartitioningConfig(shard_bytes=9000, range_bytes=9000, turns=2, fan_out=3),
        ),
    ],
)
def test_edge_cases_match_reference_across_partitioning_configs(spark, rules, ranges):
    rng = Random(0)
    fragments = [*"aAbcé    \t.,;:!?\n\v\f\r", "a b ", "b a c ", "\x00", " "]
    docs = [(None, text) for _, text in make_edge_case_documents()]
    for _ in range(300):
        text = "".join(
            rng.choices(fragments, [9] * 10 + [1] * 10 + [20, 20, 2, 2], k=200)
        )
        docs.append((rng.choice(["en", "en", "a", "", "und", None]), text))
    docs_df = add_conflicting_columns(
        create_small_dataframe(spark, docs, "lang string, text string")
    )
    actual = mine_collocations(docs_df, rules, ranges)
    expected = compute_expected_rows(docs, rules)
    assert count_row_occurrences(actual) == expected

    sorted_rows = sorted(expected, key=lambda row: (-row[6], -row[2], row[1].encode()))
    top_k = [
        [row for row in sorted_rows if row[0] == lang][:20]
        for lang in ("en", "a", "", "und")
    ]
    ranked = [
        (row[0], rank, *row[1:])
        for rows in top_k
        for rank, row in enumerate(rows, start=1)
    ]
    assert count_row_occurrences(top_k_per_language(actual, 20)) == Counter(ranked)


def test_phrases_with_hot_bigram_prefix_are_spread_across_range_partitions(spark):
    docs = [
        ("en", f"of the {generate_text(i, 1)} " * 2 + generate_text(-i, 1))
        for i in range(3000)
    ]
    docs_df = create_small_dataframe(spark, docs, "lang string, text string")
    counts = PhraseCounts.of(
        docs_df, 3, 1, PartitioningConfig(range_bytes=5000, turns=1)
    )
    actual = {
        tuple(word.decode() for word in row[0]): row[1]
        for row in counts.phrases().collect()
    }
    assert actual == reference_ngram_counts(docs, 3)
    partitions = [
        list_automaton_entries(automaton)
        for automaton in Automaton.read(counts.automata.toArrow())
    ]
    hot_prefix_counts = [
        sum(key[1:3] == (b"of", b"the") for key, _ in entries) for entries in partitions
    ]
    assert max(hot_prefix_counts) < sum(hot_prefix_counts) / 3


def test_rare_phrases_are_not_shuffled(spark):
    rng = Random(0)
    words = [f"word{i}" for i in range(3000)]
    docs = [
        ("en", " ".join(rng.choices(words, k=300)) + " so it ends well")
        for _ in range(400)
    ]
    docs_df = create_small_dataframe(spark, docs, "lang string, text string").coalesce(
        2
    )
    rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows.extend(PhraseCounts.of(docs_df, 5, 20).phrases().collect())
    )
    actual = {tuple(word.decode() for word in row[0]): row[1] for row in rows}
    assert actual == {
        phrase: n for phrase, n in reference_ngram_counts(docs, 5).items() if n >= 20
    }
    assert shuffle_bytes < sum(len(text) for _, text in docs) / 2


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**13 + 7
    left = 3 * 10**13 + 1
    right = 7 * 10**13 + 3
    n = 21 * 10**13 + 1
    counts_df = create_small_dataframe(
        spark, [(freq, left, right, n)], "a bigint, l bigint, r bigint, n bigint"
    )
    assert counts_df.select(collocation_score()).first()[0] == 1000 * freq * n // (
        left * right
    )


def test_empty_corpus_returns_no_collocations(spark, empty_corpus):
    assert jobs.top_collocations(spark, empty_corpus).collect() == []
