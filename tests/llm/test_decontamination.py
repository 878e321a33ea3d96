"""Test the prefix-filtered decontamination join against brute-force n-gram matching."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest

from stargauge.llm import jobs
from stargauge.llm.decontamination import MatchConfig, find_occurrences
from stargauge.llm.frames import read_table
from stargauge.sources.tables import create_small_dataframe
from tests.conftest import get_test_data_path
from tests.helpers import measure_shuffle_bytes
from tests.llm.samples import documents, read_rows, count_row_occurrences


def split_words(text: str | None) -> tuple[str, ...]:
    lowercased = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def extract_ngrams(text: str | None, size: int) -> set[tuple]:
    words = split_words(text)
    return {words[i : i + size] for i in range(max(len(words) - size + 1, 1)) if words}


def test_report_matches_brute_force(spark, corpus):
    items_by_ngram = defaultdict(set)
    for item_id, text in read_rows(corpus, "benchmark"):
        for ngram in extract_ngrams(text, 10):
            items_by_ngram[ngram] |= {item_id} - {None}
    ngram_sizes = set(map(len, items_by_ngram))
    expected = Counter()
    for doc_id, text in read_rows(corpus):
        words = split_words(text)
        matched_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in items_by_ngram:
                    matched_positions.update(range(start, start + size))
                    item_ids |= items_by_ngram[words[start : start + size]]
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            len(item_ids),
            digest,
            bool(matched_positions),
        ] += 1
    assert count_row_occurrences(jobs.benchmark_overlap(spark, corpus)) == expected
    assert not expected or {row[-1] for row in expected} == {True, False}


@pytest.mark.parametrize("percent, broadcast_bytes", [(100, 0), (60, 0), (60, 1 << 20)])
def test_partial_containment_and_shuffle_join(
    spark, without_broadcast, percent, broadcast_bytes
):
    rng = Random(1)
    docs = [(i, " ".join(rng.choices("abc", k=rng.randint(0, 40)))) for i in range(40)]
    items = [
        (size, " ".join(rng.choices("abc", k=size))) for size in (1, 2, 4, 6, 9, 14)
    ]
    expected = set()
    for ngram in set().union(*(extract_ngrams(text, 6) for _, text in items)):
        shingle_size = min(2, len(ngram))
        offsets = range(len(ngram) - shingle_size + 1)
        for doc_id, text in docs:
            for start in range(len(split_words(text)) - len(ngram) + 1):
                suffix = split_words(text)[start:]
                n_matches = sum(
                    suffix[i : i + shingle_size] == ngram[i : i + shingle_size]
                    for i in offsets
                )
                if 100 * n_matches >= percent * len(offsets):
                    expected.add((doc_id, start, ngram))
    benchmark = create_small_dataframe(spark, items, "item_id bigint, text string")
    config = MatchConfig(6, 2, percent, broadcast_bytes)
    actual = find_occurrences(documents(spark, docs), benchmark, config).collect()
    assert sorted(
        (r.doc_key.doc_id, r.start, tuple(r.window)) for r in actual
    ) == sorted(expected)


def test_non_broadcast_join_shuffles_less_than_half_of_corpus(spark, without_broadcast):
    data_dir = get_test_data_path("sf0.1")
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    results = []
    shuffle_config = MatchConfig(broadcast_bytes=0)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.append(find_occurrences(docs, benchmark, shuffle_config))
    )
    assert shuffle_bytes < 0.5 * sum(
        len(text.encode()) for _, text in read_rows(data_dir)
    )
    assert (
        sorted(results[0].collect())
        == sorted(find_occurrences(docs, benchmark).collect())
        != []
    )
