"""Test suffix-array repetition metrics against brute-force n-gram counts."""

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stargauge.llm import jobs
from stargauge.llm.repetition import (
    assess_quality,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm.samples import documents, generate_text, read_rows, count_row_occurrences


def find_repeated_ngram_positions(words: list, ngram_size: int) -> set[int]:
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        i + k
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(ngram_size)
    }


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 3))
def test_maximal_repeats_cover_repeated_ngrams_of_every_length(pattern, n_copies):
    symbols = [*pattern * n_copies, 0]
    expected_suffix_array = sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert build_suffix_array(np.array(symbols)).tolist() == expected_suffix_array
    repeats = list(zip(*find_maximal_repeats(np.array(symbols))))
    for ngram_size in range(1, len(symbols) + 1):
        covered = {
            start + k
            for start, length in repeats
            if length >= ngram_size
            for k in range(length)
        }
        assert covered == find_repeated_ngram_positions(symbols, ngram_size)


def test_report_matches_brute_force(spark, corpus):
    expected = Counter()
    for doc_id, text in read_rows(corpus):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").encode().split(b"\n") if line.strip()]
        n_repeated_words = len(find_repeated_ngram_positions(words, 3))
        expected[
            doc_id,
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
            n_repeated_words,
            len(words) < 50 or 2 * n_repeated_words > len(words),
            len(find_repeated_ngram_positions(words, 20)),
        ] += 1
    report_df = jobs.quality_report(spark, corpus)
    assert count_row_occurrences(report_df.drop("kept", "longest_repeat")) == expected
    assert report_df.filter("kept AND base_failed").isEmpty()


def test_enforces_repeat_coverage_and_longest_repeat_thresholds(spark):
    def make_text_with_repeat(repeat_length: int, gap_length: int) -> str:
        return f"{generate_text(1, repeat_length)} {generate_text(2, gap_length)} {generate_text(1, repeat_length)}"

    texts = [
        make_text_with_repeat(30, 140),
        make_text_with_repeat(30, 139),
        make_text_with_repeat(200, 3000),
        make_text_with_repeat(201, 3000),
    ]
    rows = sorted(assess_quality(documents(spark, enumerate(texts))).collect())
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, True),
        (False, False),
    ] * 2
    assert [row.longest_repeat for row in rows] == [30, 30, 200, 201]
    assert rows[1].repeat_spans == [(0, 30), (169, 199)]
