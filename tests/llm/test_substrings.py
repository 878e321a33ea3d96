"""Test prefix-doubling substring deduplication against a brute-force comparison of all windows."""

import re
from collections import Counter
from functools import partial
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from stargauge.llm import jobs, substrings
from stargauge.llm.substrings import (
    PrefixDoublingConfig,
    remove_repeated_passages,
    find_repeats_by_length,
)
from stargauge.operators.lookup import HotKeyProfile
from stargauge.sources.scratch import materialize
from tests.helpers import NO_COALESCE_SETTINGS, settings, measure_shuffle_bytes
from tests.llm.samples import documents, generate_text, read_rows, count_row_occurrences


def compute_expected_rows(docs: list[tuple], window_size: int) -> list[tuple]:
    """Return each document's id, original word count and words remaining after deduplication."""
    tokenized_docs = [
        (i, tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for i, text in docs
    ]
    first_doc_by_window, result = {}, []
    for doc_id, words in sorted(tokenized_docs, key=lambda row: row[0] or 0):
        removed_positions = set()
        for start in range(len(words) - window_size + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(
                    words[start : start + window_size], doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        result.append(
            (
                doc_id,
                len(words),
                [w for i, w in enumerate(words) if i not in removed_positions],
            )
        )
    return result


def test_report_matches_brute_force(spark, corpus):
    expected = Counter(
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, n_words, kept_words in compute_expected_rows(read_rows(corpus), 13)
    )
    assert count_row_occurrences(jobs.repeated_passages(spark, corpus)) == expected


@pytest.mark.parametrize(
    "size, doubling",
    [
        (13, PrefixDoublingConfig(1)),
        (11, PrefixDoublingConfig(6, turns=3)),
        (1, PrefixDoublingConfig()),
    ],
)
def test_window_sizes_and_configs_match_brute_force_on_tiny_vocabulary(
    spark, without_broadcast, size, doubling
):
    rng = Random(size)
    docs = [
        (rng.randrange(-50, 50) << 56, " ".join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(150)
    ]
    rows = remove_repeated_passages(documents(spark, docs), size, doubling).collect()
    actual = [(row.doc_id, row.n_words, row.text.split()) for row in rows]
    assert sorted(actual) == sorted(compute_expected_rows(docs, size))


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, " x\n\na  b\tc y\tz\n")])
    _, row = sorted(remove_repeated_passages(docs_df, 3).collect())
    assert (row.text, row.removed_spans) == (" x\n\ny\tz\n", [(1, 4)])


def test_doubling_continues_until_no_candidates_remain(spark):
    docs = [
        (1, generate_text(1, 40)),
        (2, f"{generate_text(2, 3)} {generate_text(1, 37)}"),
        (3, generate_text(1, 9)),
        (4, "a"),
    ]
    rows = find_repeats_by_length(documents(spark, docs)).collect()
    assert {(row.doc_id, row.window_words): row.spans for row in rows} == {
        **{(1, length): [(0, 37)] for length in (4, 8, 16, 32)},
        **{(2, length): [(3, 40)] for length in (4, 8, 16, 32)},
        **{(3, length): [(0, 9)] for length in (4, 8)},
    }


def test_shuffle_bytes_per_word_are_stable_as_corpus_and_partitions_grow(spark):
    def measure_bytes_per_word(n_docs: int, n_partitions: int) -> float:
        rows = [
            (i, f"{generate_text(i, 400)} {generate_text(-1, 20)}")
            for i in range(2, n_docs)
        ]
        docs_df = materialize(documents(spark, rows))
        conf = {
            **NO_COALESCE_SETTINGS,
            "spark.sql.shuffle.partitions": str(n_partitions),
        }
        with settings(spark, conf):
            deduplicate = partial(
                remove_repeated_passages,
                docs_df,
                doubling=PrefixDoublingConfig(turns=1),
            )
            return measure_shuffle_bytes(spark, deduplicate) / (420 * n_docs)

    small = measure_bytes_per_word(250, 2)
    large = measure_bytes_per_word(2000, 16)
    assert 0 < large < 1.15 * small


def test_hot_window_does_not_cause_partition_skew(spark):
    name_expr = "if(id % 3 = 0, 7, id DIV 2) AS name"
    windows_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id AS doc_id", name_expr, "0 AS check"
    )
    conf = {**NO_COALESCE_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, conf):
        duplicates_df = substrings._filter_later_occurrences(
            windows_df, HotKeyProfile(windows_df)
        )
        hot_key_counts = (
            duplicates_df.groupBy(spark_partition_id())
            .agg(count_if(col("name") == 7))
            .collect()
        )
    assert (
        max(count for _, count in hot_key_counts)
        < sum(count for _, count in hot_key_counts) / 3
    )
