"""Test that shard sizes follow the weights and that resharding meets its row movement bounds."""

import json
from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import pairwise
from math import log
from zlib import crc32

import pytest
from xxhash import xxh64_intdigest

from stargauge.llm import jobs
from stargauge.llm.sharding import Shard, ShardTree
from tests.llm.samples import read_rows, count_row_occurrences

N_KEYS = 48_000


def count_shard_moves(
    spark, old_tree: ShardTree, new_tree: ShardTree
) -> dict[tuple[int, int], int]:
    assignments_df = (
        spark.range(N_KEYS)
        .select(old_tree.shard_of("id"), new_tree.shard_of("id"))
        .toDF("a", "b")
    )
    return {
        (src, dst): count
        for src, dst, count in assignments_df.groupBy("a", "b").count().collect()
    }


def test_assigns_contiguous_slots_within_each_shard(spark, corpus):
    rows = jobs.shard_documents(spark, corpus).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in read_rows(corpus)]
    expected = Counter(
        (doc_id, len(text) + 8, crc32(text), "key") for doc_id, text in texts
    )
    assert Counter(row[:4] for row in rows) == expected
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(24) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    assert all(row.grown_shard in (row.shard, 24) for row in rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )


@pytest.mark.parametrize("n_shards", [1, 10, 24])
def test_adding_a_shard_rebalances_by_moving_rows_only_to_it(spark, n_shards):
    tree = ShardTree.regular(n_shards)
    moves = count_shard_moves(
        spark, tree, tree.extended(ShardTree.regular(n_shards + 1).shards[-1])
    )
    assert {dst for src, dst in moves if src != dst} == {n_shards}
    for shard in range(n_shards + 1):
        size = sum(count for (_, dst), count in moves.items() if dst == shard)
        assert size == pytest.approx(N_KEYS / (n_shards + 1), rel=0.1)


def test_increasing_shard_weight_moves_rows_only_into_its_subtrees(spark):
    tree = ShardTree.regular(24)
    moves = count_shard_moves(
        spark, tree, ShardTree([replace(tree.shards[0], weight=3), *tree.shards[1:]])
    )
    for src, dst in moves:
        for size in (12, 4, 1):
            if src // size != dst // size:
                assert dst < size
                break
    size = sum(count for (_, dst), count in moves.items() if dst == 0)
    assert size == pytest.approx(N_KEYS * 3 / 26, rel=0.05)


def test_zero_weight_shard_is_drained(spark):
    tree = ShardTree([Shard(7, "north", "a", 0), Shard(9, "south", "a")])
    assert count_shard_moves(spark, tree, tree) == {(9, 9): N_KEYS}
    with pytest.raises(ValueError):
        ShardTree(tree.shards[:1])


@cache
def plain_draw(key: int, first: int, size: int) -> float:
    """Return the rendezvous hash score of the region (12 shards), rack (4) or shard starting at ``first``."""
    path = [[f"region-{first // 12}", 0], f"rack-{first % 12 // 4}", first]
    path = path[: {12: 1, 4: 2, 1: 3}[size]]
    digest = 42
    for part in (
        bytes(4),
        json.dumps(path).encode(),
        key.to_bytes(8, "little", signed=True),
    ):
        digest = xxh64_intdigest(part, digest)
    return -log(((digest >> 12) + 0.5) / 2**52) / size


def reference_shard(key: int, n_shards: int) -> int:
    def score_shard(shard: int) -> float:
        total = plain_draw(key, shard // 12 * 12, 12)
        for parent_size, size in ((12, 4), (4, 1)):
            first = shard // parent_size * parent_size
            sibling_scores = [
                plain_draw(key, sibling, size)
                for sibling in range(first, first + parent_size, size)
            ]
            total += plain_draw(key, shard // size * size, size) - min(sibling_scores)
        return total

    return min(range(n_shards), key=score_shard)


def test_each_shard_count_matches_reference_and_moves_keys_only_to_new_shard(spark):
    shard_counts = range(1, 42)
    shard_cols = [
        ShardTree.regular(n).shard_of("id").alias(str(n)) for n in shard_counts
    ]
    for key, *actual in (
        spark.range(-100, 100, numPartitions=1).select("id", *shard_cols).collect()
    ):
        assert actual == [reference_shard(key, n) for n in shard_counts]
        assert all(
            after in (before, n)
            for n, (before, after) in zip(shard_counts, pairwise(actual))
        )


@pytest.mark.parametrize("n_shards", [5, 25, 31])
def test_shards_are_balanced_in_a_partially_filled_region(spark, n_shards):
    sizes_df = (
        spark.range(N_KEYS).groupBy(ShardTree.regular(n_shards).shard_of("id")).count()
    )
    expected = dict.fromkeys(range(n_shards), N_KEYS / n_shards)
    assert dict(sizes_df.collect()) == pytest.approx(expected, rel=0.1)


def test_grown_shard_matches_assignment_with_one_more_shard(spark, medium_dir):
    before_df, after_df = (
        jobs.shard_documents(spark, medium_dir, n_shards=n) for n in (25, 26)
    )
    assert count_row_occurrences(
        before_df, "doc_id", "grown_shard"
    ) == count_row_occurrences(after_df, "doc_id", "shard")
