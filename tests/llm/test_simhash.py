"""Test that the trie join yields the same connected components as an all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from stargauge.llm import jobs
from stargauge.llm.simhash import drop_near_duplicates, find_spanning_edges
from stargauge.sources.tables import create_small_dataframe
from tests.llm.samples import documents, generate_text, read_rows, count_row_occurrences


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_pairs_within_distance(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def test_groups_match_brute_force(spark, corpus):
    doc_hashes = [
        (doc_id, reference_simhash(text)) for doc_id, text in read_rows(corpus)
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_hashes}
    components = groups(fingerprints, find_pairs_within_distance(fingerprints, 4))
    expected = Counter()
    for doc_id, fingerprint in doc_hashes:
        ids = [
            other_id
            for other_id, other_hash in doc_hashes
            if other_hash in components[fingerprint] and other_id is not None
        ]
        expected[doc_id, f"{fingerprint:016x}", min(ids, default=None)] += 1
    assert count_row_occurrences(jobs.simhash_groups(spark, corpus)) == expected


@pytest.mark.parametrize(
    "distance, max_pair_rows", [(4, 4096), (4, 60), (7, 4096), (0, 4096)]
)
def test_edges_at_hamming_distance_threshold(spark, distance, max_pair_rows):
    rng, fingerprints = Random(distance), set()
    for shares_prefix in [False, True] * 250:
        fingerprint = rng.getrandbits(46 if shares_prefix else 64)
        flipped_bits = rng.sample(
            range(64), rng.choice([distance, distance, distance + 1, 1])
        )
        fingerprints |= {
            fingerprint,
            fingerprint ^ sum(1 << bit for bit in flipped_bits),
        }
    signed_rows = [
        (fingerprint - (fingerprint >> 63 << 64),) for fingerprint in fingerprints
    ]
    edges_df = find_spanning_edges(
        create_small_dataframe(spark, signed_rows, "fingerprint long"),
        distance,
        max_pair_rows,
    )
    edges = [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_dense_group_is_not_expanded_into_all_pairs(spark):
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in range(1024)], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, 4, 4096).collect()
    assert len(edges) < 5 * 1024 and len(groups(range(1024), edges)[0]) == 1024


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (3, text),
        (3, text),
        (3, text + " x"),
        (None, text),
        (9, text),
        (None, other_text),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (5, None), (4, "")])
    )
    assert count_row_occurrences(deduplicated_df, "doc_id") == {
        (3,): 1,
        (4,): 1,
        (None,): 1,
    }


def test_deduplication_shuffles_texts_once(spark, without_broadcast, capsys):
    drop_near_duplicates(documents(spark, [(1, "a"), (2, "a")])).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
