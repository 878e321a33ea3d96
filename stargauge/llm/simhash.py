"""Near-duplicate detection using SimHash fingerprints and a self-join over binary tries.

The join traverses pairs of trie nodes top-down, tracks the Hamming distance between their paths,
and prunes a pair once it exceeds the mismatch budget. To keep the budget tight near the root, the
64 bits are split into ``max_distance + 1`` blocks, with one trie starting at each block. For any
two fingerprints within the distance, there is a starting block from which their first ``j`` blocks
differ in fewer than ``j`` bits, for every ``j`` (the pigeonring principle; Qin and Xiao, 2018), so
no match is missed.

Spark expands the top levels of the tries until each node pair is small enough for a single task.
"""

from functools import reduce
from itertools import islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stargauge.llm.arrays import lengths_to_offsets, run_start_mask, find_run_offsets
from stargauge.llm.frames import (
    doc_key,
    restore_input_columns,
    workspace,
    nest_input_columns,
)
from stargauge.llm.texts import to_utf8_bytes, iter_chunk_slices
from stargauge.operators.components import connected_components
from stargauge.operators.lookup import lookup
from stargauge.sources.scratch import Scratch, materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_CHUNK_BYTES = 4 << 20
_SHINGLES_PER_BATCH = 1 << 16
_BITS_PER_SHUFFLE = 4
_GROUP_ROWS = 50_000
_PAIRS_PER_BATCH = 1 << 15
_NODE_PAIR_KEYS = ["trie", "depth", "low", "high"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_pair_rows: int = 4096,
) -> DataFrame:
    """Return the ``doc_key``, 64-bit ``fingerprint`` and group ``leader`` of each input row.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and groups are the
    connected components of those matches. The leader is the ``doc_key`` with the smallest id, nulls
    last. Texts without words, including null, have fingerprint 0 and match like any other.
    Fingerprints are deduplicated before the join, and ``max_pair_rows`` only affects task sizing.

    Texts are never truncated, and empty input produces empty output. Duplicate rows get identical
    results, and other columns are ignored.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        chunks = (
            to_utf8_bytes(texts[rows])
            for rows in iter_chunk_slices(texts, _CHUNK_BYTES)
        )
        return pa.array(
            [fingerprint(text, shingle_words) for chunk in chunks for text in chunk]
        )

    with workspace(docs.sparkSession) as scratch:
        fingerprints_df = scratch.keep(
            docs.select(doc_key(), compute_fingerprints("text").alias("fingerprint"))
        )
        leader_sort_key = struct(isnull("doc_key.doc_id").alias("unnamed"), "doc_key")
        distinct_df = scratch.keep(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min(leader_sort_key).alias("claim")
            )
        )
        components_df = connected_components(
            find_spanning_edges(distinct_df, max_distance, max_pair_rows)
        )
        labelled_df = distinct_df.join(
            components_df.toDF("fingerprint", "label"), "fingerprint", "left"
        )
        labelled_df = scratch.keep(
            labelled_df.withColumn("label", coalesce("label", "fingerprint"))
        )
        leaders_df = labelled_df.groupBy("label").agg(
            F.min("claim")["doc_key"].alias("leader")
        )
        leader_lookup_df = scratch.keep(
            lookup(labelled_df, leaders_df, "label").select("fingerprint", "leader")
        )
        return materialize(lookup(fingerprints_df, leader_lookup_df, "fingerprint"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicate_groups` group, even if its leader is duplicated."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    leaders_df = groups_df.filter("doc_key = leader").select("doc_key")
    leader_docs_df = lookup(
        nest_input_columns(docs, doc_key()), leaders_df, "doc_key", "left_semi"
    )
    return restore_input_columns(leader_docs_df.dropDuplicates(["doc_key"]))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of a text: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    hashes = np.fromiter(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH]).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def find_spanning_edges(
    distinct_df: DataFrame, max_distance: int, max_pair_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full match graph.

    The input fingerprints must be distinct.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS or max_pair_rows < 2:
        raise ValueError("max_distance must be in 0..63 and max_pair_rows at least 2")
    rotations = np.arange(max_distance + 1) * _FINGERPRINT_BITS // (max_distance + 1)
    # budgets[trie, bit] is the maximum number of mismatches allowed up to and including that bit.
    blocks = (
        np.searchsorted(
            rotations,
            (rotations[:, None] + np.arange(_FINGERPRINT_BITS)) % _FINGERPRINT_BITS,
            "right",
        )
        - 1
    )
    budgets = (blocks - blocks[:, :1]) % len(rotations)

    spark = distinct_df.sparkSession
    rotate_expr = "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn) AS path"
    paths_df = distinct_df.select(
        "fingerprint", posexplode(lit(rotations.tolist())).alias("trie", "turn")
    ).selectExpr("fingerprint", "trie", rotate_expr)
    with Scratch(spark) as scratch:
        pair_rows_df = _split_into_node_pairs(paths_df, budgets, max_pair_rows, scratch)
        n_buckets = max(
            ceil(pair_rows_df.count() / _GROUP_ROWS),
            spark.sparkContext.defaultParallelism,
        )
        grouped = pair_rows_df.groupBy(pmod(xxhash64(*_NODE_PAIR_KEYS), lit(n_buckets)))

        def join_bucket(table: pa.Table) -> pa.Table:
            return _join_node_pairs(table, budgets, max_distance)

        return materialize(grouped.applyInArrow(join_bucket, "a bigint, b bigint"))


def _split_into_node_pairs(
    paths_df: DataFrame, budgets: np.ndarray, max_rows: int, scratch: Scratch
) -> DataFrame:
    """Return one row per path and paired ``partner`` node, splitting large pairs to a greater ``depth``."""

    def pair_at_depth(df: DataFrame, depth: int) -> DataFrame:
        node = shiftrightunsigned("path", _FINGERPRINT_BITS - depth)
        budget = get(lit(budgets[:, depth - 1].tolist()), "trie")
        pair_cols = {"low": least(node, "partner"), "high": greatest(node, "partner")}
        within_budget_df = df.filter(
            bit_count(node.bitwiseXOR(col("partner"))) <= budget
        )
        return within_budget_df.withColumns({"depth": lit(depth), **pair_cols})

    depth, small_pair_dfs = _FINGERPRINT_BITS // len(budgets), []
    df = pair_at_depth(
        paths_df.withColumn(
            "partner", shiftrightunsigned("path", _FINGERPRINT_BITS - depth)
        ),
        depth,
    )
    while True:
        two_sided = expr("min(partner) = low AND max(partner) = high AS two_sided")
        pair_sizes_df = df.groupBy(_NODE_PAIR_KEYS).agg(
            count("*").alias("size"), two_sided
        )
        large_pairs_df = scratch.keep(pair_sizes_df.filter(col("size") > max_rows))
        small_pair_dfs.append(lookup(df, large_pairs_df, _NODE_PAIR_KEYS, "left_anti"))
        if large_pairs_df.filter("two_sided").isEmpty():
            return reduce(DataFrame.unionByName, small_pair_dfs)
        df = scratch.keep(
            lookup(df, large_pairs_df.filter("two_sided"), _NODE_PAIR_KEYS, "left_semi")
        )
        step = min(_BITS_PER_SHUFFLE, _FINGERPRINT_BITS - depth)
        children_expr = f"explode(transform(sequence(0, {2**step - 1}), i -> partner << {step} | i))"
        depth += step
        df = pair_at_depth(df.withColumn("partner", expr(children_expr)), depth)


def _join_node_pairs(
    table: pa.Table, budgets: np.ndarray, max_distance: int
) -> pa.Table:
    """Traverse node pairs down to the leaves and return a spanning forest of the matches.

    Each node is a range of the sorted paths. The traversal is depth-first over batches of pairs, so
    memory usage does not grow with the number of matches.
    """
    table = table.sort_by(
        [(name, "ascending") for name in (*_NODE_PAIR_KEYS, "partner", "path")]
    )
    pair_keys = [table[name].to_numpy() for name in _NODE_PAIR_KEYS]
    paths = table["path"].to_numpy().view(np.uint64)
    trie_ids = table["trie"].to_numpy()
    bounds = find_run_offsets(*pair_keys, table["partner"].to_numpy())
    self_paired = np.flatnonzero(
        (table["low"].to_numpy() == table["high"].to_numpy())[bounds[:-1]]
    )
    second_nodes = np.flatnonzero(~run_start_mask(*pair_keys)[bounds[:-1]])
    a = np.append(self_paired, second_nodes - 1)
    b = np.append(self_paired, second_nodes)
    stack = [(0, np.stack([bounds[a], bounds[a + 1], bounds[b], bounds[b + 1], 0 * a]))]

    zeros_before = [
        lengths_to_offsets(paths >> (_FINGERPRINT_BITS - 1 - bit) & 1 == 0)
        for bit in range(_FINGERPRINT_BITS)
    ]
    roots = np.arange(len(paths))
    while stack:
        bit, pairs = stack.pop()
        pairs = _expand_child_pairs(pairs, zeros_before[bit])
        a_start, a_end, b_start, b_end, mismatches = pairs
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        a = a_start[is_leaf_pair]
        b = b_start[is_leaf_pair]
        is_match = np.bitwise_count(paths[a] ^ paths[b]) <= max_distance
        _union_sets(roots, a[is_match], b[is_match])
        pairs = pairs[
            :, ~is_leaf_pair & (mismatches <= budgets[trie_ids[a_start], bit])
        ]
        for start in range(0, pairs.shape[1], _PAIRS_PER_BATCH):
            stack.append((bit + 1, pairs[:, start : start + _PAIRS_PER_BATCH]))

    has_parent = roots != np.arange(len(roots))
    fingerprints = table["fingerprint"].to_numpy()
    return pa.table(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )


def _expand_child_pairs(pairs: np.ndarray, zeros_before: np.ndarray) -> np.ndarray:
    """Expand node pairs into pairs of non-empty children, omitting mirrored duplicates of self-pairs."""
    a_start, a_end, b_start, b_end, mismatches = pairs
    a_split = a_start + zeros_before[a_end] - zeros_before[a_start]
    b_split = b_start + zeros_before[b_end] - zeros_before[b_start]
    children = np.hstack(
        [
            np.stack([a_start, a_split, b_start, b_split, mismatches]),
            np.stack([a_split, a_end, b_split, b_end, mismatches]),
            np.stack([a_start, a_split, b_split, b_end, mismatches + 1]),
            np.stack([a_split, a_end, b_start, b_split, mismatches + 1])[
                :, a_start != b_start
            ],
        ]
    )
    return children[:, (children[0] < children[1]) & (children[2] < children[3])]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a`` and ``b`` pairwise in place (union-find with full path compression)."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
