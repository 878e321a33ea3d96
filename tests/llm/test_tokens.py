"""Test encoding, packing and storage of token ids against the tokenizer applied to whole texts."""

import os
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stargauge.llm import jobs
from stargauge.llm.grammar import compress, decompress_range
from stargauge.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from stargauge.llm.token_store import read_documents, read_range, write_token_store
from stargauge.llm.tokenizer import Encoder, read_tokenizer
from stargauge.sources.tables import create_small_dataframe
from tests import helpers
from tests.llm.samples import (
    documents,
    generate_text,
    read_rows,
    add_conflicting_columns,
)

TOKENIZER = Tokenizer.from_str(read_tokenizer())
ENCODER = Encoder(read_tokenizer())
FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1f\x00\x85\xa0 　aZé×ªà中😀7.'<|",
    "'s",
    "ll",
    "<|endoftext|>",
]


def encode_token_ids(text: str | None, eos_id: int) -> np.ndarray:
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(texts, pa.string()), 9)
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_token_ids(text, 9).tolist() for text in texts]


def test_other_tokenizers_fall_back_to_whole_text_encoding():
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    text = "Two  Words\nand more."
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert Encoder(tokenizer_json).encode(pa.array([text]), 0)[0].tolist() == [
        *expected,
        0,
    ]


def test_packing_covers_all_documents_with_near_minimal_sequence_count(spark, corpus):
    expected = Counter()
    for doc_id, text in read_rows(corpus):
        ids = encode_token_ids(text, 0)
        boundaries = [0, *reversed(range(len(ids), 0, -2048))]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected[doc_id, piece, start, end - start, crc32(ids[start:end])] += 1
    packed_rows = jobs.pack_documents(spark, corpus).collect()
    assert Counter(row[:5] for row in packed_rows) == expected

    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 2048 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert len(sequence_lengths) <= ceil(1.01 * sum(sequence_lengths.values()) / 2048)


@pytest.mark.parametrize(
    "capacity, sequences",
    [
        (SequenceCapacity(10), [0, 1, 0, 1, 1]),
        (SequenceCapacity(10, documents=2), [0, 1, 0, 1, 2]),
        (SequenceCapacity(10, attention=41), [0, 1, 1, 0, 0]),
    ],
)
def test_each_capacity_limit_is_enforced(capacity, sequences):
    assert pack_best_fit(np.array([6, 5, 4, 2, 1]), capacity)[0].tolist() == sequences


def test_weights_select_among_feasible_sequences():
    lengths = np.array([9, 4, 4, 1])
    assert (
        pack_best_fit(lengths, SequenceCapacity(10, 4, weights=(1, 0, 0)))[0][-1] == 0
    )
    assert (
        pack_best_fit(lengths, SequenceCapacity(10, 4, weights=(0, 1, 0)))[0][-1] == 1
    )
    with pytest.raises(ValueError, match="exceeds"):
        pack_best_fit(lengths, SequenceCapacity(10, attention=80))


def reference_best_fit(
    lengths: list[int], capacity: SequenceCapacity
) -> list[tuple[int, int]]:
    def compute_residuals(pieces: list[int]) -> list[Fraction]:
        usage = sum(pieces), len(pieces), sum(length**2 for length in pieces)
        return [
            1 - Fraction(used, int(limit))
            for used, limit in zip(usage, capacity.limits())
        ]

    sequences, placements = [], []
    for length in lengths:
        residuals_by_sequence = [
            compute_residuals([*pieces, length]) for pieces in sequences
        ]
        norms = {
            sequence_id: sum(
                weight * residual**2
                for weight, residual in zip(capacity.weights, residuals)
            )
            for sequence_id, residuals in enumerate(residuals_by_sequence)
            if min(residuals) >= 0
        }
        best_id = min(norms, key=norms.get, default=len(sequences))
        sequences += [[]] * (best_id == len(sequences))
        placements.append((best_id, sum(sequences[best_id])))
        sequences[best_id].append(length)
    return placements


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 11)), st.tuples(*[st.integers(0, 3)] * 3))
def test_best_fit_picks_sequence_with_least_residual_capacity(lengths, weights):
    capacity = SequenceCapacity(16, 4, 128, weights)
    assert list(zip(*pack_best_fit(np.array(lengths), capacity))) == reference_best_fit(
        lengths, capacity
    )


def test_packing_is_independent_of_partitioning_and_leaves_null_lengths_unassigned(
    spark,
):
    rows = [(i, 0, 1 + i % 90, "own") for i in range(300)] + [(1, 0, None, "none")]
    rows += [(None, 0, 30, f"copy {i % 7}") for i in range(200)]

    def collect_placements(rows: list[tuple], n_partitions: int) -> Counter:
        pieces_df = create_small_dataframe(
            spark, rows, "doc_id bigint, piece int, length bigint, note string"
        )
        return Counter(
            pack_pieces(
                pieces_df.repartition(n_partitions), SequenceCapacity(100), 64
            ).collect()
        )

    placements = collect_placements(rows, 1)
    assert (
        placements == collect_placements(rows[::-1], 5)
        and (1, 0, None, "none", None, None) in placements
    )


def test_token_store_ignores_extra_columns(spark, tmp_path):
    docs_df = add_conflicting_columns(documents(spark, [(2, "a b"), (1, None)]))
    extra_cols = {
        name: lit(name) for name in ("ids", "n_tokens", "part", "shard", "origin")
    }
    write_token_store(docs_df.withColumns(extra_cols), str(tmp_path), 2)
    stored_rows = sorted(
        read_documents(spark, str(tmp_path)).select("doc_id", "ids").collect()
    )
    assert stored_rows == [
        (1, encode_token_ids(None, 2).tobytes()),
        (2, encode_token_ids("a b", 2).tobytes()),
    ]


def test_sequence_ids_do_not_collide_across_groups_with_many_duplicates(spark):
    rng = Random(0)
    rows = [(i, 0, rng.randint(1, 100)) for i in range(900)] + [(None, 0, 50)] * 12_000
    pieces_df = create_small_dataframe(
        spark, rows, "doc_id bigint, piece int, length bigint"
    )
    sequences_df = (
        pack_pieces(pieces_df, SequenceCapacity(100), 2000)
        .groupBy("sequence_id")
        .sum("length")
    )
    sizes = [size for _, size in sequences_df.collect()]
    assert max(sizes) == 100 and sum(sizes) == sum(row[2] for row in rows) > 99 * len(
        sizes
    )


def test_duplicate_rows_are_packed_with_other_pieces(spark):
    rows = [(i, 0, 40) for i in range(4000)] + [(None, 0, 60)] * 4000
    pieces_df = create_small_dataframe(
        spark, rows, "doc_id bigint, piece int, length bigint"
    )
    packed_rows = pack_pieces(pieces_df, SequenceCapacity(100), 1000).collect()
    # If all duplicates fell in one group, few would pair with a shorter piece: about 5,750 sequences.
    assert (
        len(packed_rows) == 8000
        and len({row.sequence_id for row in packed_rows}) < 4200
    )


def test_assembled_sequence_contains_token_ids_in_order(spark):
    pieces_df = tokenize_and_split(documents(spark, [(1, "a"), (2, "b c d")]))
    (sequence,) = assemble_sequences(pack_pieces(pieces_df)).collect()
    assert (
        sequence.ids
        == encode_token_ids("b c d", 0).tobytes() + encode_token_ids("a", 0).tobytes()
    )
    assert (sequence.doc_ids, sequence.lengths) == ([2, 1], [4, 2])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 70_000]), min_size=1),
    st.integers(1, 9),
    st.data(),
)
def test_compression_round_trips_any_range_and_leaves_no_repeated_pairs(
    pattern, n_copies, data
):
    ids = np.array(pattern * n_copies)
    grammar = compress(ids, min_uses=2)
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))
    assert decompress_range(grammar, start, end).tolist() == ids[start:end].tolist()
    pairs = [(a, b) for a, b in zip(grammar.sequence, grammar.sequence[1:]) if a != b]
    assert len(pairs) == len(set(pairs))


def test_compression_builds_nested_rules():
    grammar = compress(np.tile([5, 6, 7], 4096), min_uses=2)
    assert (
        len(grammar.sequence) + 2 * len(grammar.rules) < 60 < grammar.rule_lengths.max()
    )


def test_token_store_round_trips_all_documents_in_order(spark, corpus):
    encoded_docs = [
        (doc_id, encode_token_ids(text, 2)) for doc_id, text in read_rows(corpus)
    ]
    rows = sorted(
        jobs.store_token_ids(spark, corpus).collect(), key=lambda row: row.start
    )
    actual = Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows)
    assert actual == Counter(
        (doc_id, len(ids), crc32(ids)) for doc_id, ids in encoded_docs
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    duplicates_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'a b' AS text"
    )
    with helpers.settings(spark, helpers.NO_COALESCE_SETTINGS):
        write_token_store(duplicates_df, str(tmp_path), 2)
    sizes = [
        part.n_tokens for part in spark.read.parquet(f"{tmp_path}/parts").collect()
    ]
    assert sum(sizes) == 4000 * 3 >= 4 * max(sizes)


def test_reads_ranges_across_shards(spark, tmp_path):
    rows = [(i, generate_text(i % 7, 90)) for i in range(50)]
    store_dir = str(tmp_path / "store")
    write_token_store(documents(spark, rows[::-1]), store_dir, 2, shard_tokens=3000)
    token_stream = np.concatenate([encode_token_ids(text, 2) for _, text in rows])
    for start, end in [
        (2900, 9001),
        (17, 18),
        (len(token_stream) - 1, 10**9),
        (10**8, 10**9),
    ]:
        parts = sorted(read_range(spark, store_dir, start, end).collect())
        assert b"".join(part.ids for part in parts) == token_stream[start:end].tobytes()
