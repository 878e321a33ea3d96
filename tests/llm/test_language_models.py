"""Test the word and byte language models against reference implementations and held-out text."""

import re
from collections import Counter
from math import exp, log2, log10
from random import Random
from statistics import fmean
from zlib import crc32

import numpy as np
import pytest

from stargauge.llm import jobs, mixer
from stargauge.llm.context_mixing import (
    END,
    SMOOTHING,
    BYTE_CODEWORDS,
    ByteModel,
    fit_byte_model,
    score_bytes,
)
from stargauge.llm.word_model import count_words, score_words
from tests.helpers import assert_rows_equal
from tests.llm.samples import documents, generate_text, read_rows


def tokenize(text: str | None) -> list:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def reference_word_scores(docs: list[tuple], train: list[tuple]) -> list[tuple]:
    counts = Counter(token for _, text in train for token in tokenize(text))
    total, rows = counts.total(), []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        rows.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, score)
        )
    return rows


def extract_bit_contexts(text: str, ranks: list[int]) -> list[tuple]:
    """Return ``(gate, position in nibble, value, unhashed contexts)`` for each encoded bit."""
    data = text.encode().lower() + bytes([END])
    bits = []
    for offset, byte in enumerate(data):
        word = re.search(rb"\S*\Z", data[:offset])[0]
        contexts = [
            *((n, data[max(offset - n, 0) : offset]) for n in (1, 2)),
            ("word", word),
        ]
        code = "".join(f"{int(digit, 16):04b}" for digit in BYTE_CODEWORDS[ranks[byte]])
        for bit, value in enumerate(code):
            gate = 3 if bit >= 4 else (len(word) > 0) + (len(word) > 2)
            bits.append(
                (
                    gate,
                    bit % 4,
                    int(value),
                    [(context, code[:bit]) for context in contexts],
                )
            )
    return bits


def reference_code_length(text: str, train: list[str], ranks: list[int]) -> float:
    """Return the code length of ``text`` in bits, predicting P(bit = 1) one bit at a time."""
    train_bits = [
        bit for train_text in train for bit in extract_bit_contexts(train_text, ranks)
    ]
    counts = Counter(
        (context, value) for *_, value, contexts in train_bits for context in contexts
    )
    weights = np.full((4, 4, 3), mixer.INITIAL_WEIGHT_SUM / 3)
    factors = np.ones(2)
    squared_grads = [
        np.full_like(params, mixer.INITIAL_SQUARED_GRADIENTS)
        for params in (weights, factors)
    ]
    bits = extract_bit_contexts(text, ranks)
    code_length = 0.0
    for update_range in mixer.iter_update_ranges(len(bits) // 4):
        grads = [np.zeros_like(weights), np.zeros_like(factors)]
        for gate, bit, value, contexts in bits[
            4 * update_range.start : 4 * update_range.stop
        ]:
            odds = [
                (counts[c, 1] + SMOOTHING) / (counts[c, 0] + SMOOTHING)
                for c in contexts
            ]
            logits = np.rint(np.log(odds) / mixer.LOGIT_STEP) * mixer.LOGIT_STEP
            mixed_logit = weights[gate, bit] @ logits
            confidence = min(abs(mixed_logit) / mixer.CONFIDENT_LOGIT, 1)
            refiner_inputs = np.array([1 - confidence, confidence]) * mixed_logit
            p_one = 1 / (1 + exp(-factors @ refiner_inputs))
            code_length -= log2(p_one if value else 1 - p_one)
            grads[0][gate, bit] += (value - p_one) * logits
            grads[1] += (value - p_one) * refiner_inputs
        learning_rates = mixer.MIXER_RATE, mixer.REFINER_RATE
        for params, grad, squared_grad, rate in zip(
            (weights, factors), grads, squared_grads, learning_rates
        ):
            squared_grad += grad**2
            params += rate * grad / np.sqrt(squared_grad)
    return code_length


def test_report_matches_reference_word_scores(spark, corpus):
    docs = read_rows(corpus)
    held_out = {i for i, _ in docs if i is not None and crc32(str(i).encode()) % 7 == 2}
    expected = reference_word_scores(
        docs, [row for row in docs if row[0] not in held_out]
    )
    scores_df = jobs.language_model_scores(spark, corpus)
    actual = scores_df.selectExpr(
        "* EXCEPT (score, bits_per_byte)", "score < 0 AND score > -1e9"
    )
    assert_rows_equal(
        actual, [(i, i in held_out, *rest, True) for i, *rest in expected], 1e-5
    )


def test_rare_and_frequent_words_match_reference_scores(spark, odd_corpus):
    docs = read_rows(odd_corpus)
    actual = score_words(
        documents(spark, docs), count_words(documents(spark, docs[:12])), 3
    )
    assert_rows_equal(actual.drop("text"), reference_word_scores(docs, docs[:12]), 1e-5)


def test_context_mixing_matches_bitwise_reference_coder(spark, tmp_path):
    train = ["The cat sat on the mat.", "the rat ate\tthe hat", "té " * 9, ""]
    texts = ["", "the mat", "That cat ate the rat on the hat. " * 9, "é😀"]
    fit_byte_model(documents(spark, enumerate(train)), (1, 2)).save(f"{tmp_path}/model")
    model = ByteModel.load(spark, f"{tmp_path}/model")
    for row in score_bytes(
        documents(spark, enumerate(texts)).coalesce(1), model
    ).collect():
        bits = reference_code_length(row.text, train, model.contexts.ranks)
        assert row.score == pytest.approx(-bits * log10(2), rel=1e-4)
        assert row.bits_per_byte == pytest.approx(
            bits / (len(row.text.encode()) + 1), rel=1e-4
        )


def test_next_byte_probabilities_sum_to_one(spark):
    model = fit_byte_model(documents(spark, [(1, generate_text(1, 500))]))
    logits = model.logits()
    prefix = generate_text(2, 30).encode()

    def code_length(data: bytes) -> float:
        indices, *rest = model.contexts.of_bytes(
            np.frombuffer(data, np.uint8), [0, len(data)]
        )
        return mixer.compute_code_lengths(
            np.pad(logits[list(indices)], [(0, 0), (0, 1)]), *rest
        )[0]

    probs = [
        2 ** (code_length(prefix) - code_length(prefix + bytes([byte])))
        for byte in range(256)
    ]
    assert sum(probs) == pytest.approx(1, abs=1e-3)


def test_bits_per_byte_is_low_for_held_out_text_and_high_for_scrambled_text(
    spark, medium_dir
):
    docs = read_rows(medium_dir)
    # Synthetic documents with the same characters in random order.
    scrambled = [
        (-1, "".join(Random(0).sample(text, len(text)))) for _, text in docs[:100]
    ]
    model = fit_byte_model(documents(spark, docs[100:]))
    rows = score_bytes(documents(spark, docs[:100] + scrambled), model).collect()
    assert fmean(row.bits_per_byte for row in rows if row.doc_id >= 0) < 3
    # No model can compress randomly ordered bytes below their unigram entropy.
    byte_counts = (
        np.unique_counts(list(text.encode())).counts for _, text in scrambled
    )
    distributions = [counts / counts.sum() for counts in byte_counts]
    entropy = fmean(-probs @ np.log2(probs) for probs in distributions)
    assert fmean(row.bits_per_byte for row in rows if row.doc_id < 0) > entropy > 3.5
    assert (
        model.contexts.slot_bits
        > fit_byte_model(documents(spark, docs[:9])).contexts.slot_bits
    )
