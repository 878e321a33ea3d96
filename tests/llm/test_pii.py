"""Test PII detection and masking. All names, numbers and credentials here are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stargauge.llm import jobs
from stargauge.llm.crf import Lattice, Segments, SemiMarkovCrf
from stargauge.llm.pii import detect_pii, fit_span_model, mask_spans
from stargauge.llm.pii_examples import generate_synthetic_examples
from stargauge.llm.pii_features import Tokens
from stargauge.llm.pii_patterns import base_spans
from tests.llm.samples import documents, generate_text, read_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@..+- (é٣a0",
    "a@b.c",
    "1.2.",
    "255.",
    "256",
    "0007",
    "4111111111111111",
    "+1 555",
]


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text: str) -> list[tuple]:
    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    spans = [(kind, *m.span()) for kind, m in matches if is_valid(kind, m[0])]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_span_model(
        generate_synthetic_examples(documents(spark, read_rows(small_dir)))
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_linear_time_matcher_matches_reference_regexes(text):
    assert base_spans(text) == reference_pii_spans(text)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text(" \n\t7aZ_é٣-😀\x00"), min_size=1))
def test_tokenizes_into_words_symbols_and_newlines(texts):
    tokens = Tokens(texts)
    pattern = re.compile(r"\w+|\S|\n")
    expected = [
        (i, *m.span()) for i, text in enumerate(texts) for m in pattern.finditer(text)
    ]
    assert list(zip(tokens.text_of, tokens.starts, tokens.ends)) == expected


@pytest.mark.parametrize("seed", range(20))
def test_pruned_decoding_matches_full_lattice_decoding(seed):
    rng = np.random.default_rng(seed)
    first, last = np.array(
        [(a, b) for a in range(30) for b in range(a, min(a + 3, 30))]
    ).T
    weights = rng.normal(-1, 2, (len(first) + 1, 3))
    transitions = rng.normal(0, 2, (3, 3))
    weights[:, 0] = transitions[0] = transitions[:, 0] = 0
    crf = SemiMarkovCrf(np.arange(len(first)), weights, transitions)
    decoded = crf.decode(
        Lattice(np.array([0, 30]), first, last, crf.vocabulary[:, None])
    )
    segment, label = np.nonzero(weights[:-1, 1:] > crf.hurdles()[1:])
    candidates = Segments(first[segment], last[segment], label + 1)
    selected = crf.best_entities(candidates, weights[segment, label + 1])
    assert (
        np.array(candidates).T[selected].tolist()
        == np.array(decoded).T[decoded.label > 0].tolist()
    )


def test_cue_words_are_case_insensitive(spark, model):
    # The names and the email address are synthetic.
    cases = [
        ("ask dr. Ida Quill about it", "ask dr. <name> about it"),
        ("ask DR. Ida Quill about it", "ask DR. <name> about it"),
        ("dear John Smith", "dear <name>"),
        ("write to ida AT example DOT org today", "write to <email> today"),
    ]
    docs_df = documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    masked_rows = detect_pii(docs_df, model).select("doc_id", mask_spans()).collect()
    assert [text for _, text in sorted(masked_rows)] == [
        expected for _, expected in cases
    ]


def test_report_includes_all_base_spans(spark, corpus):
    expected = Counter()
    rows = jobs.personal_data_spans(spark, corpus).collect()
    for doc_id, text in read_rows(corpus):
        spans = reference_pii_spans(text or "")
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected[
            doc_id, *counts, sha256(",".join(span_strings).encode()).hexdigest()
        ] += 1
        assert any(
            {*span_strings} <= {*row.spans.split(",")}
            for row in rows
            if row.doc_id == doc_id
        )
    assert Counter(row[:6] for row in rows) == expected


def test_held_out_precision_and_recall(spark, model):
    held_out_df = generate_synthetic_examples(
        documents(spark, [(1, generate_text(9, 100))]), 1000, seed=1
    )
    rows = detect_pii(held_out_df.withColumnRenamed("spans", "truth"), model).collect()
    true_positives = sum(len(set(row.truth) & set(row.spans)) for row in rows)
    assert true_positives > 0.95 * sum(len(row.truth) for row in rows)
    assert true_positives > 0.95 * sum(len(row.spans) for row in rows)
    assert true_positives > 2 * sum(len(row.base_spans) for row in rows)


def test_no_false_positives_in_clean_documents_from_another_corpus(
    spark, model, medium_dir
):
    clean_docs = [
        row for row in read_rows(medium_dir) if not re.search(r"[@=]|AKIA|\d\d", row[1])
    ]
    result_df = detect_pii(documents(spark, clean_docs), model)
    assert len(clean_docs) > 800 and result_df.filter("size(spans) > 0").isEmpty()


def test_no_false_positives_in_code_tables_and_symbols(spark, model):
    texts = [
        'rows.where(col("day") < "1996-03-01").groupBy("key").agg(sum(x * (1 - y)).alias("n"))',
        "| scale | rows |\n| --- | --- |\n| 0.01 | ~60,000 |\n## movies (10,000 rows)",
        "@decorator(size=20)\ndef scale(s: pd.Series) -> pd.Series: return s[0:3]",
        "Copyright (c) 2022 Example Labs, (ii) ownership of fifty percent (50%) or more",
        "buy@@@ now### cheap*** deals&&& here!!! 100%%% free",
        "on day 3 they looked at at least one room at the inn",
    ]
    result_df = detect_pii(documents(spark, enumerate(texts)), model)
    assert result_df.filter("size(spans) > 0").collect() == []


def test_masks_pii_in_short_and_very_long_texts(spark, model):
    cases = [
        ("ask Dr. Ida Quill about it", "ask Dr. <name> about it"),
        ("write to ida [at] example [dot] org today", "write to <email> today"),
        ("😀 call (202) 555-0147, or a@example.org", "😀 call <phone>, or <email>"),
        ("host 1.2.3.4@example.org is down", "host <email> is down"),
        (f"set API_KEY={'qWeRtZuI' * 9} to log in", "set API_KEY=<secret> to log in"),
        ("set api_key=Zx9q4111111111111111AbCdEfGh now", "set api_key=<secret> now"),
        ("version 2.10.3 of 2021-03-14 costs $1,200",) * 2,
        ("and 123-45-6789 with " * 3000, "and <id_number> with " * 3000),
        (None, None),
    ]
    docs_df = documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    masked_rows = detect_pii(docs_df, model).select("doc_id", mask_spans()).collect()
    assert [text for _, text in sorted(masked_rows)] == [
        expected for _, expected in cases
    ]


def test_crf_decoding_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    spans = [
        (a, b) for a in range(7) for b in range(a, min(a + 3, 7)) if (a < 2) == (b < 2)
    ]
    features = np.arange(1, len(spans) + 1)
    lattice = Lattice(np.array([0, 2, 7]), *np.array(spans).T, features[:, None])
    weights = rng.normal(size=(len(spans) + 1, 3))
    transitions = rng.normal(size=(3, 3))
    crf = SemiMarkovCrf(features, weights, transitions)

    def enumerate_paths(start: int, end: int) -> list[list[tuple]]:
        heads = [
            (a, b, label) for a, b in spans if a == start for label in range(a < b, 3)
        ]
        return (
            [[h, *rest] for h in heads for rest in enumerate_paths(h[1] + 1, end)]
            if start < end
            else [[]]
        )

    def count_features(path: list[tuple]) -> np.ndarray:
        counts = np.zeros((len(weights) + 3, 3))
        for a, b, label in path:
            counts[spans.index((a, b)), label] += 1
        for previous, current in pairwise(path):
            counts[len(weights) + previous[2], current[2]] += 1
        return counts

    best_path, expected_gradient = [], 0
    for paths in (enumerate_paths(0, 2), enumerate_paths(2, 7)):
        counts = np.array([count_features(path) for path in paths])
        potentials = np.exp(
            (counts * np.vstack([weights, transitions])).sum(axis=(1, 2))
        )
        best_path += paths[potentials.argmax()]
        expected_gradient += (
            np.average(counts, axis=0, weights=potentials) - counts[potentials.argmax()]
        )
    assert list(zip(*crf.decode(lattice))) == best_path
    actual_gradient = np.vstack(
        crf.gradients(lattice, Segments(*np.array(best_path).T))
    )
    assert actual_gradient == pytest.approx(expected_gradient, abs=1e-3)
