"""Test recurring line template detection against a reference implementation and examples."""

import re
from collections import Counter, defaultdict
from math import ceil
from random import Random

import pytest

from stargauge.llm import jobs, line_templates
from stargauge.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm.samples import documents, generate_text, read_rows, count_row_occurrences


def parse_line(line: str) -> tuple[tuple, tuple, int]:
    """Return a line's leaf key, fields and number of masked tokens."""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
    masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
    tokens = masked if 2 * masked.count("<*>") <= len(tokens) else tokens
    fields = tuple((token,) for token in tokens[2:])
    return (len(tokens), *tokens[:2]), fields, tokens.count("<*>")


def reference_templates(
    cluster: list[tuple], remaining_splits: int
) -> dict[tuple, tuple]:
    """Map parsed lines to the templates found in this cluster or its subclusters, if any."""
    cell_counts = Counter(
        cell for _, fields, _ in cluster for cell in enumerate(fields)
    )
    templates, children = {}, defaultdict(list)
    for line in cluster:
        leaf, fields, n_masked = line
        min_fixed = max(4, ceil(leaf[0] / 2)) - 2 + n_masked
        frequent_cells = [cell for cell in enumerate(fields) if cell_counts[cell] >= 5]
        fixed_cells = tuple(
            cell for cell in frequent_cells if cell_counts[cell] >= 0.2 * len(cluster)
        )
        if len(fixed_cells) >= min_fixed:
            templates[line] = leaf, fixed_cells
        elif len(frequent_cells) >= min_fixed and remaining_splits:
            pivot_count = sorted(map(cell_counts.get, frequent_cells))[-min_fixed]
            children[
                min(cell for cell in frequent_cells if cell_counts[cell] == pivot_count)
            ].append(line)
    for child in children.values():
        templates |= reference_templates(child, remaining_splits - 1)
    return templates


def reference_template_doc_ids(lines: list[tuple]) -> dict[tuple, set]:
    """Map each parsed line to the ids of the documents that contain its template."""
    leaves, templates, doc_ids = defaultdict(list), {}, defaultdict(set)
    for _, line in lines:
        leaves[line[0]].append(line)
    for leaf in leaves.values():
        templates |= reference_templates(leaf, 2)
    for doc_id, line in lines:
        doc_ids[templates.get(line, line)] |= {doc_id} - {None} if line[0][0] else set()
    return {line: doc_ids[templates.get(line, line)] for _, line in lines}


def generate_table_lines(
    seed: int, n_rows: int, width: int, n_values: int = 8
) -> list[str]:
    """Generate table rows as text lines with random low-cardinality fields."""
    rng = Random(seed)
    values = "red green blue black white pink grey brown".split()[:n_values]
    return [
        " ".join(["row", "of", *rng.choices(values, k=width)]) for _ in range(n_rows)
    ]


def compute_expected_rows(docs: list[tuple]) -> Counter:
    ids_by_line = reference_template_doc_ids(
        [(i, parse_line(x)) for i, text in docs for x in (text or "").split("\n")]
    )
    result = Counter()
    for doc_id, text in docs:
        doc_lines = (
            []
            if text is None
            else [(x, ids_by_line[parse_line(x)]) for x in text.split("\n")]
        )
        kept_lines = [
            line for line, ids in doc_lines if len(ids) < 5 or doc_id == min(ids)
        ]
        result[
            doc_id,
            text and "\n".join(kept_lines),
            len(doc_lines),
            len(doc_lines) - len(kept_lines),
        ] += 1
    return result


def make_templated_documents() -> list[tuple]:
    def make_lines(i: int) -> list[str]:
        return [
            f"Posted by {generate_text(i, 1)} in the forum {generate_text(50 + i, 1)}",
            f"It is {generate_text(100 + i, 8)}",
            "",
            f"2024-01-{i} request served in  {7 * i}ms",
            f"{i} {i * i} total",
            "Shared by four only" if i < 4 else "All rights reserved",
        ]

    return [(i, "\n".join(make_lines(i))) for i in range(10)]


def test_result_matches_reference(spark, corpus):
    assert count_row_occurrences(
        jobs.strip_boilerplate(spark, corpus)
    ) == compute_expected_rows(read_rows(corpus))


def test_drops_templated_lines_but_keeps_prose_and_numeric_lines(spark):
    docs = make_templated_documents()
    result_df = drop_recurring_lines(documents(spark, docs), keep_first=False)
    for (i, text), row in zip(docs, sorted(result_df.collect()), strict=True):
        lines = text.split("\n")
        assert row.text.split("\n") == [lines[1], "", lines[4], *lines[5:] * (i < 4)]


def test_first_document_keeps_its_lines_with_many_duplicates(spark, without_broadcast):
    docs = make_templated_documents()
    docs += (
        [(100 + i, "one\ntwo") for i in range(3000)]
        + [docs[3]] * 9
        + [(None, docs[9][1])]
    )
    actual = count_row_occurrences(drop_recurring_lines(documents(spark, docs)))
    assert actual == compute_expected_rows(docs)
    assert (100, "one\ntwo", 2, 0) in actual and (101, "", 2, 2) in actual


def test_every_token_of_a_line_belongs_to_a_field(spark):
    lines = ["a " * i + "b" + " a" * (n - i) for n in range(70) for i in range(n + 1)]
    config = TemplateTreeConfig(min_docs=2, min_similarity=1.0)
    recurring_df = find_recurring_lines(
        documents(spark, enumerate([lines[-1], *lines])), config
    )
    assert count_row_occurrences(recurring_df, "doc_key.doc_id") == {
        (0,): 1,
        (len(lines),): 1,
    }


def test_detects_long_template_with_scattered_variable_words(spark):
    def make_line(i: int) -> str:
        words = generate_text(0, 66).split()
        words[3::7] = generate_text(1 + i, 9).split()
        return " ".join(words)

    recurring_df = find_recurring_lines(
        documents(spark, [(i, make_line(i)) for i in range(6)])
    )
    assert count_row_occurrences(recurring_df, "n_docs", "first_doc_id") == {(6, 0): 6}


@pytest.mark.parametrize("is_hot", [True, False])
def test_detects_template_in_leaf_dominated_by_hot_line_or_prose(spark, is_hot):
    lines = [f"Posted by {generate_text(i, 1)} in the forum today" for i in range(6)]
    lines += [
        f"Posted by {generate_text(100 if is_hot else 100 + i, 5)}" for i in range(200)
    ]
    recurring_df = find_recurring_lines(documents(spark, enumerate(lines)))
    expected = Counter({(6, 0): 6, (200, 6): 200 * is_hot})
    assert count_row_occurrences(recurring_df, "n_docs", "first_doc_id") == expected


def test_separates_equally_frequent_templates_sharing_a_leaf_and_variable_values(spark):
    docs = [
        (
            10 * template_id + i,
            f"2024-01-{i} 12:0{i} {generate_text(i, 1)} {generate_text(100 + template_id, 6)}",
        )
        for template_id in range(12)
        for i in range(6)
    ]
    recurring_df = find_recurring_lines(documents(spark, docs))
    assert count_row_occurrences(recurring_df, "n_docs", "first_doc_id") == {
        (6, 10 * template_id): 6 for template_id in range(12)
    }


def test_detects_template_among_prose_that_shares_its_words(spark):
    lines = [f"Posted by {generate_text(i, 1)} in the forum today" for i in range(5)]
    for i in range(400):
        words = f"Posted by {generate_text(100 + i, 5)}".split()
        if i < 160:
            words[3 + i % 4] = lines[0].split()[3 + i % 4]
        lines.append(" ".join(words))
    recurring_df = find_recurring_lines(documents(spark, enumerate(lines)))
    assert count_row_occurrences(recurring_df, "doc_key.doc_id") == {
        (i,): 1 for i in range(5)
    }


def test_table_rows_do_not_form_a_template(spark):
    docs_df = documents(
        spark,
        enumerate(generate_table_lines(1, 300, 14) + generate_table_lines(1, 500, 30)),
    )
    assert find_recurring_lines(docs_df).isEmpty()


def test_random_tables_match_reference_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(line_templates, "_MAX_BROADCAST_LEAVES", 0)
    shapes = [
        (900, 3, 8),
        (700, 4, 7),
        (800, 6, 6),
        (300, 9, 5),
        (1500, 12, 6),
        (200, 20, 2),
    ]
    docs = list(
        enumerate(row for shape in shapes for row in generate_table_lines(2, *shape))
    )
    expected = compute_expected_rows(docs)
    assert {row[-1] for row in expected} == {0, 1}
    assert (
        count_row_occurrences(drop_recurring_lines(documents(spark, docs))) == expected
    )


def test_each_line_belongs_to_one_cluster_per_level(spark, monkeypatch):
    member_counts = []
    original_compared = line_templates._compared

    def spy_compared(members_df, *args):
        member_counts.append(members_df.count())
        return original_compared(members_df, *args)

    monkeypatch.setattr(line_templates, "_compared", spy_compared)
    assert find_recurring_lines(
        documents(spark, enumerate(generate_table_lines(3, 5000, 30)))
    ).isEmpty()
    assert len(member_counts) == 3 and max(member_counts) == 5000
