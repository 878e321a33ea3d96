"""Test cleaning statuses against a reference implementation that applies the rules in sequence."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from stargauge.operators.cleaning import compute_k_core, with_status
from stargauge.plans import ingest
from stargauge.sources.tables import Tables, create_small_dataframe
from tests.helpers import collect_sorted_rows, measure_shuffle_bytes, table


def reference_k_core(rows: list[tuple], min_rows: int) -> list[tuple]:
    user_counts, item_counts = (
        Counter(row[key_index] for row in rows) for key_index in (0, 1)
    )
    remaining = [
        row for row in rows if min(user_counts[row[0]], item_counts[row[1]]) >= min_rows
    ]
    return rows if remaining == rows else reference_k_core(remaining, min_rows)


def compute_expected_rows(rows: list[tuple]) -> Counter:
    complete = [row for row in rows if None not in row[:3]]
    on_scale = [row for row in complete if 2 * row[2] in range(1, 11)]
    oldest_first = sorted(
        on_scale, key=lambda row: (row[3] is not None, row[3] or 0, row[2])
    )
    deduplicated = list({row[:2]: row for row in oldest_first}.values())
    steps = [
        rows,
        complete,
        on_scale,
        deduplicated,
        reference_k_core(deduplicated, 5),
        [],
    ]
    statuses = ["incomplete", "off_scale", "superseded", "sparse", "kept"]
    return Counter(
        (*row, status)
        for status, before, after in zip(statuses, steps, steps[1:])
        for row in (Counter(before) - Counter(after)).elements()
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_clean_ratings_assigns_expected_status_to_every_row(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/ratings.parquet").to_pylist()
    ]
    expected = compute_expected_rows(rows)
    assert (
        Counter(
            collect_sorted_rows(ingest.clean_ratings(spark, data_dir, str(tmp_path)))
        )
        == expected
    )

    counts = Counter(row[-1] for row in expected.elements())
    assert dict(spark.read.parquet(f"{tmp_path}/status_counts").collect()) == counts
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine").count()
        == len(rows) - counts["kept"]
    )
    recleaned_df = with_status(spark.read.parquet(f"{tmp_path}/kept"))
    assert recleaned_df.filter("status = 'kept'").count() == counts["kept"]


def test_k_core_removals_cascade_through_chain_and_popular_item(
    spark, without_broadcast
):
    ring = [(100 + n, 100 + (n + step) % 3) for n in range(3) for step in (0, 1)]
    chain = [(n, n + step) for n in range(2) for step in (0, 1)] + [(2, 2), (2, 100)]
    star = [(10 + n, 0) for n in range(9)]
    pairs_df = create_small_dataframe(
        spark, ring + chain + star, "user_id bigint, item_id bigint"
    )
    assert reference_k_core(ring + chain + star, 2) == ring
    assert collect_sorted_rows(compute_k_core(pairs_df, 2)) == sorted(ring)


def test_deduplicates_hot_user_item_pair(spark, without_broadcast):
    rows = [(user, item, 3.0, None) for user in range(5) for item in range(5)]
    rows += [(0, 0, 1.0 + n % 3, n % 7) for n in range(6000)]
    result_df = with_status(table(spark, "ratings", rows).repartition(4))
    assert Counter(collect_sorted_rows(result_df)) == compute_expected_rows(rows)


def test_clean_rows_are_shuffled_only_once(spark, medium_dir, without_broadcast):
    status_df = with_status(Tables(spark, medium_dir)["ratings"], 1)
    clean_df = status_df.filter("status = 'kept'").drop("status")
    single_shuffle_bytes = measure_shuffle_bytes(
        spark, clean_df.repartition(7, "ts").collect
    )
    assert (
        measure_shuffle_bytes(spark, lambda: with_status(clean_df, 1).collect())
        < 1.5 * single_shuffle_bytes
    )
