"""Tests for row numbering, quantiles and top-k with ties."""

import numpy as np
import pytest
from pyspark.sql.functions import desc

from stargauge.operators.histograms import compute_log_histograms
from stargauge.operators.ordering import exact_quantiles, number_rows, top_k_with_ties
from stargauge.plans.genres import top_combinations
from stargauge.sources.tables import create_small_dataframe
from tests.helpers import assert_rows_equal, settings


def test_row_numbers_follow_sort_order_across_partitions_and_ties(spark):
    df = spark.range(0, 3000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, 50, id % 101) AS value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = number_rows(df, [desc("value")])
    result = numbered.rows.orderBy("position").collect()
    assert len(numbered.rows.inputFiles()) > 4
    assert numbered.size == 3000
    assert [row.position for row in result] == list(range(3000))
    assert [row.value for row in result] == sorted(
        (row[0] for row in df.collect()), reverse=True
    )


@pytest.mark.parametrize("distinct_values", [1, 7, 30_000])
def test_quantiles_are_exact_for_low_and_high_cardinality(spark, distinct_values):
    values = np.random.default_rng(0).integers(distinct_values, size=20_002) / 4
    df = create_small_dataframe(
        spark, [(None,), *((value,) for value in values)], "value double"
    )
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    assert exact_quantiles(df, "value", probabilities) == list(
        np.quantile(values, probabilities)
    )


def test_top_k_includes_ties_at_cutoff(spark):
    df = create_small_dataframe(
        spark, zip("abcde", [5, 3, 3, 1, None]), "name string, n int"
    )
    assert_rows_equal(
        top_k_with_ties(df, "n", 2), [("a", 5, 1), ("b", 3, 2), ("c", 3, 2)]
    )


def test_top_k_counts_ties_toward_limit_per_group(spark):
    df = create_small_dataframe(
        spark, [("x", 9)] * 3 + [("x", 8), (None, 2), (None, 1)], "side string, n int"
    )
    expected = [("x", 9, 1)] * 3 + [(None, 2, 1), (None, 1, 2)]
    assert_rows_equal(top_k_with_ties(df, "n", 3, ["side"]), expected)


def test_top_combinations_are_sorted_by_count_descending(spark, small_dir):
    counts = [row.n for row in top_combinations(spark, small_dir).collect()]
    assert len(set(counts)) > 1 and counts == sorted(counts, reverse=True)


def test_histogram_edges_are_in_count_units(spark):
    def make_counts_df(*values):
        return create_small_dataframe(spark, [(value,) for value in values], "n bigint")

    counts_by_chart = {
        "spread": make_counts_df(1, 1, 2, 4, 8, 0),
        "flat": make_counts_df(3, 3),
    }
    assert_rows_equal(
        compute_log_histograms(counts_by_chart, bins=3),
        [
            ("spread", 0, 1.0, 2.0, 2),
            ("spread", 1, 2.0, 4.0, 1),
            ("spread", 2, 4.0, 8.0, 2),
            ("flat", 0, 3.0, 3.0, 2),
        ],
    )
