"""Test that sampling, model fitting and streaming return the same rows after partial shuffle loss."""

import pytest
from stargauge.operators.lookup import lookup
from tests.helpers import assert_recovers_from_shuffle_loss, table


def test_salted_lookup_recovers_from_shuffle_loss(spark, without_broadcast):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 5, id) AS key"
    )
    labels_df = spark.range(500).selectExpr("id AS key", "id % 7 AS label")
    assert_recovers_from_shuffle_loss(
        spark, lambda: lookup(skewed_df, labels_df, "key").groupBy("label").sum("id")
    )
