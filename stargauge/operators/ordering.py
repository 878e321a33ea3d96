"""Row numbering, exact quantiles and top-k without moving a whole table to a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from stargauge.operators.lookup import is_broadcastable, lookup
from stargauge.sources.scratch import materialize

# Up to this many distinct values, quantiles are computed from value counts instead of a sort.
_MAX_COUNTED_VALUES = 10_000


class NumberedRows(NamedTuple):
    """A DataFrame with consecutive row numbers, and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> NumberedRows:
    """Assign zero-based row numbers in the given order, using a single range-partitioned sort.

    Tied rows get consecutive numbers in arbitrary order. The input partition id is appended to
    the sort key, so even a very large group of ties is split across tasks.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    materialized = materialize(
        sorted_df.drop("_origin").selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        materialized.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, n_rows = {}, 0
    for partition_id, first_id, count in sorted(partition_stats):
        offsets[partition_id] = n_rows - first_id
        n_rows += count
    # One offset per partition. Spark constant-folds the string into an array, whatever its length.
    offsets_csv = ",".join(
        str(offsets.get(partition_id, 0))
        for partition_id in range(max(offsets, default=0) + 1)
    )
    row_number = expr(
        f"_serial + CAST(split('{offsets_csv}', ',') AS array<bigint>)[_range]"
    )
    return NumberedRows(
        materialized.select(*df.columns, row_number.alias(output_col)), n_rows
    )


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float]:
    """Return linearly interpolated quantiles of the non-null values, or ``[]`` if there are none."""
    values = df.select(column).dropna()
    value_counts = sorted(values.groupBy(column).count().take(_MAX_COUNTED_VALUES + 1))
    if not value_counts:
        return []
    if len(value_counts) <= _MAX_COUNTED_VALUES:
        cumulative_counts = list(accumulate(count for _, count in value_counts))
        fractional_ranks, positions = _quantile_positions(
            probabilities, cumulative_counts[-1]
        )
        value_at = {
            position: next(
                row[0]
                for row, end in zip(value_counts, cumulative_counts)
                if position < end
            )
            for position in positions
        }
    else:
        numbered = number_rows(values, [column], "_position")
        fractional_ranks, positions = _quantile_positions(probabilities, numbered.size)
        quantile_rows = numbered.rows.filter(col("_position").isin(positions))
        value_at = dict(quantile_rows.select("_position", column).collect())
    return [
        value_at[floor(rank)]
        + (rank % 1) * (value_at[ceil(rank)] - value_at[floor(rank)])
        for rank in fractional_ranks
    ]


def _quantile_positions(
    probabilities: Sequence[float], n_values: int
) -> tuple[list[float], set[int]]:
    """Return each quantile's fractional rank, and the integer positions to interpolate between."""
    fractional_ranks = [probability * (n_values - 1) for probability in probabilities]
    return fractional_ranks, {
        round_fn(rank) for rank in fractional_ranks for round_fn in (floor, ceil)
    }


def top_k_with_ties(
    df: DataFrame, score_col: str, k: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group by ``score_col``, including ties, with 1-based ``rank``.

    Only the ``k`` highest distinct scores in each group are ranked and then joined back to the
    rows, so any number of ties stays distributed across tasks. ``df`` is scanned twice.
    """
    highest_first = Window.partitionBy(*partition_by).orderBy(desc(score_col))
    score_counts = (
        df.dropna(subset=score_col)
        .groupBy(*partition_by, score_col)
        .agg(F.count("*").alias("_ties"))
    )
    if partition_by:
        numbered_scores = score_counts.withColumn(
            "_place", F.row_number().over(highest_first)
        )
        score_counts = numbered_scores.filter(col("_place") <= k)
    else:
        score_counts = score_counts.orderBy(desc(score_col)).limit(k)
    rank = F.sum("_ties").over(highest_first) - col("_ties") + 1
    ranks = score_counts.select(*partition_by, score_col, rank.alias("rank")).filter(
        col("rank") <= k
    )
    ranks = ranks.withColumn("rank", col("rank").cast("int"))
    if not is_broadcastable(ranks):
        ranks = materialize(ranks)
    return lookup(df, ranks, [*partition_by, score_col], "inner", null_safe=True)
