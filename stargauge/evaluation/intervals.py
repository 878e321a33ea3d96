"""Bootstrap confidence intervals for RMSE."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, percentile, sqrt

from stargauge.operators.ordering import number_rows
from stargauge.session import get_shuffle_partitions

# Small enough for a block of errors to stay in the CPU cache during resampling.
_MAX_BLOCK_SIZE = 100_000
_MIN_BLOCKS = 8


def rmse_interval(
    predictions: DataFrame, n_resamples: int = 1000, level: float = 0.95, seed: int = 7
) -> DataFrame:
    """Return one row with ``n_scored``, ``rmse`` and the ``lower``/``upper`` confidence bounds.

    Each resample draws exactly ``n_scored`` errors with replacement. The errors are split into
    blocks; each task draws its block's share of every resample and returns only the sums.
    """
    squared_errors_df = predictions.selectExpr(
        "pow(rating - prediction, 2) AS square"
    ).dropna()
    numbered = number_rows(squared_errors_df, ["square"])
    n_rows = numbered.size
    block_size = max(1, min(_MAX_BLOCK_SIZE, ceil(n_rows / _MIN_BLOCKS)))
    resample_block = _make_resampler(n_rows, block_size, n_resamples, seed)
    # Blocks are small but CPU-heavy, so fix the partition count to prevent size-based coalescing.
    block_sums_df = (
        numbered.rows.withColumn("block", expr(f"position DIV {block_size}"))
        .repartition(get_shuffle_partitions(predictions.sparkSession), "block")
        .groupBy("block")
        .applyInArrow(resample_block, "resample bigint, total double")
    )
    scores_df = block_sums_df.groupBy("resample").agg(
        sqrt(F.sum("total") / max(n_rows, 1)).alias("score")
    )
    return scores_df.agg(
        percentile("score", (1 - level) / 2).alias("lower"),
        percentile("score", (1 + level) / 2).alias("upper"),
    ).select(
        lit(n_rows).cast("bigint").alias("n_scored"),
        numbered.rows.agg(sqrt(avg("square"))).scalar().alias("rmse"),
        "lower",
        "upper",
    )


def _make_resampler(n_rows: int, block_size: int, n_resamples: int, seed: int):
    def sample_draw_counts(block_id: int) -> np.ndarray:
        """Return the number of draws from this block for each resample.

        Bisects the block range down to one block, splitting the draws binomially at each step.
        Each split is seeded by its range, so all tasks get the same split without coordination.
        """
        draw_counts = np.full(n_resamples, n_rows)
        low, high = 0, ceil(n_rows / block_size)
        while high - low > 1:
            mid = (low + high) // 2
            rows_in_range = min(high * block_size, n_rows) - low * block_size
            rng = np.random.default_rng([seed, low, high])
            left_counts = rng.binomial(
                draw_counts, (mid - low) * block_size / rows_in_range
            )
            if block_id < mid:
                draw_counts, high = left_counts, mid
            else:
                draw_counts, low = draw_counts - left_counts, mid
        return draw_counts

    def resample_block(table: pa.Table) -> pa.Table:
        block_id = table["block"][0].as_py()
        squared_errors = np.sort(table["square"].to_numpy())
        rng = np.random.default_rng([seed, block_id, block_id + 1])
        totals = [
            rng.choice(squared_errors, count).sum()
            for count in sample_draw_counts(block_id)
        ]
        return pa.table({"resample": np.arange(n_resamples), "total": totals})

    return resample_block
