"""Log-scale histograms that show the skew in rating counts."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode_outer, lit

from stargauge.functions.genres import genre_list
from stargauge.functions.ratings import has_ids
from stargauge.operators.catalog import count_by, count_ratings_by_item
from stargauge.operators.genres import count_user_combinations
from stargauge.operators.lookup import HotKeyProfile
from stargauge.sources.scratch import materialize

# Prevents floating-point error from putting a count exactly on a bin edge into the lower bin.
_EDGE_TOLERANCE = 1e-9


def compute_log_histograms(
    counts_by_chart: Mapping[str, DataFrame], bins: int = 30
) -> DataFrame:
    """Bucket each chart's positive counts ``n`` into log-spaced bins between their min and max.

    Returns the non-empty bins with their edges in count units. Equal counts are aggregated first;
    counts that sum to N have fewer than ``sqrt(2 * N)`` distinct values, which bounds the size of
    each window partition.
    """
    counts = reduce(
        DataFrame.unionByName,
        (
            df.select(lit(name).alias("chart"), "n")
            for name, df in counts_by_chart.items()
        ),
    )
    frequencies = (
        counts.filter("n > 0").groupBy("chart", "n").agg(count("*").alias("frequency"))
    )
    with_bounds = frequencies.selectExpr(
        "*",
        "min(n) OVER (PARTITION BY chart) AS lo",
        "max(n) OVER (PARTITION BY chart) AS hi",
    )
    bin_expr = f"floor({bins} * ln(n / lo) / ln(hi / lo) + {_EDGE_TOLERANCE}D)"
    return (
        with_bounds.selectExpr(
            "*", f"int(if(lo = hi, 0, least({bins - 1}, {bin_expr}))) AS bin"
        )
        .groupBy("chart", "bin", "lo", "hi")
        .agg(F.sum("frequency").alias("frequency"))
        .selectExpr(
            "chart",
            "bin",
            f"lo * pow(hi / lo, bin / {bins}) AS lower",
            f"lo * pow(hi / lo, (bin + 1) / {bins}) AS upper",
            "frequency",
        )
    )


def compute_activity_counts(
    ratings: DataFrame, movies: DataFrame
) -> dict[str, DataFrame]:
    """Return five count tables that show how much data supports each type of effect."""
    valid_ratings = ratings.filter(has_ids())
    item_counts = materialize(
        count_ratings_by_item(valid_ratings, movies).select("genres", "n")
    )
    count_per_user = partial(
        count_user_combinations,
        valid_ratings,
        movies,
        census=HotKeyProfile(valid_ratings),
    )
    total = F.sum("n").alias("n")

    def sum_by_genre(counts: DataFrame) -> DataFrame:
        # A plain explode would push a filter down into the scan and prevent shuffle reuse.
        exploded = counts.withColumn("genre", explode_outer(genre_list())).dropna()
        return exploded.groupBy("user_id", "genre").agg(total)

    return {
        "item": item_counts,
        "user": count_per_user(lambda counts: counts.groupBy("user_id").agg(total)),
        "combination": count_by(item_counts, "genres"),
        "user_combination": count_per_user(),
        "user_genre": count_per_user(sum_by_genre),
    }
