"""Rating validation, deduplication and k-core filtering, with a reason for every rejected row."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from stargauge.functions.ratings import is_complete, is_on_scale
from stargauge.operators.lookup import HotKeyProfile, lookup
from stargauge.sources.scratch import Scratch, materialize
from stargauge.sources.tables import RATING_COLUMNS

_SIDES = ("user", "item")
_PAIR_KEYS = ["user_id", "item_id"]
# An id with at least this multiple of the minimum degree is unlikely to be pruned in a cascade.
_SAFE_MULTIPLE = 3


def with_status(ratings: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Return the rating columns of every row, plus the first ``status`` that applies.

    - ``incomplete``: the user, item or rating is null.
    - ``off_scale``: the rating is not one of the ten valid star values.
    - ``superseded``: another valid row for the same user and item has a later ``ts`` (null is
      oldest), or the same ``ts`` and a higher rating. Among exact duplicates, one row is retained.
    - ``sparse``: the row is outside the k-core of the remaining rows (see :func:`compute_k_core`).
    - ``kept``: all other rows. Cleaning is idempotent, so a second run keeps all of them.
    """
    invalid_reason = when(~is_complete(), "incomplete").when(
        ~is_on_scale(), "off_scale"
    )
    df = ratings.select(*RATING_COLUMNS)
    with Scratch(ratings.sparkSession) as scratch:
        flagged = scratch.keep(
            _flag_latest_records(df.filter(invalid_reason.isNull()), scratch)
        )
        core, sparse = _partition_by_k_core(
            flagged.filter("is_newest").drop("is_newest"), min_ratings, scratch
        )
        status_dfs = [
            df.withColumn("status", invalid_reason).dropna(subset="status"),
            flagged.filter("NOT is_newest").selectExpr(*RATING_COLUMNS, "'superseded'"),
            sparse.selectExpr("*", "'sparse'"),
            core.selectExpr("*", "'kept'"),
        ]
        return materialize(reduce(DataFrame.union, status_dfs))


def _flag_latest_records(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Flag the latest row per user-item pair, ranking hot keys per input partition first."""

    def flag_latest(subset_df: DataFrame, *keys: str) -> DataFrame:
        newest_first = Window.partitionBy(*keys).orderBy(desc("ts"), desc("rating"))
        is_newest = (row_number().over(newest_first) == 1).alias("is_newest")
        return subset_df.repartition(profile.n_tasks, *keys).select(
            *RATING_COLUMNS, is_newest
        )

    profile = HotKeyProfile(df)
    hot_key_hashes = list(profile.salts(_PAIR_KEYS))
    if not hot_key_hashes:
        return flag_latest(df, *_PAIR_KEYS)
    is_hot = xxhash64(*_PAIR_KEYS).isin(hot_key_hashes)
    hot_df = df.filter(is_hot).withColumn("origin", spark_partition_id())
    hot_df = scratch.keep(flag_latest(hot_df, *_PAIR_KEYS, "origin"))
    candidates = df.filter(~is_hot).union(hot_df.filter("is_newest").drop("is_newest"))
    return flag_latest(candidates, *_PAIR_KEYS).union(hot_df.filter("NOT is_newest"))


def compute_k_core(pairs: DataFrame, min_degree: int) -> DataFrame:
    """Return the largest subset in which every user and item has at least ``min_degree`` rows.

    Removing low-degree ids can push others below the threshold, in cascades of any length. These
    cascades are resolved on the fringe only: the rows of ids whose degree is near the threshold.
    Degrees are recomputed over the full table only after the fringe has converged.
    """
    with Scratch(pairs.sparkSession) as scratch:
        return materialize(_partition_by_k_core(pairs, min_degree, scratch)[0])


def _partition_by_k_core(
    pairs: DataFrame, min_degree: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split ``pairs`` into the k-core (see :func:`compute_k_core`) and the removed rows."""
    removed = pairs.limit(0)
    while True:
        degrees = _count_degrees(pairs, "user_id", "item_id")
        at_risk = scratch.keep(
            degrees.filter(col("count") < _SAFE_MULTIPLE * min_degree)
        )
        if at_risk.filter(col("count") < min_degree).isEmpty():
            return pairs, removed
        flagged, profile = pairs, HotKeyProfile(pairs)
        for side_index, side in enumerate(_SIDES):
            ids = at_risk.filter(col("side") == side_index)
            ids = ids.selectExpr(
                f"id AS {side}_id", f"count < {min_degree} AS {side}_is_thin"
            )
            flagged = lookup(flagged, ids, f"{side}_id", census=profile)
        flagged = scratch.keep(flagged)
        is_safe = expr("user_is_thin IS NULL AND item_is_thin IS NULL")
        is_low_degree = expr("(user_is_thin OR item_is_thin) IS TRUE")
        at_risk_exprs = (
            f"nvl2({side}_is_thin, {side}_id, NULL) AS {side}_at_risk"
            for side in _SIDES
        )
        fringe = flagged.filter(~is_safe & ~is_low_degree).selectExpr(
            "*", *at_risk_exprs
        )
        retained = _prune_fringe(fringe, min_degree, scratch).select(pairs.columns)
        pruned = fringe.select(pairs.columns).exceptAll(retained)
        removed = removed.union(
            flagged.filter(is_low_degree).select(pairs.columns)
        ).union(pruned)
        pairs = flagged.filter(is_safe).select(pairs.columns).union(retained)


def _prune_fringe(fringe: DataFrame, min_degree: int, scratch: Scratch) -> DataFrame:
    """Drop low-degree ids from the fringe until none remain.

    All rows of an at-risk id are in the fringe, so its degree can be computed from the fringe alone.
    """
    profile = HotKeyProfile(fringe)
    while True:
        degrees = _count_degrees(fringe, "user_at_risk", "item_at_risk")
        low_degree_ids = scratch.keep(degrees.filter(col("count") < min_degree))
        if low_degree_ids.isEmpty():
            return fringe
        fringe = scratch.keep(_drop_low_degree_ids(fringe, low_degree_ids, profile))


def _count_degrees(df: DataFrame, user_col: str, item_col: str) -> DataFrame:
    endpoints = df.selectExpr(
        f"posexplode(array({user_col}, {item_col})) AS (side, id)"
    )
    return endpoints.dropna().groupBy("side", "id").count()


def _ids(degrees: DataFrame, side: str) -> DataFrame:
    return degrees.filter(col("side") == _SIDES.index(side)).selectExpr(
        f"id AS {side}_id"
    )


def _drop_low_degree_ids(
    df: DataFrame, low_degree_ids: DataFrame, census: HotKeyProfile
) -> DataFrame:
    for side in _SIDES:
        df = lookup(
            df, _ids(low_degree_ids, side), f"{side}_id", "left_anti", census=census
        )
    return df
