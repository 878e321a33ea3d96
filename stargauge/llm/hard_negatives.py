"""Hard negative mining: build triplets whose negative scores almost as high as the positive."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stargauge.llm.angle_index import AngleIndex
from stargauge.llm.frames import workspace
from stargauge.sources.scratch import Scratch, materialize

# Upper bound on the absolute value of any score in the index.
_SCORE_SENTINEL = 2**62


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each anchor gets up to ``n_positives`` positives, each with up to ``n_negatives`` negatives that
    score between ``min_percent`` and ``max_percent`` percent of the positive's score.
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100

    def __post_init__(self) -> None:
        if not 0 <= self.min_percent <= self.max_percent < 200:
            raise ValueError(f"the percentages must ascend within 0..199 in {self}")


def mine_hard_negatives(
    index: AngleIndex,
    anchor_filter: Column | None = None,
    config: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Mine training triplets using exact search.

    The output columns are ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. A score is the integer inner product with the anchor. Rows are ranked by
    descending score, with ties going to the smaller id. Positives are the top-ranked other rows
    with the anchor's label. Each positive defines a score range, and its negatives are the
    top-ranked rows with a different label in that range. Rows whose angles rule out a score in
    range are pruned without being scored.

    ``anchor_filter`` selects anchors by ``vec_id`` or ``label``; by default every row is an anchor.
    Anchors are processed in batches to bound disk usage. Positives without negatives are omitted,
    and an empty index yields empty output. Duplicate rows count as positives of each other.
    """
    anchors = index.rows if anchor_filter is None else index.rows.filter(anchor_filter)
    n_batches = 1 + anchors.count() // index.layout.group_rows
    triplet_batches = []
    for batch_id in range(n_batches):
        with workspace(anchors.sparkSession) as scratch:
            anchor_batch = anchors.filter(
                pmod(xxhash64("position"), lit(n_batches)) == batch_id
            )
            triplet_batches.append(
                materialize(_build_triplets(index, anchor_batch, config, scratch))
            )
    return reduce(DataFrame.union, triplet_batches)


def _build_triplets(
    index: AngleIndex, anchors: DataFrame, config: MiningConfig, scratch: Scratch
) -> DataFrame:
    def percent_of_score(rounding_fn: str, percent: int) -> Column:
        return expr(
            f"bigint({rounding_fn}(CAST(score AS decimal(19, 0)) * {percent} * 0.01))"
        )

    unbounded_range = {
        "lows": array(lit(-_SCORE_SENTINEL)),
        "highs": array(lit(_SCORE_SENTINEL)),
    }
    top_positives = index.best_within(
        anchors.withColumns(unbounded_range), True, config.n_positives
    )
    score_bounds = {
        "low": percent_of_score("ceil", config.min_percent),
        "high": percent_of_score("floor", config.max_percent),
    }
    positives = (
        top_positives.withColumns(score_bounds)
        .filter("low <= high")
        .groupBy(col("seeker").alias("position"))
        .agg(collect_list(struct("vec_id", "score", "low", "high")).alias("positives"))
    )
    queries = scratch.keep(anchors.join(positives.hint("merge"), "position"))
    range_exprs = "positives.low AS lows", "positives.high AS highs"
    negatives = index.best_within(
        queries.selectExpr(*anchors.columns, *range_exprs), False, config.n_negatives
    )
    anchor_positives = queries.selectExpr(
        "position AS seeker", "vec_id AS anchor_id", "positives"
    )
    return negatives.join(anchor_positives.hint("merge"), "seeker").selectExpr(
        "anchor_id",
        "positives[int(window)].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[int(window)].score AS positive_score",
        "score AS negative_score",
    )
