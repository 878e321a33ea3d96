"""Training, prediction and evaluation jobs for the global mean, item and user bias models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stargauge.evaluation import errors, shrinkage
from stargauge.evaluation.intervals import rmse_interval
from stargauge.evaluation.scoreboard import Scoreboard
from stargauge.functions.metrics import rmse
from stargauge.functions.ratings import is_complete
from stargauge.models import recommend
from stargauge.models.bias import (
    BiasModel,
    ItemModel,
    MeanModel,
    fit_alternating_effects,
)
from stargauge.models.neighbours import NeighbourModel, NeighbourSettings
from stargauge.operators.ordering import top_k_with_ties
from stargauge.sources.scratch import allocate_output_folder, materialize
from stargauge.sources.tables import Tables
from stargauge.workflows.leaderboard import NEIGHBOURS


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of the complete training ratings."""
    complete_ratings = Tables(spark, data_dir)["ratings"].filter(is_complete())
    return complete_ratings.selectExpr("count(*) AS n", "avg(rating) AS mu")


def item_effects(spark: SparkSession, data_dir: str, *, lam: float = 1.0) -> DataFrame:
    """Fit each item's effect on ratings, with and without regularization."""
    return ItemModel.fit(Tables(spark, data_dir)["ratings"]).effects(lam)


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each user's rating bias after removing the item effects."""
    return BiasModel.fit(Tables(spark, data_dir)["ratings"]).users.withColumnRenamed(
        "n_u", "n"
    )


def bias_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual of each training rating, the input to the genre and factor models."""
    ratings = Tables(spark, data_dir)["ratings"]
    return BiasModel.fit(ratings).residuals(ratings)


def alternating_bias_effects(
    spark: SparkSession, data_dir: str, *, passes: int = 10, lam: float = 1.0
) -> DataFrame:
    """Refine shrunken item and user effects by fitting each against the other repeatedly."""
    return fit_alternating_effects(Tables(spark, data_dir)["ratings"], passes, lam)


def predict_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the global mean for every test row as a baseline."""
    tables = Tables(spark, data_dir)
    return MeanModel.fit(tables["ratings"]).predict(tables.pairs("test_ratings"))


def predict_item_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from the mean plus the item's effect."""
    return predict_regularized_item_bias(spark, data_dir, lam=0.0)


def predict_regularized_item_bias(
    spark: SparkSession, data_dir: str, *, lam: float = 1.0
) -> DataFrame:
    """Predict the test ratings with regularization that shrinks rarely rated items' effects."""
    tables = Tables(spark, data_dir)
    return ItemModel.fit(tables["ratings"]).predict(tables.pairs("test_ratings"), lam)


def predict_item_user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from the mean plus item and user effects."""
    tables = Tables(spark, data_dir)
    return BiasModel.fit(tables["ratings"]).predict(tables.pairs("test_ratings"))


def predict_item_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Predict the test ratings from the bias model plus the user's ratings of similar items.

    Writes the rows with both a rating and a prediction to ``output_dir`` and records their RMSE
    alongside other methods. ``settings`` accepts ``n_neighbours``, ``shrinkage`` and ``damping``.
    """
    tables = Tables(spark, data_dir)
    model = NeighbourModel.fit(tables["ratings"], NeighbourSettings(**settings))
    predictions = materialize(model.predict(tables["test_ratings"].drop("ts")))
    scoreboard = Scoreboard(
        spark, output_dir or allocate_output_folder(spark, "predict_item_neighbours")
    )
    scoreboard.record({NEIGHBOURS: predictions.dropna(subset=["rating", "prediction"])})
    return predictions.drop("rating")


def best_and_worst_items(
    spark: SparkSession, data_dir: str, *, k: int = 10, lam: float = 1.0
) -> DataFrame:
    """List the best and worst items by regularized mean, so rarely rated items do not dominate."""
    tables = Tables(spark, data_dir)
    # Round so that scores differing only by floating-point summation order rank as ties.
    stack_expr = (
        "stack(2, 'best', round(score, 9), 'worst', -round(score, 9)) AS (side, merit)"
    )
    scores = ItemModel.fit(tables["ratings"]).scores(lam).selectExpr("*", stack_expr)
    ranked_items = top_k_with_ties(scores, "merit", k, ["side"]).join(
        tables["movies"], "item_id", "left"
    )
    return ranked_items.select("side", "item_id", "rank", "title", "n", "score")


def recommend_by_bias(
    spark: SparkSession, data_dir: str, *, k: int = 10, lam: float = 1.0
) -> DataFrame:
    """Recommend each user's top ``k`` unrated items, ranked by regularized mean rating."""
    ratings = Tables(spark, data_dir)["ratings"]
    return recommend.by_item_score(ItemModel.fit(ratings), ratings, k, lam)


def tune_item_lambda(
    spark: SparkSession, data_dir: str, *, seed: int | None = 7
) -> DataFrame:
    """Tune item effect regularization by mean RMSE over ten bootstrap train/test pairs."""
    return shrinkage.bootstrap_item_curve(Tables(spark, data_dir)["ratings"], seed=seed)


def leave_one_out_item_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune item effect regularization by leave-one-out cross-validation within each item."""
    return shrinkage.leave_one_out_item_curve(Tables(spark, data_dir)["ratings"])


def cross_validate_bias_model(
    spark: SparkSession, data_dir: str, *, folds: int = 5, seed: int | None = 7
) -> DataFrame:
    """Compute an out-of-fold prediction for each rating with the item and user bias model."""
    return errors.out_of_fold_predictions(
        Tables(spark, data_dir)["ratings"], folds, seed
    )


def error_by_support(
    spark: SparkSession, data_dir: str, *, lam: float = 1.0
) -> DataFrame:
    """Compare item model test RMSE with and without regularization, by item rating count."""
    tables = Tables(spark, data_dir)
    return errors.compute_rmse_by_support(
        BiasModel.fit(tables["ratings"]), tables["test_ratings"], lam
    )


def bias_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias model's test RMSE and count rated rows skipped for unseen users or items."""
    return _predict_test_ratings(spark, data_dir).agg(
        expr("count(rating - prediction) AS n_rows"),
        expr("count(rating) - count(rating - prediction) AS n_skipped"),
        rmse().alias("rmse"),
    )


def bootstrap_rmse_interval(
    spark: SparkSession, data_dir: str, *, resamples: int = 1000, seed: int = 7
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the item and user bias model's test RMSE."""
    return rmse_interval(_predict_test_ratings(spark, data_dir), resamples, seed=seed)


def _predict_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return BiasModel.fit(tables["ratings"]).predict(tables["test_ratings"])
