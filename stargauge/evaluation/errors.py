"""Model scoring and error analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr

from stargauge.functions.metrics import TARGET_RMSE, finite_or_null, rmse
from stargauge.functions.ratings import is_complete
from stargauge.models.bias import BiasModel, bias_prediction, shrunk_item_mean
from stargauge.models.genre import GenreModel, genre_prediction
from stargauge.operators.lookup import HotKeyProfile, is_broadcastable, lookup
from stargauge.operators.splitting import assign_folds
from stargauge.sources.scratch import materialize

# Errors within this tolerance are treated as ties.
ERROR_TOLERANCE = 1e-9


def score(predictions: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, ``n_missing`` and ``rmse``.

    ``n_rows`` counts rows with a rating, and ``n_missing`` those that lack a finite prediction.
    The RMSE is null if any prediction is missing, so skipping hard rows cannot improve the score.
    """
    rated_df = predictions.filter("rating IS NOT NULL").withColumn(
        "prediction", finite_or_null("prediction")
    )
    metrics_df = rated_df.agg(
        count("*").alias("n_rows"),
        expr("count_if(prediction IS NULL) AS n_missing"),
        rmse().alias("rmse"),
    )
    return metrics_df.withColumn("rmse", expr("if(n_missing = 0, rmse, NULL)"))


def add_meets_target(scores: DataFrame, target: float = TARGET_RMSE) -> DataFrame:
    """Add a ``meets_target`` column indicating whether ``rmse`` is below the target."""
    return scores.withColumn("meets_target", col("rmse") < target)


def out_of_fold_predictions(
    ratings: DataFrame, n_folds: int = 5, seed: int = 7
) -> DataFrame:
    """Add a ``fold`` and an out-of-fold bias model ``prediction`` to each complete rating.

    All folds are fitted together, with one effect column per fold for each item and user.
    This needs only the shuffles of a single fit and does not replicate rows.
    """
    folds_df = assign_folds(ratings.filter(is_complete()), n_folds, seed)
    key_profile = HotKeyProfile(folds_df)

    def fit_fold_means(
        train_df: DataFrame, key: str, prefix: str, value_template: str
    ) -> DataFrame:
        mean_cols = (
            expr(
                f"avg({value_template.format(fold)}) FILTER (WHERE fold != {fold}) AS {prefix}_{fold}"
            )
            for fold in range(n_folds)
        )
        return materialize(train_df.groupBy(key).agg(count("*").alias("n"), *mean_cols))

    def build_fold_case_expr(prefix: str) -> str:
        return f"CASE fold {' '.join(f'WHEN {fold} THEN {prefix}_{fold}' for fold in range(n_folds))} END"

    item_stats_df = fit_fold_means(folds_df, "item_id", "item_mean", "rating")
    n_rows = item_stats_df.agg(F.sum("n")).first()[0] or 0
    key_profile.use_counts(["item_id"], item_stats_df, n_rows)
    item_means_df = item_stats_df.drop("n")
    joined_df = lookup(folds_df, item_means_df, "item_id", census=key_profile)
    # The join result is read twice. Only a broadcast join is cheaper to recompute than to store.
    if not is_broadcastable(item_means_df):
        joined_df = materialize(joined_df)
    user_stats_df = fit_fold_means(joined_df, "user_id", "b_u", "rating - item_mean_{}")
    key_profile.use_counts(["user_id"], user_stats_df, n_rows)
    item_mean = expr(build_fold_case_expr("item_mean")).alias("item_mean")
    oof_means_df = joined_df.select(*folds_df.columns, item_mean)
    return lookup(
        oof_means_df, user_stats_df.drop("n"), "user_id", census=key_profile
    ).select(
        *folds_df.columns,
        expr(f"item_mean + {build_fold_case_expr('b_u')} AS prediction"),
    )


def compute_rmse_by_support(
    model: BiasModel, test_df: DataFrame, lam: float = 1.0
) -> DataFrame:
    """The plain and the shrunken item model's RMSE, by power of two of the item's ratings."""
    scorable_df = model.attach(test_df.filter(is_complete())).filter(
        "n_i IS NOT NULL AND n_u IS NOT NULL"
    )
    # Use the bit length because it is exact; a floating-point log can round just below an integer.
    support_bucket = expr("shiftleft(1L, length(bin(n_i)) - 1)").alias("min_support")
    return (
        model.item_model.with_mu(scorable_df)
        .groupBy(support_bucket)
        .agg(
            count("*").alias("n_scored"),
            count_distinct("item_id").alias("n_items"),
            rmse("item_mean").alias("rmse_plain"),
            rmse(shrunk_item_mean(lam)).alias("rmse_shrunk"),
        )
    )


def compute_rmse_by_genre(
    model: GenreModel, test_df: DataFrame, lam: float = 1.0
) -> DataFrame:
    """Compute bias and genre model RMSE per genre. A row counts toward each of its genres."""
    predictions = model.attach_scorable(test_df).select(
        "genre_list",
        "rating",
        bias_prediction().alias("baseline"),
        genre_prediction(lam).alias("prediction"),
    )
    return (
        predictions.withColumn("genre", explode("genre_list"))
        .groupBy("genre")
        .agg(
            count("*").alias("n_scored"),
            rmse("baseline").alias("rmse_bias"),
            rmse().alias("rmse_genre"),
        )
    )


def get_most_underestimated(predictions: DataFrame) -> DataFrame:
    """Return the rows with the largest signed ``error = rating - prediction``, including ties."""
    errors_df = materialize(
        predictions.withColumn("error", expr("rating - prediction"))
    )
    max_error = errors_df.agg(F.max("error")).scalar()
    return errors_df.filter(col("error") >= max_error - ERROR_TOLERANCE)
