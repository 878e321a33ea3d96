"""Training, prediction and evaluation jobs for the user-genre bias model."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from stargauge.evaluation import errors
from stargauge.evaluation.shrinkage import best_lambda, genre_curve
from stargauge.functions.ratings import is_complete
from stargauge.models import recommend
from stargauge.models.genre import GenreModel, genre_effect
from stargauge.operators.catalog import enrich_with_movies
from stargauge.operators.lookup import lookup
from stargauge.session import run_concurrently
from stargauge.sources.scratch import allocate_output_folder, materialize
from stargauge.sources.tables import RATING_COLUMNS, Tables, write_table


def user_genre_effects(
    spark: SparkSession, data_dir: str, *, lam: float = 1.0
) -> DataFrame:
    """Fit an effect for each user and genre from the residuals of the bias model."""
    return _fit_genre_model(Tables(spark, data_dir)).effects(lam)


def predict_genre_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings from the bias model plus unregularized user-genre effects."""
    return predict_regularized_genre_bias(spark, data_dir, lam=0.0)


def predict_regularized_genre_bias(
    spark: SparkSession, data_dir: str, *, lam: float = 1.0
) -> DataFrame:
    """Predict the test ratings from the bias model plus the user's shrunken genre tastes."""
    tables = Tables(spark, data_dir)
    return _fit_genre_model(tables).predict(tables.pairs("test_ratings"), lam)


def explain_predictions(
    spark: SparkSession, data_dir: str, *, lam: float = 1.0
) -> DataFrame:
    """Decompose each genre model test prediction into ``mu``, ``b_i``, ``b_u`` and ``b_g``."""
    tables = Tables(spark, data_dir)
    model = _fit_genre_model(tables)
    pairs = tables.pairs("test_ratings")
    return model.item_model.with_mu(model.attach(pairs)).select(
        *pairs.columns,
        "mu",
        expr("item_mean - mu AS b_i"),
        "b_u",
        genre_effect(lam).alias("b_g")
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lam: float = 1.0
) -> DataFrame:
    """Save and reload the genre model, then score a batch, including cold-start users and items."""
    output_dir = output_dir or allocate_output_folder(spark, "score_with_saved_model")
    tables = Tables(spark, data_dir)
    _fit_genre_model(tables).save(join(output_dir, "model"))

    model = GenreModel.load(spark, join(output_dir, "model"))
    scored = model.predict_with_fallback(tables.pairs("validation_ratings"), lam)
    return write_table(
        scored.select("row_id", "prediction", "is_cold"), join(output_dir, "scored")
    )


def recommend_by_genre(
    spark: SparkSession, data_dir: str, *, k: int = 10, lam: float = 1.0
) -> DataFrame:
    """Recommend each user's top ``k`` unrated items, ranked by the genre model's prediction."""
    tables = Tables(spark, data_dir)
    return recommend.by_genre_taste(_fit_genre_model(tables), tables["ratings"], k, lam)


def error_by_genre(
    spark: SparkSession, data_dir: str, *, lam: float = 1.0
) -> DataFrame:
    """Compare the test RMSE of the genre model and the item and user bias model, per genre."""
    tables = Tables(spark, data_dir)
    return errors.compute_rmse_by_genre(
        _fit_genre_model(tables), tables["test_ratings"], lam
    )


def tune_genre_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune genre effect regularization by RMSE on the test set."""
    tables = Tables(spark, data_dir)
    return genre_curve(_fit_genre_model(tables), tables["test_ratings"])


def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the genre model, refit on all development data, and evaluate once on validation data."""
    lam, predictions = _predict_validation_ratings(spark, data_dir)
    metrics = errors.score(predictions).select(
        lit(lam).alias("lam"), col("n_rows").alias("n_scored"), "rmse"
    )
    return errors.add_meets_target(metrics)


def worst_error_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the development ratings of the user with the final model's largest underprediction."""
    tables = Tables(spark, data_dir)
    _, predictions = _predict_validation_ratings(spark, data_dir)
    worst_errors = errors.get_most_underestimated(predictions).select(
        "user_id", "row_id", "error"
    )
    train_ratings = tables.development().filter(is_complete())
    history = lookup(train_ratings, materialize(worst_errors), "user_id", "inner")
    return enrich_with_movies(
        materialize(history.select("row_id", "error", *RATING_COLUMNS)),
        tables["movies"],
    )


def _fit_genre_model(tables: Tables) -> GenreModel:
    return GenreModel.fit(tables["ratings"], tables["movies"])


def _predict_validation_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[float, DataFrame]:
    """Return the tuned lambda and the refitted model's non-null validation predictions."""
    tables = Tables(spark, data_dir)
    lam, model = run_concurrently(
        spark,
        [
            lambda: best_lambda(tune_genre_lambda(spark, data_dir)),
            lambda: GenreModel.fit(tables.development(), tables["movies"]),
        ],
    )
    predictions = model.predict(tables["validation_ratings"].filter(is_complete()), lam)
    return lam, predictions.filter("prediction IS NOT NULL")
