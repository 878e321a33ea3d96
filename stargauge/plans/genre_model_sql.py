"""DuckDB SQL reference queries for the jobs in :mod:`stargauge.plans.genre_model`."""

from stargauge.plans.common_sql import (
    DEVELOPMENT_RATINGS,
    LAMBDA_GRID,
    FLAG_BEST_LAMBDA,
    build_genre_fit_ctes,
    build_genre_terms_ctes,
    rmse,
)

_FIT_CTES = build_genre_fit_ctes()
_TEST_TERMS_CTES = f"{_FIT_CTES}, {build_genre_terms_ctes('test_ratings')}"

USER_GENRE_EFFECTS = (
    f"WITH {_FIT_CTES} SELECT *, residual_sum / (n + 1) AS effect FROM tastes"
)

PREDICT_GENRE_BIAS = f"""
WITH {_FIT_CTES}, {build_genre_terms_ctes("test_ratings", "SELECT 0.0 AS lam")}
SELECT row_id, user_id, item_id, prediction FROM terms
"""

PREDICT_REGULARIZED_GENRE_BIAS = f"""
WITH {_TEST_TERMS_CTES} SELECT row_id, user_id, item_id, prediction FROM terms
"""

EXPLAIN_PREDICTIONS = f"""
WITH {_TEST_TERMS_CTES}
SELECT row_id, user_id, item_id, (SELECT avg(rating) FROM train) AS mu, b_i, b_u, b_g FROM terms
"""

SCORE_WITH_SAVED_MODEL = f"""
WITH {_FIT_CTES}, {build_genre_terms_ctes("validation_ratings")}
SELECT row_id,
       (SELECT avg(rating) FROM train) + coalesce(b_i, 0) + coalesce(b_u, 0) + b_g AS prediction,
       b_i IS NULL OR b_u IS NULL AS is_cold
FROM terms
"""

ERROR_BY_GENRE = f"""
WITH {_TEST_TERMS_CTES}
SELECT genre, count(*) AS n_scored, {rmse("mu + b_i + b_u")} AS rmse_bias, {rmse()} AS rmse_genre
FROM terms JOIN item_genres USING (item_id) WHERE rating - prediction IS NOT NULL GROUP BY ALL
"""

TUNE_GENRE_LAMBDA = f"""
WITH {_FIT_CTES}, {build_genre_terms_ctes("test_ratings", LAMBDA_GRID)},
curve AS (
    SELECT lam, count(rating - prediction) AS n_scored, {rmse()} AS rmse
    FROM lams LEFT JOIN terms USING (lam) GROUP BY lam
)
{FLAG_BEST_LAMBDA}
"""

_BEST_LAMBDA = (
    f"SELECT lam FROM ({TUNE_GENRE_LAMBDA}) ORDER BY is_best DESC, lam LIMIT 1"
)
_VALIDATION_TERMS_CTES = f"{build_genre_fit_ctes(DEVELOPMENT_RATINGS)}, {build_genre_terms_ctes('validation_ratings', _BEST_LAMBDA)}"

FINAL_VALIDATION = f"""
WITH {_VALIDATION_TERMS_CTES}
SELECT (FROM lams) AS lam, count(rating - prediction) AS n_scored, {rmse()} AS rmse,
       rmse < 0.8649 AS meets_target
FROM terms
"""

WORST_ERROR_USER_HISTORY = f"""
WITH {_VALIDATION_TERMS_CTES},
worst AS (
    SELECT row_id, user_id, rating - prediction AS error
    FROM terms QUALIFY error >= max(error) OVER () - 1e-9
)
SELECT row_id, error, user_id, item_id, rating, ts, title, genres
FROM worst JOIN train USING (user_id) LEFT JOIN movies USING (item_id)
"""
