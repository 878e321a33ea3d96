"""DuckDB SQL reference queries for the jobs in :mod:`stargauge.plans.bias_model`."""

from stargauge.plans.common_sql import (
    COMPLETE_RATING_FILTER,
    LAMBDA_GRID,
    FLAG_BEST_LAMBDA,
    build_bias_fit_ctes,
    rmse,
)

_FIT_CTES = build_bias_fit_ctes()

_SCORED_CTE = """scored AS (
    FROM test_ratings JOIN item_fit USING (item_id) JOIN user_fit USING (user_id)
    WHERE rating IS NOT NULL
)"""


def _build_prediction_query(prediction_expr: str) -> str:
    return f"""
WITH {_FIT_CTES}
SELECT row_id, user_id, item_id, {prediction_expr} AS prediction
FROM test_ratings LEFT JOIN item_fit USING (item_id) LEFT JOIN user_fit USING (user_id)
"""


def _build_alternating_step_ctes(step: int) -> str:
    agg_exprs = (
        "count(*) AS n, sum(rating - mu - other.effect) / (count(*) + 1) AS effect"
    )
    return f"""items_{step} AS MATERIALIZED (
    SELECT item_id, {agg_exprs} FROM train JOIN users_{step - 1} AS other USING (user_id) GROUP BY ALL
),
users_{step} AS MATERIALIZED (
    SELECT user_id, {agg_exprs} FROM train JOIN items_{step} AS other USING (item_id) GROUP BY ALL
)"""


GLOBAL_MEAN = f"SELECT count(*) AS n, avg(rating) AS mu FROM ratings WHERE {COMPLETE_RATING_FILTER}"

ITEM_EFFECTS = (
    f"WITH {_FIT_CTES} SELECT item_id, n_i AS n, mu, b_i, b_i_shrunk FROM item_fit"
)

USER_EFFECTS = f"WITH {_FIT_CTES} SELECT user_id, n_u AS n, b_u FROM user_fit"

BIAS_RESIDUALS = f"WITH {_FIT_CTES} SELECT * FROM residuals"

ALTERNATING_BIAS_EFFECTS = f"""
WITH {_FIT_CTES}, users_0 AS (SELECT user_id, 0 AS effect FROM user_fit),
{", ".join(_build_alternating_step_ctes(step) for step in range(1, 11))}
SELECT 'item' AS kind, item_id AS id, n, effect FROM items_10
UNION ALL SELECT 'user', user_id, n, effect FROM users_10
"""

PREDICT_GLOBAL_MEAN = _build_prediction_query("(SELECT avg(rating) FROM train)")

PREDICT_ITEM_BIAS = _build_prediction_query("mu + b_i")

PREDICT_REGULARIZED_ITEM_BIAS = _build_prediction_query("mu + b_i_shrunk")

PREDICT_ITEM_USER_BIAS = _build_prediction_query("mu + b_i + b_u")

PREDICT_ITEM_NEIGHBOURS = f"""
WITH {_FIT_CTES},
cells AS (SELECT user_id, item_id, avg(residual) AS r FROM residuals GROUP BY ALL),
weights AS (
    SELECT x.item_id, y.item_id AS other,
           (count(*) - 1) / (count(*) + 99) * sum(x.r * y.r)
               / sqrt(sum(x.r * x.r) * sum(y.r * y.r)) AS w
    FROM cells x JOIN cells y ON x.user_id = y.user_id AND x.item_id != y.item_id
    GROUP BY ALL HAVING least(sum(x.r * x.r), sum(y.r * y.r)) >= 1e-9
),
neighbours AS (
    SELECT row_id, w, r
    FROM test_ratings asked
    JOIN cells own ON own.user_id = asked.user_id
    JOIN weights ON weights.item_id = asked.item_id AND other = own.item_id
    WHERE round(w, 9) > 0
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY round(w, 9) DESC, other) <= 20
),
lifts AS (
    SELECT row_id, count(*) AS n, sum(w * r) / (sum(w) + 0.1) AS lift FROM neighbours GROUP BY ALL
)
SELECT row_id, user_id, item_id, mu + b_i + b_u AS baseline,
       coalesce(n, 0)::INTEGER AS n_neighbours, baseline + coalesce(lift, 0) AS prediction
FROM test_ratings
LEFT JOIN item_fit USING (item_id)
LEFT JOIN user_fit USING (user_id)
LEFT JOIN lifts USING (row_id)
"""

BEST_AND_WORST_ITEMS = f"""
WITH {_FIT_CTES},
scores AS (
    SELECT item_id, count(*) AS n, (sum(rating) + mu) / (count(*) + 1) AS score
    FROM train GROUP BY item_id, mu
),
ranked AS (
    SELECT 'best' AS side, *, rank() OVER (ORDER BY round(score, 9) DESC) AS place FROM scores
    UNION ALL SELECT 'worst', *, rank() OVER (ORDER BY round(score, 9)) FROM scores
)
SELECT side, item_id, place::INT AS rank, title, n, score
FROM ranked LEFT JOIN movies USING (item_id) WHERE place <= 10
"""

LEAVE_ONE_OUT_ITEM_LAMBDA = f"""
WITH {_FIT_CTES},
curve AS (
    SELECT lam,
           {rmse("mu + if(n_i = 1, 0, (n_i * b_i - (rating - mu)) / (n_i - 1 + lam))")} AS rmse
    FROM ({LAMBDA_GRID}) LEFT JOIN (FROM train JOIN item_fit USING (item_id, mu)) ON true
    GROUP BY lam
)
{FLAG_BEST_LAMBDA}
"""

ERROR_BY_SUPPORT = f"""
WITH {_FIT_CTES}, {_SCORED_CTE}
SELECT pow(2, floor(log2(n_i)))::BIGINT AS min_support, count(*) AS n_scored,
       count(DISTINCT item_id) AS n_items,
       {rmse("mu + b_i")} AS rmse_plain, {rmse("mu + b_i_shrunk")} AS rmse_shrunk
FROM scored GROUP BY ALL
"""

BIAS_MODEL_RMSE = f"""
WITH {_FIT_CTES}, {_SCORED_CTE}
SELECT count(*) AS n_rows, (SELECT count(rating) FROM test_ratings) - count(*) AS n_skipped,
       {rmse("mu + b_i + b_u")} AS rmse
FROM scored
"""
