"""DuckDB SQL reference queries for the jobs in :mod:`stargauge.plans.comparison`."""

from stargauge.plans.common_sql import (
    COMPLETE_RATING_FILTER,
    ITEM_GENRES_CTE,
    build_genre_fit_ctes,
    build_genre_terms_ctes,
    rmse,
)

MODEL_LEADERBOARD = f"""
WITH {build_genre_fit_ctes()}, {build_genre_terms_ctes("test_ratings", "SELECT unnest([0.0, 1.0]) AS lam")},
plain AS (FROM terms WHERE lam = 0 AND rating - prediction IS NOT NULL),
shrunk AS (FROM terms WHERE lam = 1 AND rating - prediction IS NOT NULL)
SELECT 'Overall average' AS method, count(*) AS n_scored, {rmse("mu")} AS rmse FROM plain
UNION ALL SELECT 'Movie Effect Model', count(*), {rmse("mu + b_i")} FROM plain
UNION ALL SELECT 'Movie + User Effect Model', count(*), {rmse("mu + b_i + b_u")} FROM plain
UNION ALL SELECT 'Regularized Movie Effect Model', count(*), {rmse("mu + b_i_shrunk")} FROM plain
UNION ALL SELECT 'User Genre Bias Model', count(*), {rmse()} FROM plain
UNION ALL SELECT 'Regularized User Genre Bias Model', count(*), {rmse()} FROM shrunk
"""

_RUNS_CTES = """lined_up AS (
    SELECT * FROM (FROM model_runs, test_ratings)
    LEFT JOIN (SELECT DISTINCT * FROM run_predictions WHERE isfinite(prediction))
    USING (run_id, row_id)
),
latest AS (
    SELECT method, run_id FROM model_runs
    QUALIFY row_number() OVER (PARTITION BY method ORDER BY finished_at DESC, run_id DESC) = 1
)"""

_SCORES_CTES = f"""{_RUNS_CTES},
scores AS (
    SELECT run_id, model_runs.method, model_runs.lam, count(rating) AS n_rows,
           count(rating) - count(rating - prediction) AS n_missing,
           if(n_missing = 0, {rmse()}, NULL) AS rmse
    FROM model_runs LEFT JOIN lined_up USING (run_id)
    GROUP BY run_id, model_runs.method, model_runs.lam
)"""

SCORE_RUNS = f"""
WITH {_SCORES_CTES},
contenders AS (FROM scores QUALIFY rmse <= min(rmse) OVER (PARTITION BY method) + 1e-10),
best AS (SELECT first(run_id ORDER BY lam NULLS LAST, run_id) FROM contenders GROUP BY method)
SELECT *, run_id IN (FROM best) AS is_best FROM scores
"""

RESULTS_UPSERT = f"""
WITH {_SCORES_CTES}
SELECT method, run_id, n_rows, n_missing, rmse FROM scores JOIN latest USING (method, run_id)
"""

PREDICTION_STORE = f"""
WITH {_RUNS_CTES}
SELECT method, row_id, run_id, user_id, item_id, rating, prediction
FROM lined_up JOIN latest USING (method, run_id)
"""

COMPARE_METHODS_PAIRED = f"""
WITH {_RUNS_CTES},
errors AS (
    SELECT method, row_id, abs(rating - prediction) AS error
    FROM lined_up JOIN latest USING (method, run_id) WHERE error IS NOT NULL
),
duels AS (
    SELECT a.method AS method_a, b.method AS method_b, a.error AS error_a, b.error AS error_b
    FROM errors AS a JOIN errors AS b USING (row_id)
),
pairs AS (
    SELECT a.method AS method_a, b.method AS method_b
    FROM latest AS a JOIN latest AS b ON a.method < b.method
)
SELECT method_a, method_b, count(error_a) AS n,
       sqrt(avg(error_a * error_a)) AS rmse_a, sqrt(avg(error_b * error_b)) AS rmse_b,
       count(*) FILTER (error_b - error_a > 1e-9) AS wins_a,
       count(*) FILTER (error_a - error_b > 1e-9) AS wins_b
FROM pairs LEFT JOIN duels USING (method_a, method_b) GROUP BY ALL
"""

BACKTEST_MODELS = f"""
WITH {ITEM_GENRES_CTE},
dated AS MATERIALIZED (
    SELECT *, year(make_timestamp(ts * 1000000))::INT AS year, row_number() OVER () AS row_id
    FROM ratings WHERE {COMPLETE_RATING_FILTER} AND ts BETWEEN 1 AND 4102444799
),
years AS (SELECT year, count(*) AS n_rows FROM dated GROUP BY year),
train AS (
    SELECT years.year, user_id, item_id, rating, avg(rating) OVER (PARTITION BY years.year) AS mu
    FROM years JOIN dated ON dated.year < years.year
),
item_fit AS (
    SELECT year, item_id, mu, avg(rating - mu) AS b_i, sum(rating - mu) / (count(*) + 1) AS shrunk
    FROM train GROUP BY ALL
),
deviations AS (
    SELECT *, rating - mu - b_i AS deviation FROM train JOIN item_fit USING (year, item_id, mu)
),
user_fit AS (SELECT year, user_id, avg(deviation) AS b_u FROM deviations GROUP BY ALL),
tastes AS (
    SELECT year, user_id, genre, count(*) AS n, sum(deviation - b_u) AS total
    FROM deviations JOIN user_fit USING (year, user_id) JOIN item_genres USING (item_id)
    GROUP BY ALL
),
terms AS (
    SELECT year, row_id, rating, mu, b_i, shrunk, b_u,
           avg(coalesce(total / n, 0)) AS b_g, avg(coalesce(total / (n + 1), 0)) AS b_g_shrunk
    FROM dated JOIN item_fit USING (year, item_id) JOIN user_fit USING (year, user_id)
    LEFT JOIN item_genres USING (item_id) LEFT JOIN tastes USING (year, user_id, genre)
    GROUP BY ALL
),
predicted AS (
    SELECT year, n_rows, rating,
           unnest(['Overall average', 'Movie Effect Model', 'Movie + User Effect Model',
                   'Regularized Movie Effect Model', 'User Genre Bias Model',
                   'Regularized User Genre Bias Model']) AS method,
           unnest([mu, mu + b_i, mu + b_i + b_u, mu + shrunk, mu + b_i + b_u + b_g,
                   mu + b_i + b_u + b_g_shrunk]) AS prediction
    FROM years LEFT JOIN terms USING (year)
)
SELECT year, method, (SELECT count(*) FROM dated WHERE dated.year < predicted.year) AS n_train,
       n_rows, count(rating) AS n_scored, {rmse()} AS rmse
FROM predicted GROUP BY year, method, n_rows
"""

EVALUATE_RECOMMENDATIONS = f"""
WITH {build_genre_fit_ctes()},
liked AS (
    SELECT user_id, item_id
    FROM test_ratings SEMI JOIN user_fit USING (user_id) SEMI JOIN item_fit USING (item_id)
    WHERE rating >= 4
    EXCEPT SELECT user_id, item_id FROM train
),
judges AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY ALL),
candidates AS (
    SELECT user_id, item_id FROM judges, item_fit EXCEPT SELECT user_id, item_id FROM train
),
{build_genre_terms_ctes("candidates", key="user_id, item_id")},
methods AS (SELECT unnest(['bias', 'genre', 'popular']) AS method),
scored AS (
    SELECT *, CASE method WHEN 'bias' THEN mu + b_i_shrunk WHEN 'genre' THEN prediction ELSE n_i END
              AS score
    FROM terms, methods
),
lists AS (
    SELECT method, user_id, item_id, n_i,
           row_number() OVER (PARTITION BY method, user_id ORDER BY round(score, 9) DESC, item_id)
           AS rank
    FROM scored QUALIFY rank <= 10
),
reach AS (
    SELECT method, count(DISTINCT item_id) AS n_items, avg(n_i) AS mean_support
    FROM methods LEFT JOIN lists USING (method) GROUP BY ALL
),
hits AS (
    SELECT method, user_id, count(*) AS n_hits, sum(1 / log2(rank + 1)) AS gain
    FROM lists JOIN liked USING (user_id, item_id) GROUP BY ALL
),
per_user AS (
    SELECT method, coalesce(n_hits, 0) AS n_hits, n_liked, coalesce(gain, 0) AS gain,
           list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(10, n_liked))]) AS ideal
    FROM (FROM methods, judges) LEFT JOIN hits USING (method, user_id)
)
SELECT method, count(n_liked) AS n_users, n_items, mean_support, avg(n_hits / 10) AS precision,
       avg(n_hits / n_liked) AS recall, avg(gain / ideal) AS ndcg
FROM reach LEFT JOIN per_user USING (method) GROUP BY ALL
"""
