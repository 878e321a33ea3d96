"""Common table expressions (CTEs) and SQL fragments shared by the reference queries."""

COMPLETE_RATING_FILTER = (
    "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"
)

ENRICHED_CTE = """enriched AS (
    SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (item_id)
)"""

RATED_ITEMS_CTES = f"""{ENRICHED_CTE},
rated_items AS (
    SELECT item_id, title, genres, count(*) AS n
    FROM enriched WHERE item_id IS NOT NULL GROUP BY ALL
)"""

ITEM_GENRES_CTE = """item_genres AS (
    SELECT DISTINCT item_id, genre
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre NOT IN ('', '(no genres listed)')
)"""

EVENTS_CTE = "feed AS (SELECT DISTINCT * FROM rating_events)"

LAMBDA_GRID = "SELECT step / 4 AS lam FROM range(21) AS steps(step)"

DEVELOPMENT_RATINGS = (
    "(FROM ratings UNION ALL SELECT user_id, item_id, rating, ts FROM test_ratings)"
)


def build_bias_fit_ctes(source: str = "ratings") -> str:
    """Build the CTEs that fit the bias model on ``source``.

    Defines ``train`` (with the global mean ``mu``), ``item_fit``, ``user_fit`` and ``residuals``.
    """
    return f"""train AS (
    SELECT user_id, item_id, rating, ts, avg(rating) OVER () AS mu FROM {source} WHERE {COMPLETE_RATING_FILTER}
),
item_fit AS (
    SELECT item_id, mu, count(*) AS n_i, avg(rating - mu) AS b_i,
           sum(rating - mu) / (count(*) + 1) AS b_i_shrunk
    FROM train GROUP BY ALL
),
user_fit AS (
    SELECT user_id, count(*) AS n_u, avg(rating - mu - b_i) AS b_u
    FROM train JOIN item_fit USING (item_id, mu) GROUP BY ALL
),
residuals AS (
    SELECT user_id, item_id, rating, ts, rating - mu - b_i - b_u AS residual
    FROM train JOIN item_fit USING (item_id, mu) JOIN user_fit USING (user_id)
)"""


def build_genre_fit_ctes(source: str = "ratings") -> str:
    """Build the CTEs that fit the genre model on ``source``.

    Extends :func:`build_bias_fit_ctes` with ``item_genres`` and ``tastes``, which holds the
    residual sums per user and genre.
    """
    return f"""{build_bias_fit_ctes(source)}, {ITEM_GENRES_CTE},
tastes AS (
    SELECT user_id, genre, count(*) AS n, sum(residual) AS residual_sum
    FROM residuals JOIN item_genres USING (item_id) GROUP BY ALL
)"""


def build_genre_terms_ctes(
    table: str, lambda_query: str = "SELECT 1.0 AS lam", key: str = "row_id"
) -> str:
    """Build the CTEs that add all four model terms and a prediction to the rows of ``table``.

    The resulting ``terms`` CTE has one row per input row and ``lam`` value. These CTEs must follow
    those from :func:`build_genre_fit_ctes`.
    """
    return f"""lams AS ({lambda_query}),
genre_effects AS (
    SELECT {key}, lam, avg(coalesce(residual_sum / (n + lam), 0)) AS b_g
    FROM {table} LEFT JOIN item_genres USING (item_id) LEFT JOIN tastes USING (user_id, genre), lams
    GROUP BY ALL
),
terms AS (
    SELECT *, mu + b_i + b_u + b_g AS prediction
    FROM {table} JOIN genre_effects USING ({key})
    LEFT JOIN item_fit USING (item_id) LEFT JOIN user_fit USING (user_id)
)"""


def rmse(prediction_expr: str = "prediction") -> str:
    """Return SQL for the root mean squared error of ``prediction_expr`` against ``rating``."""
    return f"sqrt(avg(pow(rating - ({prediction_expr}), 2)))"


# Requires a preceding ``curve`` CTE with the columns ``lam`` and ``rmse``.
FLAG_BEST_LAMBDA = """SELECT *, lam IS NOT DISTINCT FROM (
    SELECT min(lam) FROM curve WHERE rmse <= (SELECT min(rmse) FROM curve) + 1e-10
) AS is_best FROM curve"""
