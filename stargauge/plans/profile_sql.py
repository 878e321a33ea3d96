"""DuckDB reference queries for the jobs in :mod:`stargauge.plans.profile`."""

from stargauge.plans.common_sql import ENRICHED_CTE, ITEM_GENRES_CTE, RATED_ITEMS_CTES

# Wrap each column in a list so that count(DISTINCT ...) counts null as one value.
_DISTINCT_COUNTS = """
    count(DISTINCT [user_id]) AS n_users, count(DISTINCT [item_id]) AS n_items,
    count(DISTINCT [title]) AS n_titles, count(DISTINCT [genres]) AS n_combinations"""

_NULL_COUNTS = """
    count(*) - count(user_id) AS null_user_id, count(*) - count(item_id) AS null_item_id,
    count(*) - count(rating) AS null_rating, count(*) - count(ts) AS null_ts,
    count(*) - count(title) AS null_title, count(*) - count(genres) AS null_genres"""

TABLE_SHAPE = "SELECT count(*) AS n_rows, 6 AS n_columns FROM ratings"

DISTINCT_COUNTS = f"WITH {ENRICHED_CTE} SELECT {_DISTINCT_COUNTS} FROM enriched"

NULL_AUDIT = f"WITH {ENRICHED_CTE} SELECT {_NULL_COUNTS} FROM enriched"

ITEM_CATALOG = f"WITH {RATED_ITEMS_CTES} SELECT * FROM rated_items"

MOST_RATED_ITEM = (
    f"WITH {RATED_ITEMS_CTES} SELECT * FROM rated_items QUALIFY n = max(n) OVER ()"
)

DUPLICATE_TITLES = """
SELECT item_id, title, count(*) OVER (PARTITION BY title) AS n_ids FROM movies QUALIFY n_ids > 1
"""

DUPLICATE_TITLE_REPORT = f"""
WITH {RATED_ITEMS_CTES}
SELECT item_id, title, genres, count(*) OVER (PARTITION BY title) AS n_ids, n
FROM rated_items QUALIFY n_ids > 1
"""

EXPLORE_DATASET = f"""
WITH {ENRICHED_CTE}
SELECT count(*) AS n_rows, {_DISTINCT_COUNTS},
       (SELECT count(*) FROM ({DUPLICATE_TITLE_REPORT})) AS n_shared_title_items, {_NULL_COUNTS}
FROM enriched
"""

RATING_VALUE_COUNTS = """
SELECT stars::DOUBLE AS rating, (SELECT count(*) FROM ratings WHERE rating = stars) AS n
FROM (VALUES (0), (3)) AS wanted(stars)
"""

TOP_RATING_VALUES = """
SELECT rating, count(*) AS n, (rank() OVER (ORDER BY n DESC))::INT AS rank
FROM ratings GROUP BY rating QUALIFY rank <= 5
"""

RATING_FRACTION_COUNTS = """
SELECT rating - floor(rating) AS fraction, count(*) AS n FROM ratings GROUP BY ALL
"""

DESCRIPTIVE_REPORT = f"""
WITH {ENRICHED_CTE}
SELECT question, value, item_id, title, genres, n FROM (
    SELECT 'rows' AS question, count(*) AS n FROM enriched
    UNION ALL BY NAME SELECT 'columns' AS question, 6 AS n
    UNION ALL BY NAME SELECT 'users' AS question, count(DISTINCT [user_id]) AS n FROM enriched
    UNION ALL BY NAME SELECT 'items' AS question, count(DISTINCT [item_id]) AS n FROM enriched
    UNION ALL BY NAME
    SELECT 'rating_equals' AS question, rating AS value, n FROM ({RATING_VALUE_COUNTS})
    UNION ALL BY NAME
    SELECT 'genre_match' AS question, genre AS genres,
           (SELECT count(*) FROM enriched WHERE contains(enriched.genres, genre)) AS n
    FROM (VALUES ('Drama'), ('Comedy'), ('Thriller'), ('Romance')) AS wanted(genre)
    UNION ALL BY NAME
    SELECT 'most_rated' AS question, item_id, title, genres, count(*) AS n
    FROM enriched GROUP BY item_id, title, genres QUALIFY n = max(n) OVER ()
    UNION ALL BY NAME SELECT 'top_rating' AS question, rating AS value, n FROM ({TOP_RATING_VALUES})
    UNION ALL BY NAME
    SELECT 'fraction' AS question, fraction AS value, n FROM ({RATING_FRACTION_COUNTS})
)
"""

ACTIVITY_HISTOGRAMS = f"""
WITH {ENRICHED_CTE}, {ITEM_GENRES_CTE},
pairs AS (FROM enriched WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
counts AS (
    SELECT 'item' AS chart, count(*) AS n FROM pairs GROUP BY item_id
    UNION ALL SELECT 'user', count(*) FROM pairs GROUP BY user_id
    UNION ALL SELECT 'combination', count(DISTINCT item_id) FROM pairs GROUP BY genres
    UNION ALL SELECT 'user_combination', count(*) FROM pairs GROUP BY user_id, genres
    UNION ALL SELECT 'user_genre', count(*)
    FROM pairs JOIN item_genres USING (item_id) GROUP BY user_id, genre
),
binned AS (
    SELECT chart, min(n) OVER (PARTITION BY chart) AS lo, max(n) OVER (PARTITION BY chart) AS hi,
           if(lo = hi, 0, least(29, floor(30 * ln(n / lo) / ln(hi / lo) + 1e-9)))::INT AS bin
    FROM counts
)
SELECT chart, bin, lo * pow(hi / lo, bin / 30) AS lower, lo * pow(hi / lo, (bin + 1) / 30) AS upper,
       count(*) AS frequency
FROM binned GROUP BY ALL
"""

INCOMPLETE_RATINGS = f"""
WITH {ENRICHED_CTE}
SELECT *, concat_ws(',',
    if(user_id IS NULL, 'user_id', NULL), if(item_id IS NULL, 'item_id', NULL),
    if(rating IS NULL, 'rating', NULL), if(ts IS NULL, 'ts', NULL),
    if(title IS NULL, 'title', NULL), if(genres IS NULL, 'genres', NULL)) AS missing
FROM enriched WHERE missing != ''
"""

REPEATED_RATING_PAIRS = """
SELECT user_id, item_id, count(*) AS n, count(DISTINCT (rating, ts)) AS n_versions,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL HAVING n > 1
"""

RATINGS_PER_USER = """
SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM ratings WHERE user_id IS NOT NULL GROUP BY ALL
"""

RATINGS_PER_ITEM = """
SELECT item_id, count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM ratings WHERE item_id IS NOT NULL GROUP BY ALL
"""
