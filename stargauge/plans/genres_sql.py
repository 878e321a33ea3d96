"""DuckDB reference queries for the jobs in :mod:`stargauge.plans.genres`."""

from stargauge.plans.common_sql import (
    COMPLETE_RATING_FILTER,
    ENRICHED_CTE,
    ITEM_GENRES_CTE,
    RATED_ITEMS_CTES,
)

ITEMS_PER_COMBINATION = f"""
WITH {RATED_ITEMS_CTES} SELECT genres, count(*) AS n FROM rated_items GROUP BY genres
"""

TOP_COMBINATIONS = f"""
SELECT *, (rank() OVER (ORDER BY n DESC))::INT AS rank
FROM ({ITEMS_PER_COMBINATION}) QUALIFY rank <= 30 ORDER BY n DESC, genres NULLS FIRST
"""

EXACT_GENRE_COUNTS = f"""
WITH {ENRICHED_CTE}
SELECT genres, count(*) AS n FROM enriched
WHERE genres IN ('Drama', 'Comedy', 'Thriller', 'Romance') GROUP BY ALL
"""

GENRE_RATING_COUNTS = f"""
WITH {ENRICHED_CTE}
SELECT pattern, (SELECT count(*) FROM enriched WHERE contains(genres, pattern)) AS n
FROM (VALUES ('Drama'), ('Comedy'), ('Thriller'), ('Romance')) AS wanted(pattern)
"""

RATINGS_MATCHING = (
    f"WITH {ENRICHED_CTE} SELECT * FROM enriched WHERE regexp_matches(genres, 'Drama')"
)

USER_COMBINATION_COUNTS = f"""
WITH {ENRICHED_CTE}
SELECT user_id, genres, count(*) AS n FROM enriched
WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
"""

GENRE_VOCABULARY = f"""
WITH {ITEM_GENRES_CTE}
SELECT genre, (row_number() OVER (ORDER BY genre))::INT AS position, count(*) AS n_items
FROM item_genres SEMI JOIN ratings USING (item_id) GROUP BY genre
"""

GENRE_MULTI_HOT = f"""
WITH {RATED_ITEMS_CTES}, {ITEM_GENRES_CTE},
vocabulary AS (SELECT coalesce(list(genre ORDER BY genre), []) AS words FROM ({GENRE_VOCABULARY})),
tagged AS (
    SELECT item_id, list(genre) AS own, count(genre)::INT AS n_genres
    FROM rated_items LEFT JOIN item_genres USING (item_id) GROUP BY item_id
)
SELECT item_id, [list_contains(own, word)::INT FOR word IN words] AS flags, n_genres
FROM tagged, vocabulary
"""

USER_GENRE_COUNTS = f"""
WITH {ITEM_GENRES_CTE}
SELECT user_id, genre, count(*) AS n
FROM ratings JOIN item_genres USING (item_id) WHERE user_id IS NOT NULL GROUP BY ALL
"""

GENRE_RATING_SUMMARY = f"""
WITH {ITEM_GENRES_CTE}
SELECT genre, count(*) AS n, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating, avg((rating = floor(rating))::INT) AS whole_star_share
FROM ratings JOIN item_genres USING (item_id) WHERE {COMPLETE_RATING_FILTER} GROUP BY ALL
"""

MOST_RATED_PER_GENRE = f"""
WITH {RATED_ITEMS_CTES}, {ITEM_GENRES_CTE}
SELECT genre, item_id, (rank() OVER (PARTITION BY genre ORDER BY n DESC))::INT AS rank, title, n
FROM rated_items JOIN item_genres USING (item_id) QUALIFY rank <= 5
"""
