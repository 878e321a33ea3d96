"""DuckDB SQL reference queries for :mod:`stargauge.plans.feed`, after all events are processed."""

from stargauge.plans.common_sql import (
    COMPLETE_RATING_FILTER,
    EVENTS_CTE,
    ITEM_GENRES_CTE,
    build_bias_fit_ctes,
    build_genre_fit_ctes,
    build_genre_terms_ctes,
    rmse,
)
from stargauge.plans.ingest_sql import PARSED_LINES_CTES

_IS_LATE = "floor(epoch(received_at))::BIGINT - 86400 > ts"
_DAY = "floor(ts / 86400)::BIGINT"
_RATINGS_WITH_EVENTS = "(FROM ratings UNION ALL BY NAME FROM feed)"

MERGE_RATING_EVENTS = f"""
WITH {EVENTS_CTE}
SELECT user_id, item_id, rating, ts, event_id FROM {_RATINGS_WITH_EVENTS} WHERE {COMPLETE_RATING_FILTER}
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC
) = 1
"""

REFRESH_BIAS_EFFECTS = f"""
WITH {EVENTS_CTE}, {build_bias_fit_ctes(_RATINGS_WITH_EVENTS)}
SELECT 'item' AS kind, item_id AS id, n_i AS n, mu, b_i AS effect FROM item_fit
UNION ALL SELECT 'user', user_id, n_u, (SELECT avg(rating) FROM train), b_u FROM user_fit
"""

STREAM_INGEST_RATINGS = f"""
WITH {PARSED_LINES_CTES} SELECT file_name, user_id, item_id, rating, ts FROM parsed WHERE is_valid
"""

STREAM_ENRICH_EVENTS = f"""
WITH {EVENTS_CTE}
SELECT event_id, user_id, item_id, rating, ts, title, genres, {_IS_LATE} AS is_late
FROM feed LEFT JOIN movies USING (item_id)
"""

STREAM_CURRENT_RATINGS = f"""
WITH {EVENTS_CTE}
SELECT user_id, item_id, rating, ts, event_id, count(*) OVER pair AS n_events
FROM feed WHERE {COMPLETE_RATING_FILTER}
WINDOW pair AS (PARTITION BY user_id, item_id)
QUALIFY row_number() OVER (pair ORDER BY ts DESC NULLS LAST, event_id DESC) = 1
"""

STREAM_ITEM_EFFECTS = f"""
WITH {EVENTS_CTE}, {build_bias_fit_ctes("feed")}
SELECT item_id, n_i AS n, mu + b_i AS mean_rating, mu, b_i_shrunk AS effect FROM item_fit
"""

STREAM_USER_GENRE_EFFECTS = f"""
WITH {EVENTS_CTE}, {ITEM_GENRES_CTE}, {build_bias_fit_ctes()}
SELECT user_id, genre, count(*) AS n,
       sum(rating - (SELECT avg(rating) FROM train) - coalesce(b_i, 0) - coalesce(b_u, 0))
           / (count(*) + 1) AS effect
FROM feed JOIN item_genres USING (item_id)
LEFT JOIN item_fit USING (item_id) LEFT JOIN user_fit USING (user_id)
WHERE {COMPLETE_RATING_FILTER} GROUP BY user_id, genre
"""

STREAM_SCORE_EVENTS = f"""
WITH {EVENTS_CTE}, {build_genre_fit_ctes()}, {build_genre_terms_ctes("feed", key="event_id")}
SELECT event_id, prediction FROM terms
"""

STREAM_DAILY_RMSE = f"""
WITH {EVENTS_CTE}, {build_bias_fit_ctes()}
SELECT {_DAY} AS day, count(*) AS n_events, count(b_i + b_u) AS n_scored,
       {rmse("mu + b_i + b_u")} AS rmse
FROM feed LEFT JOIN item_fit USING (item_id) LEFT JOIN user_fit USING (user_id)
WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_TOP_ITEMS = f"""
WITH {EVENTS_CTE},
counts AS (
    SELECT {_DAY} AS day, item_id, count(*) AS n
    FROM feed WHERE item_id IS NOT NULL AND NOT {_IS_LATE} GROUP BY ALL
)
SELECT day, item_id, (rank() OVER (PARTITION BY day ORDER BY n DESC))::INT AS rank, n, title
FROM counts LEFT JOIN movies USING (item_id) QUALIFY rank <= 5
"""
