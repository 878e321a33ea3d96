"""DuckDB reference queries for the :mod:`stargauge.plans.splits` jobs without random sampling."""

from stargauge.plans.common_sql import COMPLETE_RATING_FILTER

RATING_STRATA = f"""
WITH train AS (FROM ratings WHERE {COMPLETE_RATING_FILTER}),
breaks AS (
    SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS edge FROM train
),
strata AS (
    SELECT (row_number() OVER (ORDER BY edge) - 1)::INT AS stratum, edge AS lower,
           lead(edge, 1, edge) OVER (ORDER BY edge) AS upper
    FROM breaks QUALIFY stratum = 0 OR lower < upper
)
SELECT stratum, lower, upper, count(rating) AS n, (count(rating) + 9) // 10 AS n_holdout
FROM strata LEFT JOIN train ON rating <= upper AND (rating > lower OR stratum = 0) GROUP BY ALL
"""

_KNOWN_FLAGS_CTE = """marked AS (
    SELECT *,
           EXISTS (FROM ratings WHERE user_id IS NOT DISTINCT FROM test.user_id) AS user_known,
           EXISTS (FROM ratings WHERE item_id IS NOT DISTINCT FROM test.item_id) AS item_known
    FROM test_ratings AS test
)"""

KNOWN_TEST_ROWS = f"""
WITH {_KNOWN_FLAGS_CTE}
SELECT row_id, user_id, item_id, rating, ts FROM marked WHERE user_known AND item_known
"""

UNKNOWN_TEST_ROWS = f"""
WITH {_KNOWN_FLAGS_CTE}
SELECT row_id, user_id, item_id, rating, ts, item_known, user_known
FROM marked WHERE NOT (user_known AND item_known)
"""

REPAIR_SPLIT = f"""
WITH {_KNOWN_FLAGS_CTE}
SELECT if(user_known AND item_known, 'test', 'train') AS subset,
       row_id, user_id, item_id, rating, ts
FROM marked
UNION ALL SELECT 'train', NULL, user_id, item_id, rating, ts FROM ratings
"""

COLD_START_COVERAGE = f"""
WITH train AS (FROM ratings WHERE {COMPLETE_RATING_FILTER}),
users AS (SELECT user_id FROM train),
items AS (SELECT item_id FROM train),
classified AS (
    SELECT subset,
           CASE WHEN NOT ({COMPLETE_RATING_FILTER}) THEN 'incomplete'
                WHEN user_id IN (FROM users) AND item_id IN (FROM items) THEN 'known'
                WHEN item_id IN (FROM items) THEN 'new_user'
                WHEN user_id IN (FROM users) THEN 'new_item'
                ELSE 'new_both' END AS status
    FROM (SELECT 'test' AS subset, * FROM test_ratings
          UNION ALL SELECT 'validation', * FROM validation_ratings)
),
cells AS (
    SELECT subset, unnest(['known', 'new_user', 'new_item', 'new_both', 'incomplete']) AS status
    FROM (VALUES ('test'), ('validation')) AS subsets(subset)
)
SELECT subset, status, count(classified.status) AS n,
       n / nullif(sum(n) OVER (PARTITION BY subset), 0) AS share
FROM cells LEFT JOIN classified USING (subset, status) GROUP BY subset, status
"""
