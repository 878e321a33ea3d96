"""DuckDB reference queries for the jobs in :mod:`stargauge.plans.ingest`."""

from stargauge.plans.common_sql import ENRICHED_CTE

PARSED_LINES_CTES = r"""checked AS (
    SELECT file_name, string_split(line, '::') AS fields,
           regexp_full_match(line, '\d{1,18}::\d{1,18}::\d{1,18}(\.\d+)?::\d{1,18}') AS is_valid
    FROM rating_lines
),
parsed AS (
    SELECT *, try_cast(fields[1] AS BIGINT) AS user_id, try_cast(fields[2] AS BIGINT) AS item_id,
           try_cast(fields[3] AS DOUBLE) AS rating, try_cast(fields[4] AS BIGINT) AS ts
    FROM checked
)"""

READ_RATINGS = f"WITH {PARSED_LINES_CTES} SELECT user_id, item_id, rating, ts FROM parsed WHERE is_valid"

READ_MOVIES = r"""
SELECT CASE WHEN regexp_full_match(fields[1], '\d{1,18}') THEN fields[1]::BIGINT END AS item_id,
       coalesce(fields[2], '') AS title,
       coalesce(array_to_string(fields[3:], '::'), '') AS genres
FROM (SELECT string_split(line, '::') AS fields FROM movie_lines)
"""

RATING_FILE_AUDIT = f"""
WITH {PARSED_LINES_CTES}, listed AS (SELECT item_id FROM ({READ_MOVIES}) WHERE item_id IS NOT NULL)
SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (is_valid) AS n_valid,
       count(*) FILTER (len(fields) != 4) AS n_wrong_fields,
       count(*) FILTER (len(fields) = 4 AND NOT is_valid) AS n_bad_value,
       count(*) FILTER (is_valid AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5))
           AS n_off_scale,
       count(*) FILTER (is_valid AND item_id NOT IN (FROM listed)) AS n_unknown_item
FROM parsed GROUP BY file_name
"""

CONVERT_RATING_LINES = (
    "SELECT file_name, replace(line, '::', chr(9)) AS line FROM rating_lines"
)

ENRICH_RATINGS = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"
