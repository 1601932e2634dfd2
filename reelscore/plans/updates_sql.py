"""DuckDB reference queries for the update jobs."""

from reelscore.plans.shared_sql import DAT_CTES, RELEASE_YEAR

CURRENT_RATINGS = f"""
WITH {DAT_CTES},
versions AS (
    SELECT user_id, movie_id, rating, epoch_s, 0 AS delivered, rating_id AS id FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, epoch_s, 1, line_id FROM dat_ratings
)
SELECT user_id, movie_id, rating, epoch_s,
       CASE WHEN delivered = 0 THEN 'kept'
            WHEN min(delivered) OVER (PARTITION BY user_id, movie_id) = 0 THEN 'updated' ELSE 'inserted' END AS status
FROM versions WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC, delivered DESC, id DESC) = 1"""

_CATALOGS = f"""{DAT_CTES},
before AS (SELECT *, {RELEASE_YEAR} AS year FROM movies),
after AS (
    SELECT movie_id, title, genres, {RELEASE_YEAR} AS year
    FROM (SELECT * FROM movies UNION ALL BY NAME SELECT * FROM dat_movies WHERE movie_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC NULLS LAST) = 1
),
compared AS (
    SELECT a.*, b.movie_id IS NULL AS is_new, a.year IS DISTINCT FROM b.year AS is_moved,
           a.title IS DISTINCT FROM b.title OR a.genres IS DISTINCT FROM b.genres AS is_edited
    FROM after a LEFT JOIN before b ON a.movie_id = b.movie_id
)"""

UPDATED_CATALOG = f"""
WITH {_CATALOGS}
SELECT movie_id, title, genres, year,
       CASE WHEN is_new THEN 'inserted' WHEN is_edited THEN 'updated' ELSE 'unchanged' END AS status
FROM compared"""

REFRESHED_STORE = f"""
WITH {_CATALOGS}
SELECT rating_id, movie_id, title, genres, year,
       CASE WHEN is_new THEN 'added' WHEN is_moved THEN 'moved' WHEN is_edited THEN 'edited' ELSE 'same' END AS status
FROM ratings JOIN compared USING (movie_id)"""
