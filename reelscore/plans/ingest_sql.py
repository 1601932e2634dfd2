"""DuckDB reference queries for the ingestion jobs."""

from reelscore.plans.shared_sql import (
    DAT_CTES,
    EXPORT_CTES,
    EVENT_TIMESTAMP,
    GENRE_TOKENS,
    RELEASE_YEAR,
)

EXPORT_RECORDS = f"WITH {EXPORT_CTES} SELECT * FROM exported"

RAW_DAT_RECORDS = f"""
WITH {DAT_CTES}
SELECT line_id, file_name, user_id, movie_id, title, genres, rating, tag, epoch_s FROM (
    SELECT 'movies.dat' AS file_name, * FROM dat_movies
    UNION ALL BY NAME SELECT 'ratings.dat' AS file_name, * FROM dat_ratings
    UNION ALL BY NAME SELECT 'tags.dat' AS file_name, * FROM dat_tags
)"""

LOADED_ROW_COUNTS = f"""
WITH {DAT_CTES}
SELECT 'movies' AS table_name, count(DISTINCT movie_id) AS n_rows FROM dat_movies
UNION ALL SELECT 'ratings', count(*) FROM dat_ratings
UNION ALL SELECT 'movie_tags', count(*) FROM dat_tags"""

MERGED_RATINGS = """
SELECT rating_id, movie_id, nullif(title, '') AS title, nullif(genres, '') AS genres, user_id, rating, epoch_s
FROM ratings JOIN movies USING (movie_id)"""

CLEAN_TAGS = "SELECT user_id, movie_id, tag, epoch_s FROM movie_tags WHERE COLUMNS(*) IS NOT NULL AND tag <> ''"

BAD_LINES = f"""
WITH {DAT_CTES}, {EXPORT_CTES}
SELECT 'dat_lines' AS source_table, line_id, file_name, reason, line_text FROM dat_checked WHERE reason IS NOT NULL
UNION ALL
SELECT 'csv_lines', line_id, file_name, reason, line_text FROM csv_checked
WHERE reason IS NOT NULL AND line_text <> ',movieID,title,genres,userID,rating,timestamp'"""

UNIONED_RATINGS = f"""
WITH {DAT_CTES}, {EXPORT_CTES}
SELECT 'log' AS origin, rating_id AS origin_id, user_id, movie_id, rating, epoch_s FROM ratings
UNION ALL SELECT 'dat', line_id, user_id, movie_id, rating, epoch_s FROM dat_ratings
UNION ALL SELECT 'csv', line_id, user_id, movie_id, rating, epoch_s FROM exported"""

_STORED = f"""
tokenized AS (SELECT *, {GENRE_TOKENS} AS tokens FROM exported),
vocabulary AS (
    SELECT coalesce(list(token ORDER BY token), []) AS known
    FROM (SELECT DISTINCT unnest(tokens) AS token FROM tokenized)
)
SELECT line_id, user_id, movie_id, title, genres, rating, {RELEASE_YEAR} AS year, {EVENT_TIMESTAMP} AS rated_at,
       list_transform(known, lambda token: list_contains(tokens, token)::INT) AS genre_flags
FROM tokenized, vocabulary"""

STORED_EXPORT = f"WITH {EXPORT_CTES}, {_STORED}"

STORED_DELIVERIES = f"""
WITH {DAT_CTES},
latest AS (
    SELECT movie_id, title, genres FROM dat_movies QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
),
exported AS (SELECT * FROM dat_ratings JOIN latest USING (movie_id)), {_STORED}"""

STORE_SUMMARY = f"""
WITH {DAT_CTES}, {EXPORT_CTES},
stored AS (
    SELECT 'movie_ratings' AS table_name, {RELEASE_YEAR} AS year, user_id, movie_id, epoch_s FROM exported
    UNION ALL SELECT 'tags', NULL, user_id, movie_id, epoch_s FROM dat_tags WHERE COLUMNS(*) IS NOT NULL
)
SELECT table_name, year, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       min({EVENT_TIMESTAMP}) AS first_at, max({EVENT_TIMESTAMP}) AS last_at
FROM stored GROUP BY ALL"""
