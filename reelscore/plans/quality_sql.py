"""DuckDB reference queries for the validation and profiling jobs."""

from reelscore.plans.shared_sql import DAT_CTES, MERGED_CTES, EVENT_TIMESTAMP

SCHEMA_CHECKS = """
WITH inputs(table_name, n_rows, present) AS (
    SELECT 'movies', (SELECT count(*) FROM movies), list(column_name) FROM (DESCRIBE movies)
    UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings), list(column_name) FROM (DESCRIBE ratings)
    UNION ALL SELECT 'movie_tags', (SELECT count(*) FROM movie_tags), list(column_name) FROM (DESCRIBE movie_tags)
),
layouts(layout, required) AS (VALUES
    ('movies', ['movie_id', 'title', 'genres']),
    ('ratings', ['user_id', 'movie_id', 'rating', 'epoch_s']),
    ('tags', ['user_id', 'movie_id', 'tag', 'epoch_s'])
)
SELECT table_name, layout, n_rows,
       coalesce(array_to_string(list_filter(required, lambda name: NOT list_contains(present, name)), ','), '')
           AS missing_columns,
       list_has_all(present, required) AND n_rows > 0 AS ok
FROM inputs, layouts"""

DELIVERY_CHECKS = f"""
WITH {DAT_CTES},
expected AS (
    SELECT delivery_id, unnest(['movies.dat', 'ratings.dat', 'tags.dat']) AS file_name
    FROM (SELECT DISTINCT delivery_id FROM dat_lines)
)
SELECT delivery_id, file_name, count(line_id) AS n_lines, count(line_id) FILTER (reason IS NULL) AS n_records,
       count(line_id) FILTER (reason IS NULL AND NOT list_contains(f, '')) AS n_complete,
       CASE WHEN n_lines = 0 THEN 'missing' WHEN n_records = 0 THEN 'empty' ELSE 'ok' END AS status
FROM expected LEFT JOIN dat_checked USING (delivery_id, file_name) GROUP BY delivery_id, file_name"""

RATING_AUDIT = f"""
WITH {MERGED_CTES},
counts(check_name, n_rows) AS (
    SELECT 'missing_value', count(*) FROM ratings
    WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR epoch_s IS NULL
    UNION ALL SELECT 'unlisted_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'no_release_year', count(*) FROM merged WHERE year IS NULL
    UNION ALL SELECT 'before_release', count(*) FROM merged WHERE year({EVENT_TIMESTAMP}) < year
    UNION ALL SELECT 'off_grid', count(*) FROM ratings
    WHERE rating * 2 <> floor(rating * 2) OR rating NOT BETWEEN 0.5 AND 5
    UNION ALL SELECT 'sent_twice', count(*) - count(DISTINCT (user_id, movie_id, rating, epoch_s)) FROM ratings
    UNION ALL SELECT 'rated_again', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
)
SELECT *, n_rows / (SELECT nullif(count(*), 0) FROM ratings) AS share FROM counts"""

_COLUMN_PROFILE = """
SELECT '{table}' AS table_name, '{column}' AS column_name,
       replace(lower(typeof(any_value({column}))), 'varchar', 'string') AS data_type,
       count(*) AS n_rows, count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
       CASE data_type WHEN 'string' THEN coalesce(sum(strlen({column}::VARCHAR)), 0)::BIGINT
                      WHEN 'integer' THEN 4 * count({column}) ELSE 8 * count({column}) END AS n_bytes
FROM {table}"""


def _build_profile_sql(**columns_by_table: str) -> str:
    columns = (
        (table, name)
        for table, names in columns_by_table.items()
        for name in names.split()
    )
    queries = (
        _COLUMN_PROFILE.format(table=table, column=name) for table, name in columns
    )
    return " UNION ALL ".join(queries)


COLUMN_PROFILES = _build_profile_sql(
    movies="movie_id title genres",
    ratings="rating_id user_id movie_id rating epoch_s",
    movie_tags="user_id movie_id tag epoch_s",
)

_STAGE_PROFILES = _build_profile_sql(
    pre="rating_id user_id movie_id rating epoch_s title genres",
    post="rating_id user_id movie_id rating rated_at title genres year",
)

TRANSFORM_PROFILES = f"""
WITH {MERGED_CTES}, pre AS (SELECT * FROM merged), post AS (SELECT *, {EVENT_TIMESTAMP} AS rated_at FROM merged)
SELECT table_name AS stage, * EXCLUDE (table_name, data_type) FROM ({_STAGE_PROFILES})"""
