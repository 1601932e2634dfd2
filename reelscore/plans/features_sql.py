"""DuckDB reference queries for the feature engineering jobs."""

from reelscore.plans.shared_sql import (
    MERGED_CTES,
    EVENT_TIMESTAMP,
    USABLE_RATINGS_CTES,
    LOSS_WEIGHT,
)

GENRE_FLAGS = f"""
WITH {MERGED_CTES},
vocabulary AS (
    SELECT coalesce(list(token ORDER BY token), []) AS known FROM (SELECT DISTINCT unnest(tokens) AS token FROM merged)
)
SELECT rating_id, movie_id, list_transform(known, lambda token: list_contains(tokens, token)::INT) AS genre_flags,
       len(tokens)::INT AS n_genres
FROM merged, vocabulary"""

TRAINING_ROWS = f"""
WITH {USABLE_RATINGS_CTES}
SELECT rating_id, user_id, movie_id, rating / 5 AS target, movie_age, age_bucket, {LOSS_WEIGHT} AS weight FROM usable"""

NESTED_SAMPLES = """
SELECT * EXCLUDE (place),
       list_filter([10000, 50000, 500000, 3500000], lambda size: size >= place)[1]::BIGINT AS sample_size
FROM (SELECT *, row_number() OVER (ORDER BY md5('42:sample:' || rating_id), rating_id) AS place FROM ratings)
WHERE place <= 3500000"""

SPLIT_RATINGS = f"WITH {USABLE_RATINGS_CTES} SELECT * FROM split"

DENSE_INDICES = """
SELECT kind, raw_id, min(rating_id) AS first_rating_id,
       row_number() OVER (PARTITION BY kind ORDER BY min(rating_id)) - 1 AS idx
FROM (SELECT rating_id, unnest(['user', 'movie']) AS kind, unnest([user_id, movie_id]) AS raw_id FROM ratings)
WHERE raw_id IS NOT NULL GROUP BY kind, raw_id"""

_TRAIN_ID_MAPPINGS = f"""{USABLE_RATINGS_CTES},
trained_users AS (
    SELECT user_id, row_number() OVER (ORDER BY min(rating_id)) - 1 AS user_idx FROM usable WHERE NOT is_test GROUP BY 1
),
trained_movies AS (
    SELECT movie_id, row_number() OVER (ORDER BY min(rating_id)) - 1 AS movie_idx
    FROM usable WHERE NOT is_test GROUP BY 1
)"""

ENCODED_RATINGS = f"""
WITH {_TRAIN_ID_MAPPINGS}
SELECT rating_id, is_test, user_idx, movie_idx, rating
FROM usable JOIN trained_users USING (user_id) JOIN trained_movies USING (movie_id)"""

TEST_ROW_STATUSES = f"""
WITH {_TRAIN_ID_MAPPINGS}
SELECT rating_id, user_id, movie_id, rating, epoch_s,
       CASE WHEN rating_id NOT IN (SELECT rating_id FROM usable) THEN 'unusable'
            WHEN user_idx IS NULL AND movie_idx IS NULL THEN 'new_both'
            WHEN user_idx IS NULL THEN 'new_user' WHEN movie_idx IS NULL THEN 'new_movie' ELSE 'warm' END AS status
FROM split LEFT JOIN trained_users USING (user_id) LEFT JOIN trained_movies USING (movie_id) WHERE is_test"""

COLD_START_COUNTS = f"""
SELECT status, count(rating_id) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM (SELECT unnest(['unusable', 'new_both', 'new_user', 'new_movie', 'warm']) AS status)
LEFT JOIN ({TEST_ROW_STATUSES}) USING (status) GROUP BY status"""

MODEL_SIZE = f"""
WITH {USABLE_RATINGS_CTES}
SELECT count(*) AS n_examples, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       coalesce(max(age_bucket) + 1, 0) AS n_age_buckets,
       128 * (n_users + n_movies + n_age_buckets + 6) + n_users + n_movies + 1 AS n_parameters
FROM usable"""

_SCALED = """if(rated_{part} IS NULL, NULL, coalesce(
    (rated_{part} - (SELECT min(rated_{part}) FROM dated WHERE NOT is_test))
    / (SELECT nullif(max(rated_{part}) - min(rated_{part}), 0) FROM dated WHERE NOT is_test), 0)) AS {part}_scaled"""

TIME_FEATURES = f"""
WITH {USABLE_RATINGS_CTES},
dated AS (
    SELECT rating_id, is_test, year({EVENT_TIMESTAMP})::INT AS rated_year, month({EVENT_TIMESTAMP})::INT AS rated_month,
           (isodow({EVENT_TIMESTAMP}) - 1)::INT AS rated_weekday
    FROM split
)
SELECT * EXCLUDE (is_test),
       {_SCALED.format(part="year")}, {_SCALED.format(part="month")}, {_SCALED.format(part="weekday")}
FROM dated"""
