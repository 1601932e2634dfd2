"""DuckDB reference queries for the streaming jobs' expected output once all input has been processed."""

from reelscore.plans.shared_sql import (
    DAT_CTES,
    ERROR_METRICS,
    HALF_STAR,
    MERGED_CTES,
    EVENT_TIMESTAMP,
    SCORED_CTES,
)

_MONTH = f"date_trunc('month', {EVENT_TIMESTAMP})::DATE"

ENRICHED_RATINGS = f"""
WITH {MERGED_CTES} SELECT rating_id, user_id, movie_id, title, genres, rating, year, {EVENT_TIMESTAMP} AS rated_at FROM merged"""

DISTINCT_DELIVERED_RATINGS = f"""
WITH {DAT_CTES}
SELECT DISTINCT user_id, movie_id, rating, {EVENT_TIMESTAMP} AS rated_at FROM dat_ratings WHERE COLUMNS(*) IS NOT NULL"""

LATEST_RATINGS = """
SELECT user_id, movie_id, rating_id, rating, epoch_s, count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions
FROM ratings WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC, rating_id DESC) = 1"""

PREDICTION_RESPONSES = f"""
WITH {SCORED_CTES}
SELECT request_id,
       CASE WHEN r.user_id IS NULL OR r.movie_id IS NULL OR r.epoch_s IS NULL THEN 'incomplete'
            WHEN r.user_id NOT IN (SELECT user_id FROM user_factors) THEN 'unknown_user'
            WHEN r.movie_id NOT IN (SELECT movie_id FROM movies JOIN movie_factors USING (movie_id))
                THEN 'unknown_movie'
            WHEN r.movie_id IN (SELECT movie_id FROM entries WHERE year IS NULL) THEN 'no_year'
            ELSE 'scored' END AS status,
       predicted_rating, {HALF_STAR} AS rounded_prediction
FROM (SELECT DISTINCT * FROM rating_requests) r LEFT JOIN scored_requests USING (request_id)"""

MONTHLY_ERRORS = f"""
WITH {SCORED_CTES}
SELECT {_MONTH} AS month_start, count(*) AS n_scored, {ERROR_METRICS}, avg(predicted_rating - rating) AS mean_error
FROM scored GROUP BY 1"""

MONTHLY_TOP_TITLES = f"""
WITH {MERGED_CTES},
counts AS (
    SELECT {_MONTH} AS month_start, title, count(*) AS n_ratings
    FROM merged WHERE epoch_s IS NOT NULL AND title IS NOT NULL GROUP BY ALL
)
SELECT month_start, row_number() OVER (PARTITION BY month_start ORDER BY n_ratings DESC, title)::INT AS rank,
       title, n_ratings
FROM counts QUALIFY rank <= 10"""
