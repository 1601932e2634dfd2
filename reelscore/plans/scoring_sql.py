"""DuckDB reference queries for the scoring jobs."""

from reelscore.plans.shared_sql import ERROR_METRICS, HALF_STAR, MODEL_CTES, SCORED_CTES

REQUEST_PREDICTIONS = (
    f"WITH {SCORED_CTES} SELECT * EXCLUDE (epoch_s) FROM scored_requests"
)

NORMALIZED_ELEMENTS = f"""
WITH {MODEL_CTES},
vectors(kind, entity_id, v) AS (
    SELECT 'user', user_id, v FROM user_vectors
    UNION ALL SELECT 'movie', movie_id, v FROM movie_vectors
    UNION ALL SELECT 'age', age_bucket, v FROM age_vectors
)
SELECT kind, entity_id, unnest(range(len(v)))::INT AS pos, unnest(v) AS value FROM vectors"""

PREDICTIONS = f"""
WITH {SCORED_CTES} SELECT rating_id, user_id, movie_id, age_bucket, rating, predicted_rating, residual FROM scored"""

WEIGHTED_LOSSES = f"""
WITH {SCORED_CTES},
settings(alpha, beta, low_boost, high_boost) AS (VALUES (5, 3, 5, 2), (5, 3, 4, 2), (5, 3, 3, 2), (3, 2, 5, 2))
SELECT alpha, beta, low_boost, high_boost, count(rating_id) AS n_scored,
       avg(abs(residual) * (1 + alpha * abs(rating / 5 - 0.5) ** beta)
           * CASE WHEN rating < 1.5 THEN low_boost WHEN rating > 4.5 THEN high_boost ELSE 1 END) AS loss
FROM settings LEFT JOIN scored ON true GROUP BY ALL"""

TEST_METRICS = f"""
WITH {SCORED_CTES}
SELECT count(*) AS n_scored, (SELECT count(*) FROM split WHERE is_test) - count(*) AS n_excluded, {ERROR_METRICS},
       avg((miss = 0)::INT) AS exact_match, avg((miss <= 0.5)::INT) AS within_half_star,
       avg((miss <= 1)::INT) AS within_one_star
FROM (SELECT *, abs({HALF_STAR} - rating) AS miss FROM scored WHERE is_test)"""

MAE_BY_STARS = f"""
WITH {SCORED_CTES}
SELECT rating::INT AS stars, count(*) AS n_ratings, avg(abs(predicted_rating - rating)) AS mae
FROM scored WHERE is_test AND rating IN (1, 2, 3, 4, 5) GROUP BY 1"""

SAMPLE_PREDICTIONS = f"""
WITH {SCORED_CTES}
SELECT rating_id, rating, {HALF_STAR} AS rounded_prediction, abs(rounded_prediction - rating) AS abs_error
FROM scored WHERE is_test ORDER BY md5('42:preview:' || rating_id) LIMIT 20"""

SEGMENT_ERRORS = f"""
WITH {SCORED_CTES},
activity AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id),
segments AS (
    SELECT 'genre' AS dimension, unnest(tokens) AS segment, * FROM scored
    UNION ALL SELECT 'age_bucket', age_bucket::VARCHAR, * FROM scored
    UNION ALL SELECT 'user_activity',
        CASE WHEN n < 10 THEN '1-9' WHEN n < 100 THEN '10-99' WHEN n < 1000 THEN '100-999' ELSE '1000+' END, scored.*
    FROM scored JOIN activity USING (user_id)
)
SELECT dimension, segment, count(*) AS n_ratings, {ERROR_METRICS}, avg(predicted_rating - rating) AS mean_error
FROM segments WHERE is_test GROUP BY ALL"""
