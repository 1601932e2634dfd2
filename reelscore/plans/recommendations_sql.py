"""DuckDB reference queries for the recommendation jobs. They score all pairs, so use small data only."""

from reelscore.plans.shared_sql import (
    EVENT_TIMESTAMP,
    MODEL_CTES,
    PREDICTION,
    MAX_AGE_BUCKET,
    USABLE_RATINGS_CTES,
)

_ORDER_BY_SCORE = "ORDER BY round(predicted_rating, 9) DESC, movie_id"

_SCORED_CANDIDATES = f"""{USABLE_RATINGS_CTES},{MODEL_CTES},
candidates AS (SELECT movie_id FROM movies SEMI JOIN movie_factors USING (movie_id)),
offers AS (
    SELECT user_id, movie_id, 5 * {PREDICTION} AS predicted_rating
    FROM user_vectors u, (SELECT * FROM aged_vectors SEMI JOIN candidates USING (movie_id) WHERE age_bucket = 2) m
),
lists AS (SELECT *, row_number() OVER (PARTITION BY user_id {_ORDER_BY_SCORE})::INT AS rank FROM offers QUALIFY rank <= 10),
popularity AS (
    SELECT movie_id, count(rating_id) AS n_ratings FROM movies LEFT JOIN ratings USING (movie_id) GROUP BY 1
)"""

TOP_TEN_RECOMMENDATIONS = f"""
WITH {_SCORED_CANDIDATES}
SELECT user_id, rank, movie_id, title, genres, predicted_rating FROM lists JOIN movies USING (movie_id)"""

UNSEEN_RECOMMENDATIONS = f"""
WITH {_SCORED_CANDIDATES},
unseen AS (
    SELECT *, row_number() OVER (PARTITION BY user_id {_ORDER_BY_SCORE})::INT AS rank
    FROM offers ANTI JOIN ratings USING (user_id, movie_id) QUALIFY rank <= 10
)
SELECT user_id, rank, movie_id, title, genres, predicted_rating FROM unseen JOIN movies USING (movie_id)"""

RECOMMENDATIONS_WITH_FALLBACK = f"""
WITH {_SCORED_CANDIDATES},
askers AS (SELECT DISTINCT user_id FROM rating_requests WHERE user_id IS NOT NULL),
charts AS (SELECT movie_id, row_number() OVER (ORDER BY n_ratings DESC, movie_id)::INT AS rank FROM popularity),
answers AS (
    SELECT *, 'model' AS origin FROM lists SEMI JOIN askers USING (user_id)
    UNION ALL BY NAME
    SELECT *, 'most_rated' AS origin FROM (SELECT * FROM askers ANTI JOIN user_factors USING (user_id)), charts
)
SELECT user_id, rank, movie_id, title, genres, predicted_rating, origin
FROM answers JOIN movies USING (movie_id) WHERE rank <= 5"""

RECOMMENDATIONS_AS_OF_REQUEST = f"""
WITH {USABLE_RATINGS_CTES},{MODEL_CTES},
open_to AS (
    SELECT request_id, user_id, epoch_s, movie_id, least((year({EVENT_TIMESTAMP}) - year) // 5, {MAX_AGE_BUCKET})::INT AS age_bucket
    FROM (SELECT DISTINCT request_id, user_id, epoch_s FROM rating_requests) JOIN entries ON year <= year({EVENT_TIMESTAMP})
),
offers AS (
    SELECT request_id, user_id, movie_id, o.age_bucket, 5 * {PREDICTION} AS predicted_rating
    FROM open_to o JOIN user_vectors u USING (user_id) JOIN aged_vectors m USING (movie_id, age_bucket)
    WHERE NOT EXISTS (FROM ratings r WHERE r.user_id = o.user_id AND r.movie_id = o.movie_id AND r.epoch_s < o.epoch_s)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id {_ORDER_BY_SCORE})::INT AS rank, * EXCLUDE (request_id)
FROM offers QUALIFY rank <= 10"""

EXPOSURE = f"""
WITH {_SCORED_CANDIDATES}
SELECT movie_id, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first, avg(rank) AS mean_rank, n_ratings
FROM candidates JOIN popularity USING (movie_id) LEFT JOIN lists USING (movie_id) GROUP BY ALL"""

RANKING_METRICS = f"""
WITH {_SCORED_CANDIDATES},
seen AS (SELECT * FROM split WHERE NOT is_test),
unseen AS (
    SELECT *, row_number() OVER (PARTITION BY user_id {_ORDER_BY_SCORE}) AS model_rank,
           row_number() OVER (PARTITION BY user_id ORDER BY coalesce(n, 0) DESC, movie_id) AS chart_rank
    FROM offers ANTI JOIN seen USING (user_id, movie_id)
    LEFT JOIN (SELECT movie_id, count(*) AS n FROM seen GROUP BY 1) USING (movie_id)
),
rankers AS (SELECT unnest(['model', 'most_rated']) AS ranker),
per_user AS (
    SELECT ranker, user_id, count(*) AS n_relevant,
           count(*) FILTER (if(ranker = 'model', model_rank, chart_rank) <= 10) AS hits
    FROM unseen SEMI JOIN (SELECT * FROM split WHERE is_test AND rating >= 4) USING (user_id, movie_id), rankers
    GROUP BY ALL
)
SELECT ranker, count(user_id) AS n_users, avg(hits / 10) AS precision_at_10, avg(hits / n_relevant) AS recall_at_10,
       avg((hits > 0)::INT) AS hit_rate
FROM rankers LEFT JOIN per_user USING (ranker) GROUP BY ranker"""

SIMILAR_MOVIES = """
WITH listed AS MATERIALIZED (SELECT movie_id, factors::DOUBLE[] AS v FROM movies JOIN movie_factors USING (movie_id)),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, list_distance(a.v, b.v) AS distance
    FROM listed a, listed b WHERE a.movie_id - b.movie_id <> 0
),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(distance, 9), similar_movie_id) AS place
    FROM pairs QUALIFY place <= 10
)
SELECT n.movie_id, place::INT AS rank, similar_movie_id, title AS similar_title, distance
FROM nearest n JOIN movies m ON m.movie_id = similar_movie_id"""
