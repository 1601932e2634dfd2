"""DuckDB SQL reference queries for the exploratory data analysis jobs."""

from reelscore.plans.ingest_sql import CLEAN_TAGS
from reelscore.plans.quality_sql import COLUMN_PROFILES
from reelscore.plans.shared_sql import (
    MOVIE_AGE,
    EXPORT_CTES,
    MERGED_CTES,
    EVENT_TIMESTAMP,
)

_RATING_AGGREGATES = "avg(rating) AS mean_rating, median(rating) AS median_rating, stddev_samp(rating) AS std_rating"

DATASET_SIZE = f"""
WITH {MERGED_CTES}
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       max(user_id) AS max_user_id, max(movie_id) AS max_movie_id, count(*) - count(year) AS n_without_year
FROM merged"""

MOVIE_COUNTS = f"""
WITH {MERGED_CTES}
SELECT movie_id, title, year, count(rating_id) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM entries LEFT JOIN ratings USING (movie_id) GROUP BY ALL"""

PREVIEW = f"""
WITH {MERGED_CTES}
SELECT row_number() OVER (ORDER BY movie_id, rating_id) - 1 AS row_pos,
       rating_id, movie_id, title, user_id, rating, {EVENT_TIMESTAMP} AS rated_at
FROM merged QUALIFY row_pos < 5 OR row_pos BETWEEN 876549 AND 876553"""

TITLE_STATS = f"""
WITH {MERGED_CTES} SELECT title, count(*) AS n_ratings, {_RATING_AGGREGATES} FROM merged WHERE title IS NOT NULL GROUP BY title"""

TITLE_POPULARITY = f"SELECT title, n_ratings, mean_rating FROM ({TITLE_STATS})"

MOST_RATED = f"""
SELECT row_number() OVER (ORDER BY n_ratings DESC, title)::INT AS rank, title, n_ratings, mean_rating
FROM ({TITLE_STATS}) QUALIFY rank <= 10"""

USER_STATS = f"""
WITH {MERGED_CTES}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, {_RATING_AGGREGATES}
FROM merged WHERE user_id IS NOT NULL GROUP BY user_id"""

SUMMARY = f"""
WITH {MERGED_CTES}
SELECT count(rating) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating,
       min(rating) AS min_rating, quantile_cont(rating, 0.25) AS q1, median(rating) AS median_rating,
       quantile_cont(rating, 0.75) AS q3, max(rating) AS max_rating
FROM merged"""

RATING_HISTOGRAM = f"""
WITH {MERGED_CTES},
span AS (
    SELECT if(min(rating) = max(rating), 0.5, 0) AS pad, min(rating) - pad AS low, max(rating) + pad AS high
    FROM merged HAVING count(rating) > 0
),
bins AS (
    SELECT i::INT AS bin_no, low + (i - 1) * (high - low) / 10 AS bin_low, low + i * (high - low) / 10 AS bin_high
    FROM span, range(1, 11) steps(i)
)
SELECT *, (SELECT count(*) FROM merged WHERE rating >= bin_low AND (rating < bin_high OR bin_no = 10)) AS n_ratings
FROM bins"""

RATING_DENSITY = f"""
WITH {MERGED_CTES},
points AS (
    SELECT i::INT AS point_no, min_rating + i * (max_rating - min_rating) / 199 AS x,
           std_rating * n_ratings ** (-1 / 5) AS h, n_ratings * (max_rating - min_rating) / 10 AS to_counts
    FROM ({SUMMARY}), range(200) steps(i) WHERE min_rating < max_rating
)
SELECT point_no, x, avg(exp(-(((x - rating) / h) ** 2) / 2) / (h * sqrt(2 * pi()))) AS density,
       density * to_counts AS scaled_count
FROM points, merged GROUP BY point_no, x, to_counts"""

BOX_PLOT = f"""
WITH {MERGED_CTES}, fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM ({SUMMARY}))
SELECT q1, median_rating, q3,
       least(q1, (SELECT min(rating) FROM merged WHERE rating >= low)) AS low_whisker,
       greatest(q3, (SELECT max(rating) FROM merged WHERE rating <= high)) AS high_whisker,
       (SELECT count(*) FROM merged WHERE rating < low) AS n_low_outliers,
       (SELECT count(*) FROM merged WHERE rating > high) AS n_high_outliers
FROM fences"""

CORRELATIONS = f"""
WITH {MERGED_CTES},
cells(rating_id, name, value) AS (
    SELECT rating_id, unnest(['user_id', 'movie_id', 'rating', 'year']),
           unnest([user_id, movie_id, rating, year]::DOUBLE[])
    FROM merged
    UNION ALL
    SELECT rating_id, 'genre:' || token, list_contains(tokens, token)::DOUBLE
    FROM merged, (SELECT DISTINCT unnest(tokens) AS token FROM merged)
),
names AS (SELECT unnest(['user_id', 'movie_id', 'rating', 'year']) AS name UNION SELECT name FROM cells),
measured AS (
    SELECT a.name AS col_a, b.name AS col_b, count(*) AS n,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS pearson
    FROM cells a JOIN cells b USING (rating_id) WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY ALL
)
SELECT col_a, col_b, coalesce(n, 0) AS n_pairs, pearson
FROM (SELECT a.name AS col_a, b.name AS col_b FROM names a, names b) LEFT JOIN measured USING (col_a, col_b)"""

GENRE_YEAR_STATS = f"""
WITH {MERGED_CTES}
SELECT genre, year, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM (SELECT *, unnest(tokens) AS genre FROM merged) GROUP BY ALL"""

AGE_PROFILE = f"""
WITH {MERGED_CTES}
SELECT {MOVIE_AGE} // 5 AS age_bucket, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating,
       avg((rating < 1.5)::INT) AS low_share, avg((rating > 4.5)::INT) AS high_share
FROM merged WHERE rating IS NOT NULL AND epoch_s IS NOT NULL AND year IS NOT NULL GROUP BY ALL"""

MOVIE_VARIANTS = f"""
WITH {EXPORT_CTES}
SELECT movie_id, title, genres, count(*) AS n_rows, count(*) OVER (PARTITION BY movie_id) AS n_variants
FROM exported WHERE movie_id IS NOT NULL GROUP BY movie_id, title, genres"""

EDA_SUMMARY = f"""
SELECT 'missing' AS section, table_name || '.' || column_name AS item, n_null::DOUBLE AS value FROM ({COLUMN_PROFILES})
UNION ALL SELECT 'rows', 'clean_tags', count(*) FROM ({CLEAN_TAGS})
UNION ALL SELECT 'rows', 'movie_ratings', n_rows FROM ({DATASET_SIZE})
UNION ALL SELECT 'most_rated', title, n_ratings FROM ({MOST_RATED})
UNION ALL SELECT 'histogram', bin_no::VARCHAR, n_ratings FROM ({RATING_HISTOGRAM})
UNION ALL SELECT 'rating_corr', col_b, pearson FROM ({CORRELATIONS}) WHERE col_a = 'rating' AND col_b <> 'rating'"""
