"""Common table expressions shared by the DuckDB reference queries."""

RELEASE_YEAR = r"try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INT)"
GENRE_TOKENS = "list_distinct(list_filter(string_split(coalesce(genres, ''), '|'), lambda token: token <> ''))"
EVENT_TIMESTAMP = "make_timestamp(epoch_s * 1000000)"
MOVIE_AGE = f"greatest(0, year({EVENT_TIMESTAMP}) - year)::INT"
LOSS_WEIGHT = "(1 + 5 * abs(rating / 5 - 0.5) ** 3) * CASE WHEN rating < 1.5 THEN 5 WHEN rating > 4.5 THEN 2 ELSE 1 END"

_ID = "'[0-9]{0,18}'"
_STARS = r"'([0-9](\.[0-9]+)?)?'"
_TIME = "'[0-9]{0,10}'"
_CSV_FIELD = '("([^"]|"")*"|[^",]*)'

DAT_CTES = f"""
dat_checked AS (
    SELECT *, CASE
        WHEN file_name NOT IN ('movies.dat', 'ratings.dat', 'tags.dat') THEN 'unknown_file'
        WHEN line_text = '' THEN 'blank'
        WHEN len(f) <> if(file_name = 'movies.dat', 3, 4) THEN 'bad_shape'
        WHEN NOT regexp_full_match(f[1], {_ID}) THEN 'bad_number'
        WHEN file_name = 'movies.dat' THEN NULL
        WHEN NOT (regexp_full_match(f[2], {_ID}) AND regexp_full_match(f[4], {_TIME})) THEN 'bad_number'
        WHEN file_name = 'ratings.dat' AND NOT regexp_full_match(f[3], {_STARS}) THEN 'bad_number'
    END AS reason
    FROM (SELECT *, string_split(line_text, '::') AS f FROM dat_lines)
),
dat_movies AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS movie_id, nullif(f[2], '') AS title, nullif(f[3], '') AS genres
    FROM dat_checked WHERE reason IS NULL AND file_name = 'movies.dat'
),
dat_ratings AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
           try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS epoch_s
    FROM dat_checked WHERE reason IS NULL AND file_name = 'ratings.dat'
),
dat_tags AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
           nullif(f[3], '') AS tag, try_cast(f[4] AS BIGINT) AS epoch_s
    FROM dat_checked WHERE reason IS NULL AND file_name = 'tags.dat'
)"""

EXPORT_CTES = f"""
csv_split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '{_CSV_FIELD},', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ) AS f
    FROM csv_lines
),
csv_checked AS (
    SELECT *, CASE
        WHEN line_text = '' THEN 'blank'
        WHEN NOT regexp_full_match(line_text, '{_CSV_FIELD}(,{_CSV_FIELD}){{6}}') THEN 'bad_shape'
        WHEN NOT (regexp_full_match(f[2], {_ID}) AND regexp_full_match(f[5], {_ID})
                  AND regexp_full_match(f[6], {_STARS}) AND regexp_full_match(f[7], {_TIME})) THEN 'bad_number'
    END AS reason
    FROM csv_split
),
exported AS (
    SELECT line_id, try_cast(f[2] AS BIGINT) AS movie_id, nullif(f[3], '') AS title, nullif(f[4], '') AS genres,
           try_cast(f[5] AS BIGINT) AS user_id, try_cast(f[6] AS DOUBLE) AS rating, try_cast(f[7] AS BIGINT) AS epoch_s
    FROM csv_checked WHERE reason IS NULL
)"""

MERGED_CTES = f"""
entries AS (SELECT *, {RELEASE_YEAR} AS year, {GENRE_TOKENS} AS tokens FROM movies),
merged AS (SELECT * FROM ratings JOIN entries USING (movie_id))"""

USABLE_RATINGS_CTES = f"""{MERGED_CTES},
split AS (
    SELECT *,
        row_number() OVER (ORDER BY md5('42:split:' || rating_id), rating_id) <= (count(*) OVER () + 4) // 5 AS is_test
    FROM ratings
),
usable AS (
    SELECT *, {MOVIE_AGE} AS movie_age, {MOVIE_AGE} // 5 AS age_bucket
    FROM split JOIN entries USING (movie_id)
    WHERE user_id IS NOT NULL AND rating IS NOT NULL AND epoch_s IS NOT NULL AND year IS NOT NULL
)"""

_NORMALIZED = """
{side}_vectors AS (
    SELECT f.*, list_transform(z, lambda x, i:
        {side}_gain[i]::DOUBLE * (x - mean) / sqrt(variance + 0.00001) + {side}_shift[i]::DOUBLE) AS v
    FROM (
        SELECT *, list_transform(factors, lambda x: greatest(x::DOUBLE, 0)) AS z,
               list_avg(z) AS mean, list_var_pop(z) AS variance
        FROM {side}_factors
    ) f, model_meta
)"""

MODEL_CTES = f"""{_NORMALIZED.format(side="user")},{_NORMALIZED.format(side="movie")},{_NORMALIZED.format(side="age")},
aged_vectors AS (
    SELECT movie_id, age_bucket, bias::DOUBLE + global_bias::DOUBLE AS bias,
           list_transform(m.v, lambda x, i: x * a.v[i] / sqrt(len(m.v))) AS v
    FROM movie_vectors m, age_vectors a, model_meta
)"""

# Model prediction for row `u` of user_vectors and row `m` of aged_vectors.
PREDICTION = (
    "least(greatest(list_dot_product(u.v, m.v) + u.bias::DOUBLE + m.bias, -0.1), 1.1)"
)
MAX_AGE_BUCKET = "(SELECT max(age_bucket) FROM age_factors)"

SCORED_CTES = f"""{USABLE_RATINGS_CTES},{MODEL_CTES},
scored AS (
    SELECT r.*, 5 * {PREDICTION} AS predicted_rating, rating / 5 - {PREDICTION} AS residual
    FROM (SELECT * REPLACE (least(age_bucket, {MAX_AGE_BUCKET})::INT AS age_bucket) FROM usable) r
    JOIN user_vectors u USING (user_id) JOIN aged_vectors m USING (movie_id, age_bucket)
),
scored_requests AS (
    SELECT r.*, 5 * {PREDICTION} AS predicted_rating
    FROM (
        SELECT DISTINCT request_id, user_id, movie_id, epoch_s, least({MOVIE_AGE} // 5, {MAX_AGE_BUCKET})::INT AS age_bucket
        FROM rating_requests JOIN entries USING (movie_id) WHERE epoch_s IS NOT NULL AND year IS NOT NULL
    ) r JOIN user_vectors u USING (user_id) JOIN aged_vectors m USING (movie_id, age_bucket)
)"""

ERROR_METRICS = """avg(abs(predicted_rating - rating)) AS mae, sqrt(avg((predicted_rating - rating) ** 2)) AS rmse"""
HALF_STAR = "round_even(predicted_rating * 2, 0) / 2"
