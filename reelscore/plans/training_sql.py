"""DuckDB reference query for the bias refit. The other training jobs have no unique expected result."""

from reelscore.plans.shared_sql import SCORED_CTES, LOSS_WEIGHT

_HALF_SWEEP = """,
{side}_{sweep} AS MATERIALIZED (
    SELECT {side}_id, count(*) AS n_ratings, min(value) FILTER (2 * reached >= total) AS bias
    FROM (
        SELECT {side}_id, gap - bias AS value, sum(weight) OVER (PARTITION BY {side}_id ORDER BY gap - bias) AS reached,
               sum(weight) OVER (PARTITION BY {side}_id) AS total
        FROM gaps JOIN {other}_{other_sweep} USING ({other}_id)
    ) GROUP BY 1
)"""

_SWEEPS = "".join(
    _HALF_SWEEP.format(side="user", sweep=sweep, other="movie", other_sweep=sweep - 1)
    + _HALF_SWEEP.format(side="movie", sweep=sweep, other="user", other_sweep=sweep)
    for sweep in range(1, 6)
)

REFITTED_BIASES = f"""
WITH {SCORED_CTES},
gaps AS MATERIALIZED (
    SELECT user_id, movie_id, round(1000 * {LOSS_WEIGHT})::BIGINT AS weight,
           rating / 5 - list_dot_product(u.v, m.v) - (SELECT global_bias::DOUBLE FROM model_meta) AS gap
    FROM scored JOIN user_vectors u USING (user_id) JOIN aged_vectors m USING (movie_id, age_bucket)
),
movie_0 AS (SELECT movie_id, bias::DOUBLE AS bias FROM movie_factors){_SWEEPS}
SELECT 'user' AS kind, user_id AS entity_id, n_ratings, bias FROM user_5 UNION ALL SELECT 'movie', * FROM movie_5"""
