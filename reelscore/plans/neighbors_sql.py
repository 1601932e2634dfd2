"""DuckDB reference queries for the exact nearest-neighbour jobs. They compare all pairs, so use small data only."""

from reelscore.plans.shared_sql import EVENT_TIMESTAMP, SCORED_CTES

_TIME_FEATURES = f"[year({EVENT_TIMESTAMP}), month({EVENT_TIMESTAMP}), isodow({EVENT_TIMESTAMP}) - 1]"
_RAW_FEATURES = (
    f"u.factors::DOUBLE[] || m.factors::DOUBLE[] || {_TIME_FEATURES}::DOUBLE[]"
)
_FACTOR_JOINS = (
    "JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)"
)
_STANDARDIZED = (
    "list_transform(raw, lambda x, i: if(stds[i] > 0, (x - means[i]) / stds[i], 0))"
)

_FEATURES = f"""{SCORED_CTES},
raw_ratings AS (SELECT rating_id, is_test, residual, {_RAW_FEATURES} AS raw FROM scored {_FACTOR_JOINS}),
scaler AS (
    SELECT pos, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
           if(min(x) < max(x), stddev_pop(x), 0) AS std_value
    FROM (SELECT unnest(range(len(raw)))::INT AS pos, unnest(raw) AS x FROM raw_ratings WHERE NOT is_test) GROUP BY pos
),
scales AS (SELECT list(mean_value ORDER BY pos) AS means, list(std_value ORDER BY pos) AS stds FROM scaler),
featured AS (SELECT rating_id, is_test, {_STANDARDIZED} AS features, residual FROM raw_ratings, scales)"""

_NEIGHBORS = f"""{_FEATURES},
queries AS MATERIALIZED (
    SELECT request_id, {_STANDARDIZED} AS features
    FROM (SELECT request_id, {_RAW_FEATURES} AS raw FROM scored_requests {_FACTOR_JOINS}), scales
),
pairs AS (
    SELECT request_id, rating_id AS neighbor_id, list_distance(q.features, p.features) AS distance, residual
    FROM queries q, featured p WHERE NOT is_test
),
neighbors AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(distance, 9), neighbor_id)::INT AS rank
    FROM pairs QUALIFY rank <= 15
)"""

FEATURE_SCALING = f"WITH {_FEATURES} SELECT * FROM scaler"

STANDARDIZED_FEATURES = f"WITH {_FEATURES} SELECT * FROM featured"

REQUEST_NEIGHBORS = (
    f"WITH {_NEIGHBORS} SELECT request_id, rank, neighbor_id, distance FROM neighbors"
)

CORRECTED_PREDICTIONS = f"""
WITH {_NEIGHBORS}
SELECT request_id, predicted_rating AS base_rating,
       coalesce(avg(residual) FILTER (distance = 0), sum(residual / distance) / sum(1 / distance), 0) AS correction,
       coalesce(avg(residual), 0) AS uniform_correction,
       base_rating + if(base_rating BETWEEN 2 AND 4, 1.5, 5) * correction AS final_rating
FROM scored_requests LEFT JOIN neighbors USING (request_id) GROUP BY request_id, predicted_rating"""
