"""Brute-force DuckDB SQL reference queries for the jobs that have an exact result."""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS (SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '\S+') AS w FROM documents),
shingled AS (
    SELECT doc_id, unnest(list_transform(range(1, greatest(len(w) - 4, 1) + 1), lambda i: w[i:i + 4])) AS shingle
    FROM worded
),
bags AS (
    SELECT doc_id, shingle, count(*) AS n, sum(count(*)) OVER (PARTITION BY doc_id) AS size
    FROM shingled GROUP BY doc_id, shingle
),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM bags a JOIN bags b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING sum(least(a.n, b.n)) / (a.size + b.size - sum(least(a.n, b.n))) >= 0.8
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, min(other) AS class_id, doc_id = min(other) AS keep FROM reached GROUP BY doc_id"""
