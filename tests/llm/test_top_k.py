"""Tests that the threshold-based top-k search matches brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from reelscore.llm import jobs, jobs_sql, top_k
from reelscore.llm.top_k import SearchSettings
from tests.llm.support import to_spark_df, run_sql, write_corpus
from tests.support import assert_same_rows, collect_sorted_rows


def make_vector_df(spark, rows: list[tuple]):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = [row[1] for row in rows]
    return to_spark_df(
        spark,
        pa.table(
            {
                "vec_id": ids,
                "vector": pa.array(vectors, pa.list_(pa.int64())),
                "score": ids,
            }
        ),
    )


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], settings: SearchSettings
) -> list[tuple]:
    expected = []
    for query_id, query in sorted(queries):
        scores = [
            (
                -min(
                    max(sum(a * b for a, b in zip(query, vector)), top_k.LOWEST),
                    top_k.HIGHEST,
                ),
                vec_id,
            )
            for vec_id, vector in vectors
            if vec_id != query_id or not settings.skip_own_id
        ]
        top_matches = sorted(scores)[: settings.k]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    return expected


@pytest.mark.parametrize(
    ("n_lists", "broadcast"), [(1, True), (2, False), (3, True), (9, True)]
)
def test_matches_brute_force_with_ties_negative_scores_and_skew(
    spark, monkeypatch, n_lists, broadcast
):
    monkeypatch.setattr(top_k, "MAX_BROADCAST_COMPONENTS", 10**6 if broadcast else 0)
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (300, 7))
    matrix[:100], matrix[100:110], matrix[110] = matrix[0], 0, -9
    vectors = list(zip((rng.permutation(300) - 50).tolist(), matrix.tolist()))
    sizes = {"query_block": 7, "vector_block": 9, "parcel_components": 250}
    settings = SearchSettings(k=5, skip_own_id=n_lists != 3, n_lists=n_lists, **sizes)
    result_df = top_k.top_k(
        make_vector_df(spark, vectors[::10]), make_vector_df(spark, vectors), settings
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors[::10], vectors, settings
    )


@pytest.mark.parametrize("k", [2, 50])
def test_handles_overflow_ragged_vectors_nulls_and_duplicate_ids(spark, k):
    vectors = [
        (1, [2**31 + 1, 1]),
        (2, [2**31, 2**31 + 2]),
        (3, [2**62, 5]),
        (4, [-(2**62)]),
        (5, []),
        (6, [1, 2, 3]),
    ]
    ignored_rows = [
        (None, [1]),
        (7, None),
        (8, [1, None]),
        (6, [1, 2, 3]),
        (6, [9, 9, 9]),
    ]
    vectors_df = make_vector_df(spark, vectors + ignored_rows)
    settings = SearchSettings(k=k, vector_block=3)
    assert collect_sorted_rows(
        top_k.top_k(vectors_df, vectors_df, settings)
    ) == brute_force_top_k(vectors, vectors, settings)


def test_excludes_null_and_non_finite_vectors(spark, tmp_path):
    invalid_rows = [
        (20, [math.nan, 1]),
        (40, None),
        (1, [math.inf, 0]),
        (2, [None, 1]),
        (3, [-math.inf, 1]),
    ]
    data_dir = write_corpus(
        tmp_path, embeddings=[(0, [1.0, -0.001]), (4, [0.5, 0.5]), *invalid_rows]
    )
    assert collect_sorted_rows(jobs.search_embeddings(spark, data_dir)) == [
        (0, 1, 4, 64 * 32 - 32)
    ]


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, jobs_sql.HIGHEST_INNER_PRODUCTS)
    assert_same_rows(jobs.search_embeddings(spark, small_dir).toArrow(), expected)
