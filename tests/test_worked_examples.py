"""Test reports on ten ratings against hand-calculated expected values.

The model's gains and shifts are zero, so it predicts from the biases alone: 4 stars for movie 1, 3 for movie 2, 2 for
movie 3 and 2.5 for movie 4, for every user. Rating IDs 1 to 10 are assigned so that the last two rows of RATINGS fall
in the test split.
"""

import hashlib

import pytest

from reelscore.plans import explore, quality, recommendations, scoring
from tests.support import add_rows, collect_sorted_rows

IN_2000, IN_2010 = 960_000_000, 1_270_000_000

MOVIES = [
    (1, "A (2000)", "Drama|War"),
    (2, "B (2008)", "Drama"),
    (3, "C", "War"),
    (4, "D (1999)", None),
]
RATINGS = [
    (7, 1, 5.0, IN_2000),
    (7, 1, 5.0, IN_2000),
    (7, 1, 1.0, IN_2010),
    (8, 2, 3.3, IN_2000),
    (8, 3, 2.0, IN_2010),
    (8, 9, 4.0, IN_2010),
    (None, 2, 1.0, IN_2010),
    (8, 3, None, IN_2010),
    (7, 2, 5.0, IN_2010),
    (8, 1, 3.0, IN_2010),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rating_ids = sorted(
        range(1, 11),
        key=lambda key: hashlib.md5(f"42:split:{key}".encode()).hexdigest(),
        reverse=True,
    )
    return add_rows(
        tmp_path_factory.mktemp("worked"),
        movies=MOVIES,
        ratings=[
            (rating_id, *row)
            for rating_id, row in zip(rating_ids, RATINGS, strict=True)
        ],
        rating_requests=[
            (1, 7, None, IN_2000),
            (2, 7, None, IN_2010),
            (3, 7, None, IN_2010 + 1),
            (4, 99, 1, IN_2010),
        ],
        user_factors=[(user_id, [1, 0], 0) for user_id in (7, 8)],
        movie_factors=[
            (movie_id, [1, 0], bias)
            for movie_id, bias in {1: 0.3, 2: 0.1, 3: -0.1, 4: 0}.items()
        ],
        age_factors=[(bucket, [1, 0]) for bucket in range(3)],
        model_meta=[("biases only", 0.5, *[[0, 0]] * 6)],
    )


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row, abs=1e-6) for row in rows]


def test_genre_year_stats(spark, data_dir):
    expected = [
        ("Drama", 2000, 4, 1, 2, 3.5),
        ("Drama", 2008, 3, 1, 2, 3.1),
        ("War", None, 2, 1, 1, 2.0),
    ]
    assert collect_sorted_rows(
        explore.genre_year_stats(spark, data_dir)
    ) == approx_rows([*expected, ("War", 2000, 4, 1, 2, 3.5)])


def test_age_bucket_profile(spark, data_dir):
    expected = [(0, 5, 2, 19.3 / 5, 1 / 5, 3 / 5), (2, 2, 1, 2.0, 1 / 2, 0)]
    assert collect_sorted_rows(
        explore.age_bucket_profile(spark, data_dir)
    ) == approx_rows(expected)


def test_audit_ratings(spark, data_dir):
    single_violations = dict.fromkeys(
        ["before_release", "off_grid", "sent_twice", "unlisted_movie"], 1
    )
    counts = single_violations | {
        "missing_value": 2,
        "no_release_year": 2,
        "rated_again": 3,
    }
    assert collect_sorted_rows(quality.audit_ratings(spark, data_dir)) == [
        (name, n, n / 10) for name, n in sorted(counts.items())
    ]


def test_error_by_segment(spark, data_dir):
    combined = (2, 1.5, 2.5**0.5, -0.5)
    underpredicted = (1, 2, 2, -2)
    overpredicted = (1, 1, 1, 1)
    expected = [
        ("age_bucket", "0", *underpredicted),
        ("age_bucket", "2", *overpredicted),
        ("genre", "Drama", *combined),
        ("genre", "War", *overpredicted),
        ("user_activity", "1-9", *combined),
    ]
    assert collect_sorted_rows(
        scoring.error_by_segment(spark, data_dir)
    ) == approx_rows(expected)


def test_ranking_metrics(spark, data_dir):
    # Only user 7 has a relevant movie in the test split: movie 2. It has the highest score among their unseen movies
    # and wins the tie-break in the most-rated baseline.
    expected = [("model", 1, 1 / 10, 1, 1), ("most_rated", 1, 1 / 10, 1, 1)]
    assert collect_sorted_rows(
        recommendations.ranking_metrics(spark, data_dir)
    ) == approx_rows(expected)
    assert collect_sorted_rows(
        recommendations.ranking_metrics(spark, data_dir, k=1), "precision_at_1"
    ) == [(1,), (1,)]


def test_recommend_as_of_request(spark, data_dir):
    # Movie 2 is not yet released in 2000 and movie 3 has no release year. A rating with the same timestamp as the
    # request does not exclude the movie.
    expected_2000 = [(1, 1, 7, 1, 0, 4), (1, 2, 7, 4, 0, 2.5)]
    expected_2010 = [(2, 1, 7, 2, 0, 3), (2, 2, 7, 4, 2, 2.5)]
    recommendations_df = recommendations.recommend_as_of_request(spark, data_dir)
    assert collect_sorted_rows(recommendations_df) == approx_rows(
        [*expected_2000, *expected_2010, (3, 1, 7, 4, 2, 2.5)]
    )
