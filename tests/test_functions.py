"""Unit tests for column expressions."""

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit

from reelscore.functions import calendar, hashing, stars, titles, vectors
from reelscore.sources.output import create_small_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(values: list, data_type: str, expression: Column) -> list:
        df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
        return [result for (result,) in df.select(expression).collect()]

    return evaluate_expression


def test_release_year_is_first_four_ascii_digits_in_parentheses(evaluate):
    cases = {
        "A (1984) (2003)": 1984,
        "2150 B (1968)": 1968,
        "C (2007-2010)": None,
        "D (２０１６)": None,
        "E (0042)": 42,
        None: None,
    }
    assert evaluate(list(cases), "string", titles.release_year("x")) == list(
        cases.values()
    )


def test_genre_tokens_are_distinct_and_untrimmed(evaluate):
    tokens = evaluate(["B|A|B", "a|| A", "|", None], "string", titles.genre_tokens("x"))
    assert tokens == [["B", "A"], ["a", " A"], [], []]


def test_calendar_parts_use_utc_and_monday_week_start(evaluate):
    parts = array(*calendar.calendar_parts("x").values())
    timestamps = [946_684_799, 946_684_800, 9_999_999_999]
    assert evaluate(timestamps, "bigint", parts) == [
        [1999, 12, 4],
        [2000, 1, 5],
        [2286, 11, 5],
    ]


def test_age_bucket_is_zero_before_release_and_null_without_year(evaluate):
    bucket = calendar.age_bucket(calendar.movie_age(lit(2000), col("x")))
    assert evaluate([2003, 1996, 1995, None], "int", bucket) == [0, 0, 1, None]


def test_nearest_half_star_rounds_ties_to_whole_star(evaluate):
    rounded = evaluate(
        [3.25, 3.75, 5.5, -0.2, None],
        "double",
        stars.nearest_half_star(col("x")).cast("string"),
    )
    assert rounded == ["3.0", "4.0", "5.5", "0.0", None]


def test_loss_weight_boost_thresholds_are_exclusive(evaluate):
    weights = evaluate(
        [0.5, 1, 1.5, 2.5, 4.5, 5], "double", stars.LossWeights().of(col("x"))
    )
    assert weights == pytest.approx([6.6, 5.675, 1.04, 1, 1.32, 3.25])


def test_normalize_returns_shift_for_non_positive_vector(evaluate):
    non_positive_result, mixed_sign_result = evaluate(
        [[-1, 0], [-1, 2]], "array<float>", vectors.normalize("x", [2, 3], [0.5, -0.5])
    )
    assert non_positive_result == [0.5, -0.5]
    assert mixed_sign_result == pytest.approx([-1.5, 2.5], abs=1e-4)


@pytest.mark.parametrize("length", [3, vectors.TERMS_PER_SUM + 1, 512])
def test_sum_of_products_for_short_and_long_vectors(evaluate, length):
    total = evaluate(
        [list(range(length))],
        "array<double>",
        vectors.sum_of_products(["x", "x", "x"], length),
    )
    assert total == [sum(value**3 for value in range(length))]


def test_normal_draws_are_standard_and_independent(evaluate):
    samples = np.array(
        evaluate(list(range(400)), "bigint", hashing.normal_draws(100, col("x")))
    )
    assert samples.mean() == pytest.approx(0, abs=0.02)
    assert samples.std() == pytest.approx(1, abs=0.02)
    assert (np.abs(samples) < 1).mean() == pytest.approx(0.6827, abs=0.01)
    assert np.abs(np.corrcoef(samples.T) - np.eye(100)).max() < 0.25
