"""Tests for descriptive statistics on known examples and degenerate input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscore.model import evaluation
from reelscore.operators import correlation, examples, genres, statistics
from reelscore.operators.distribution import RatingDistribution
from reelscore.plans import quality, scoring, scoring_sql
from reelscore.sources.output import create_small_df
from tests.support import collect_sorted_rows, run_sql


def make_distribution(spark, values: list) -> RatingDistribution:
    return RatingDistribution(
        create_small_df(spark, [(value,) for value in values], "rating double")
    )


def test_null_ratings_are_counted_but_not_averaged(spark):
    ratings = (
        [("mixed", rating) for rating in (1, 2, 4, 5, None)]
        + [("once", 3), ("never", None)]
        + [("same", 3.3)] * 3
    )
    counts_df = statistics.count_by_rating(
        create_small_df(spark, ratings, "title string, rating double"), "title"
    )
    assert collect_sorted_rows(
        statistics.describe_rating_counts(counts_df, "title")
    ) == [
        ("mixed", 5, 3, 3, pytest.approx(1.825742)),
        ("never", 1, None, None, None),
        ("once", 1, 3, 3, None),
        ("same", 3, pytest.approx(3.3), 3.3, 0),
    ]


def test_distribution_of_continuous_ratings_matches_numpy(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = np.random.default_rng(5).standard_t(3, 1000)
    distribution = make_distribution(spark, values.tolist())
    quartiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert distribution.summary().first() == pytest.approx(
        (1000, values.mean(), values.std(ddof=1), *quartiles)
    )
    assert [
        row[-1] for row in collect_sorted_rows(distribution.histogram())
    ] == np.histogram(values)[0].tolist()
    assert (
        distribution.box_plot().first().n_high_outliers
        == (values > 2.5 * quartiles[3] - 1.5 * quartiles[1]).sum()
    )


def test_constant_ratings_have_unit_histogram_range_and_empty_density(spark):
    distribution = make_distribution(spark, [3, 3, None])
    assert [
        row for row in collect_sorted_rows(distribution.histogram()) if row[-1]
    ] == [(6, 3, 3.1, 2)]
    assert distribution.density().count() == 0
    assert distribution.box_plot().first() == (3, 3, 3, 3, 3, 0, 0)


def test_correlation_is_null_for_constants_and_numerically_stable_for_large_ids(spark):
    ratings = [
        (10**15 + 1, 1, 3.3),
        (10**15 + 2, 1, 3.3),
        (10**15 + 3, 2, 3.3),
        (None, 2, 1.0),
    ]
    matrix_df = correlation.correlation_matrix(
        create_small_df(
            spark, ratings, "user_id bigint, movie_id bigint, rating double"
        ),
        create_small_df(
            spark, [(1, "All|First"), (2, "All")], "movie_id bigint, genres string"
        ),
    )
    correlations = {(a, b): (n, pearson) for a, b, n, pearson in matrix_df.collect()}
    assert len(correlations) == 25
    assert correlations["user_id", "rating"] == (3, None)
    assert (
        correlations["genre:All", "genre:All"]
        == correlations["genre:All", "rating"]
        == (4, None)
    )
    assert correlations["user_id", "movie_id"] == (3, pytest.approx(0.75**0.5))
    assert correlations["genre:First", "user_id"] == (3, pytest.approx(-(0.75**0.5)))


def test_vocabulary_ignores_unseen_tokens_and_enforces_max_size(spark):
    df = create_small_df(spark, [("B|New|A",), (None,)], "genres string")
    encoded_df = genres.Vocabulary(("A", "B", "C")).with_flags(df)
    assert collect_sorted_rows(encoded_df) == [
        (None, [0, 0, 0], 0),
        ("B|New|A", [1, 1, 0], 2),
    ]
    with pytest.raises(ValueError, match="too many"):
        genres.Vocabulary.of(df, max_genres=2)


def test_calendar_feature_scaling_is_fitted_on_training_rows_only(spark):
    seconds_per_day = 86_400
    df = create_small_df(
        spark,
        [
            (1, 4 * seconds_per_day),
            (2, 6 * seconds_per_day),
            (3, 43 * seconds_per_day),
            (4, None),
        ],
        "rating_id int, epoch_s bigint",
    )
    scaled_df = examples.with_scaled_calendar(df, df.where("rating_id < 3"))
    expected = [(1, 0, 0), (2, 0, 1), (3, 0, 2), (4, None, None)]
    assert (
        collect_sorted_rows(scaled_df, "rating_id", "month_scaled", "weekday_scaled")
        == expected
    )


def test_metrics_round_predictions_for_hit_rates_but_not_errors(spark):
    scored_df = create_small_df(
        spark,
        [(1.2, 1), (3.25, 3.5), (4, 5), (2, 4)],
        "predicted_rating double, rating double",
    )
    assert evaluation.compute_metrics(scored_df, 6).first() == pytest.approx(
        (4, 2, 0.8625, 1.129436, 0.25, 0.5, 0.75)
    )
    mae_df = evaluation.mae_by_stars(scored_df).withColumn("mae", F.round("mae", 9))
    assert collect_sorted_rows(mae_df) == [(1, 1, 0.2), (4, 1, 2), (5, 1, 1)]


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir", "idle_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    period = "coalesce(year(make_timestamp(epoch_s * 1000000))::VARCHAR, 'unknown')"
    ratings_df = run_sql(
        data_dir, f"SELECT *, {period} AS period FROM ratings"
    ).to_pandas()
    ratings_by_period = dict(list(ratings_df.groupby("period"))) | (
        {"all": ratings_df} if len(ratings_df) else {}
    )
    estimates = quality.profile_distinct_approx(spark, data_dir).collect()
    assert len(estimates) == 5 * len(ratings_by_period)
    for period, column, n_non_null, estimate in estimates:
        values = ratings_by_period[period][column].dropna()
        assert n_non_null == len(values)
        assert abs(estimate - values.nunique()) <= 0.05 * values.nunique()


def test_approx_residual_quantiles_are_within_rank_error_bound(spark, medium_dir):
    scored_df = run_sql(medium_dir, scoring_sql.PREDICTIONS).to_pandas()
    bands = np.select(
        [scored_df.predicted_rating < 2, scored_df.predicted_rating > 4],
        ["low", "high"],
        "middle",
    )
    estimates = scoring.residual_quantiles_approx(spark, medium_dir).collect()
    assert len(estimates) == 21
    for band, percentile, n_ratings, estimate in estimates:
        residuals = scored_df.residual[bands == band]
        assert n_ratings == len(residuals)
        assert (
            abs((residuals <= estimate + 1e-9).sum() - percentile / 100 * n_ratings)
            <= 0.002 * n_ratings + 2
        )
