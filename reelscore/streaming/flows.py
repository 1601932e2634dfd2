"""Transformations used by the streaming jobs, independent of sources and sinks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from reelscore.functions.calendar import month_start
from reelscore.functions.stars import nearest_half_star
from reelscore.functions.titles import release_year
from reelscore.model import evaluation
from reelscore.model.factors import FactorModel
from reelscore.operators import catalog, examples, statistics
from reelscore.sources.formats import DAT_FORMATS

RATING_LINE_FORMAT = DAT_FORMATS["ratings"]


def parse_distinct_ratings(lines: DataFrame) -> DataFrame:
    """Parse rating lines, drop incomplete records and deduplicate the rest."""
    return catalog.with_timestamp(
        RATING_LINE_FORMAT.parse(lines, keep=()).dropna()
    ).dropDuplicates()


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed or incomplete rating lines with a rejection `reason`."""
    rejected_df = lines.filter(
        ~RATING_LINE_FORMAT.is_record() | RATING_LINE_FORMAT.has_empty_field()
    )
    return rejected_df.withColumn(
        "reason", coalesce(RATING_LINE_FORMAT.fault(), lit("incomplete"))
    )


def rating_versions(ratings: DataFrame) -> DataFrame:
    """Drop incomplete ratings and count each remaining row as one version of a user's rating of a movie."""
    return ratings.dropna().withColumn("n_versions", lit(1))


def latest_ratings(versions: DataFrame) -> DataFrame:
    """Return the latest rating and total n_versions per user and movie, breaking ties by highest rating_id."""
    latest = F.max(struct("epoch_s", "rating_id", "rating")).alias("newest")
    latest_df = versions.groupBy("user_id", "movie_id").agg(
        latest, F.sum("n_versions").alias("n_versions")
    )
    return latest_df.select(
        "user_id",
        "movie_id",
        "newest.rating_id",
        "newest.rating",
        "newest.epoch_s",
        "n_versions",
    )


def predict_requests(
    requests: DataFrame, model: FactorModel, movies: DataFrame
) -> DataFrame:
    """Return one response per request: a prediction, or a `status` explaining why it could not be scored.

    This is stateless, so Spark can split a skewed join partition when one user sends a large share of the requests.
    """
    movie_years = movies.select(
        "movie_id", release_year().alias("year"), lit(True).alias("is_listed")
    )
    features_df = examples.with_age(requests.join(movie_years, "movie_id", "left"))
    status = (
        when(
            col("user_id").isNull()
            | col("movie_id").isNull()
            | col("epoch_s").isNull(),
            "incomplete",
        )
        .when(col("user_bias").isNull(), "unknown_user")
        .when(col("is_listed").isNull() | col("movie_bias").isNull(), "unknown_movie")
        .when(col("year").isNull(), "no_year")
        .otherwise("scored")
    )
    rounded = nearest_half_star(col("predicted_rating")).alias("rounded_prediction")
    return model.predict(features_df, "left").select(
        "request_id", status.alias("status"), "predicted_rating", rounded
    )


def monthly_errors(
    ratings: DataFrame, model: FactorModel, movies: DataFrame
) -> DataFrame:
    """Compute error metrics per calendar month over the ratings the model can score."""
    by_month = model.score_ratings(ratings, movies).groupBy(
        month_start().alias("month_start")
    )
    return by_month.agg(
        count("*").alias("n_scored"),
        *evaluation.error_aggregates(),
        evaluation.mean_error()
    )


def pooled_errors(errors: DataFrame) -> DataFrame:
    """Combine the `monthly_errors` of several batches, weighted by n_scored."""

    def weighted_mean(metric: Column) -> Column:
        return F.sum(col("n_scored") * metric) / F.sum("n_scored")

    return errors.groupBy("month_start").agg(
        F.sum("n_scored").alias("n_scored"),
        weighted_mean(col("mae")).alias("mae"),
        sqrt(weighted_mean(F.pow("rmse", 2))).alias("rmse"),
        weighted_mean(col("mean_error")).alias("mean_error"),
    )


def count_monthly_ratings(ratings: DataFrame) -> DataFrame:
    """Count ratings per calendar month and movie."""
    valid_df = ratings.dropna(subset=["movie_id", "epoch_s"])
    return valid_df.groupBy(month_start().alias("month_start"), "movie_id").agg(
        count("*").alias("n_ratings")
    )


def monthly_charts(counts: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """Return each month's `n` most rated titles from the output of `count_monthly_ratings`."""
    counts_with_titles = catalog.merge(counts, statistics.titles(movies))
    totals = counts_with_titles.groupBy("month_start", "title").agg(
        F.sum("n_ratings").alias("n_ratings")
    )
    rank = row_number().over(
        Window.partitionBy("month_start").orderBy(desc("n_ratings"), "title")
    )
    return totals.select(
        "month_start", rank.alias("rank"), "title", "n_ratings"
    ).filter(col("rank") <= n)
