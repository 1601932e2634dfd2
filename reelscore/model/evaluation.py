"""Evaluation metrics that compare predictions on the star scale with the actual `rating`."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    transform,
    when,
)

from reelscore.functions.hashing import DEFAULT_SEED, sampling_hash
from reelscore.functions.stars import WHOLE_STARS, LossWeights, nearest_half_star
from reelscore.functions.titles import genre_tokens
from reelscore.sources.scratch import materialize

# Maximum absolute error that counts as a hit, after rounding the prediction to the nearest half star.
HIT_RATE_TOLERANCES = {
    "exact_match": 0.0,
    "within_half_star": 0.5,
    "within_one_star": 1.0,
}

# Minimum rating count for each user activity class.
ACTIVITY_CLASSES = {"1000+": 1000, "100-999": 100, "10-99": 10, "1-9": 1}


def _error(prediction_col: str = "predicted_rating") -> Column:
    return col(prediction_col) - col("rating")


def error_aggregates(prediction_col: str = "predicted_rating") -> list[Column]:
    """Return the `mae` and `rmse` aggregate expressions for the unrounded prediction."""
    error = _error(prediction_col)
    return [avg(F.abs(error)).alias("mae"), sqrt(avg(error * error)).alias("rmse")]


def mean_error() -> Column:
    """Return the `mean_error` aggregate expression, which is positive when the model overpredicts."""
    return avg(_error()).alias("mean_error")


def metric_aggregates(prediction_col: str = "predicted_rating") -> list[Column]:
    """Return aggregate expressions for `n_scored`, `mae`, `rmse` and the three hit rates."""
    abs_error = F.abs(nearest_half_star(col(prediction_col)) - col("rating"))
    hit_rates = [
        avg((abs_error <= tol).cast("int")).alias(name)
        for name, tol in HIT_RATE_TOLERANCES.items()
    ]
    return [count("*").alias("n_scored"), *error_aggregates(prediction_col), *hit_rates]


def compute_metrics(predictions: DataFrame, n_test: int) -> DataFrame:
    """Return one row with all metrics and `n_excluded`, the number of unscored rows out of `n_test`."""
    metrics = predictions.agg(*metric_aggregates())
    return metrics.select(
        "n_scored", (n_test - col("n_scored")).alias("n_excluded"), *metrics.columns[1:]
    )


def compare_variants(predictions: DataFrame, variants: Mapping[str, str]) -> DataFrame:
    """Compute all metrics for each variant's prediction column in a single pass over the same rows."""
    results = [
        struct(lit(name).alias("variant"), *metric_aggregates(column))
        for name, column in variants.items()
    ]
    return predictions.agg(array(*results).alias("results")).select(inline("results"))


def weighted_losses(
    predictions: DataFrame, weight_configs: Sequence[LossWeights]
) -> DataFrame:
    """Compute the mean weighted loss for each weight configuration in a single pass."""
    results = [
        struct(
            *(lit(value).alias(name) for name, value in asdict(weights).items()),
            count("*").alias("n_scored"),
            avg(weights.loss(col("prediction"), col("rating"))).alias("loss"),
        )
        for weights in weight_configs
    ]
    return predictions.agg(array(*results).alias("results")).select(inline("results"))


def mae_by_stars(
    predictions: DataFrame, variants: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute the MAE per whole-star rating as `mae`, or as one `<variant>_mae` column per variant."""
    columns = (
        {f"{name}_mae": column for name, column in variants.items()}
        if variants
        else {"mae": "predicted_rating"}
    )
    mae_aggs = [
        avg(F.abs(_error(column))).alias(name) for name, column in columns.items()
    ]
    filtered = predictions.filter(col("rating").isin(*WHOLE_STARS))
    return filtered.groupBy(col("rating").cast("int").alias("stars")).agg(
        count("*").alias("n_ratings"), *mae_aggs
    )


def spot_check(
    predictions: DataFrame,
    prediction_col: str = "predicted_rating",
    size: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a random sample of predictions, rounded to half stars, alongside the actual ratings."""
    rounded = nearest_half_star(col(prediction_col))
    preview = predictions.select(
        "rating_id",
        "rating",
        rounded.alias("rounded_prediction"),
        F.abs(rounded - col("rating")).alias("abs_error"),
    )
    return preview.orderBy(
        sampling_hash("rating_id", "preview", seed), "rating_id"
    ).limit(size)


def errors_by_segment(
    predictions: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute error metrics by genre, age bucket and user activity (the user's row count in `ratings`).

    Errors are pre-aggregated by movie, age bucket and activity class, so only partial sums are exploded into segments.
    """
    row_count = count("*")
    activity = coalesce(
        *(
            when(row_count >= min_count, name)
            for name, min_count in ACTIVITY_CLASSES.items()
        )
    )
    user_activity = materialize(
        ratings.groupBy("user_id").agg(activity.alias("activity")), "user-activity"
    )
    error = _error()
    partial_sums = (
        predictions.join(user_activity, "user_id")
        .groupBy("movie_id", "age_bucket", "activity")
        .agg(
            row_count.alias("n"),
            F.sum(error).alias("signed"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
        )
    )

    def build_segment(dimension: str, value: Column) -> Column:
        return struct(
            lit(dimension).alias("dimension"), value.cast("string").alias("segment")
        )

    segments = concat(
        transform(genre_tokens(), lambda token: build_segment("genre", token)),
        array(
            build_segment("age_bucket", col("age_bucket")),
            build_segment("user_activity", col("activity")),
        ),
    )
    n_ratings = F.sum("n")
    return (
        partial_sums.join(movies, "movie_id")
        .select("n", "signed", "absolute", "squared", inline(segments))
        .groupBy("dimension", "segment")
        .agg(
            n_ratings.alias("n_ratings"),
            (F.sum("absolute") / n_ratings).alias("mae"),
            sqrt(F.sum("squared") / n_ratings).alias("rmse"),
            (F.sum("signed") / n_ratings).alias("mean_error"),
        )
    )


def residual_quantiles(
    df: DataFrame, band: Column, percentiles: Sequence[int], rank_error: float = 1e-4
) -> DataFrame:
    """Approximate residual percentiles per band using mergeable sketches with rank error at most `rank_error`."""
    quantiles = percentile_approx(
        "residual", [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    return (
        df.groupBy(band.alias("band"))
        .agg(count("*").alias("n_ratings"), quantiles.alias("residuals"))
        .select("band", "n_ratings", posexplode("residuals").alias("pos", "residual"))
        .select(
            "band",
            get(lit(list(percentiles)), "pos").alias("pct"),
            "n_ratings",
            "residual",
        )
    )
