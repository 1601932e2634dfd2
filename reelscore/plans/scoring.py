"""Jobs that score ratings and requests with a saved model and compute its error metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelscore.functions.stars import LossWeights
from reelscore.model import evaluation
from reelscore.model.factors import FactorModel
from reelscore.model.storage import open_model, save_model
from reelscore.operators import sampling
from reelscore.search.correction import band
from reelscore.sources.dataset import Dataset
from reelscore.sources.output import OutputDirectory

# The loss settings in use, as (alpha, beta, low boost, high boost).
LOSS_SETTINGS = (
    LossWeights(5, 3, 5, 2),
    LossWeights(5, 3, 4, 2),
    LossWeights(5, 3, 3, 2),
    LossWeights(3, 2, 5, 2),
)

RESIDUAL_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def _score_test_rows(dataset: Dataset, model: FactorModel) -> DataFrame:
    return model.score_ratings(sampling.split(dataset.ratings).test, dataset.movies)


def save_load_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Save and reload the model, then score the prediction requests with the reloaded copy."""
    dataset = Dataset(spark, data_dir)
    model = open_model(spark, data_dir, model_dir)
    reloaded_model = save_model(model, OutputDirectory(spark, output_dir).path("model"))
    predictions = reloaded_model.score_requests(dataset.requests, dataset.movies)
    return predictions.select(
        "request_id", "user_id", "movie_id", "age_bucket", "predicted_rating"
    )


def normalize_factors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the normalised user, movie and age vectors used for scoring, one row per element."""
    return open_model(spark, data_dir, model_dir).normalized_elements()


def predict_ratings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the prediction and residual for every rating that the model can score."""
    dataset = Dataset(spark, data_dir)
    model = open_model(spark, data_dir, model_dir)
    scored_df = model.score_ratings(dataset.ratings, dataset.movies)
    return scored_df.select(
        "rating_id",
        "user_id",
        "movie_id",
        "age_bucket",
        "rating",
        "predicted_rating",
        "residual",
    )


def weighted_loss(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the weighted loss over all scored ratings for each entry in LOSS_SETTINGS."""
    dataset = Dataset(spark, data_dir)
    model = open_model(spark, data_dir, model_dir)
    return evaluation.weighted_losses(
        model.score_ratings(dataset.ratings, dataset.movies), LOSS_SETTINGS
    )


def evaluate_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute MAE, RMSE and the three hit rates on the test set."""
    dataset = Dataset(spark, data_dir)
    model = open_model(spark, data_dir, model_dir)
    split = sampling.split(dataset.ratings)
    return evaluation.compute_metrics(
        model.score_ratings(split.test, dataset.movies), split.n_test
    )


def mae_by_rating(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute test MAE per whole-star rating to show the error at the extremes of the scale."""
    dataset = Dataset(spark, data_dir)
    model = open_model(spark, data_dir, model_dir)
    return evaluation.mae_by_stars(_score_test_rows(dataset, model))


def sample_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, size: int = 20
) -> DataFrame:
    """Return a random sample of test predictions with the actual ratings, for manual inspection."""
    dataset = Dataset(spark, data_dir)
    model = open_model(spark, data_dir, model_dir)
    return evaluation.spot_check(_score_test_rows(dataset, model), size=size)


def error_by_segment(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the test error by genre, movie age and user activity."""
    dataset = Dataset(spark, data_dir)
    model = open_model(spark, data_dir, model_dir)
    return evaluation.errors_by_segment(
        _score_test_rows(dataset, model), dataset.ratings, dataset.movies
    )


def residual_quantiles_approx(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute approximate residual percentiles for the low, middle and high prediction bands."""
    dataset = Dataset(spark, data_dir)
    model = open_model(spark, data_dir, model_dir)
    scored_df = model.score_ratings(dataset.ratings, dataset.movies)
    return evaluation.residual_quantiles(
        scored_df, band(col("predicted_rating")), RESIDUAL_PERCENTS
    )
