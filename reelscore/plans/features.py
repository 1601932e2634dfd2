"""Feature engineering jobs: genre encoding, sampling, train/test splits, ID mappings and temporal features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelscore.functions.hashing import DEFAULT_SEED
from reelscore.operators import catalog, examples, sampling
from reelscore.operators.genres import Vocabulary
from reelscore.operators.stacking import union_with_label
from reelscore.sources.dataset import Dataset
from reelscore.sources.output import OutputDirectory

# Sizes range from a smoke test to a full training run.
SAMPLE_SIZES = (10_000, 50_000, 500_000, 3_500_000)


def genre_multi_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multi-hot encode the genres for each rating, and write the vocabulary built from the rated movies."""
    dataset = Dataset(spark, data_dir)
    vocabulary = Vocabulary.of(
        dataset.movies.join(dataset.ratings.select("movie_id").distinct(), "movie_id")
    )
    OutputDirectory(spark, output_dir).write("genres", vocabulary.table(spark))
    encoded_df = catalog.merge(dataset.ratings, vocabulary.with_flags(dataset.movies))
    return encoded_df.select("rating_id", "movie_id", "genre_flags", "n_genres")


def training_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the usable ratings with target, movie age and loss weight, and report the excluded row count."""
    dataset = Dataset(spark, data_dir)
    examples_df = examples.with_target(
        examples.get_usable_ratings(dataset.ratings, dataset.movies)
    )
    OutputDirectory(spark, output_dir).report(
        n_left_out=dataset.ratings.count() - examples_df.count()
    )
    return examples_df.select(
        "rating_id",
        "user_id",
        "movie_id",
        "target",
        "movie_age",
        "age_bucket",
        "weight",
    )


def sample_exact(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = SAMPLE_SIZES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw nested random samples of exact sizes from the ratings."""
    return sampling.nested_samples(Dataset(spark, data_dir).ratings, sizes, seed=seed)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ratings with an exact fraction of randomly selected rows flagged as `is_test`."""
    return sampling.split(
        Dataset(spark, data_dir).ratings, test_share=test_share, seed=seed
    ).rows


def id_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write zero-based dense indices for users and movies, in order of first appearance."""
    ratings = Dataset(spark, data_dir).ratings
    mappings = {
        kind: examples.dense_index(ratings, f"{kind}_id") for kind in ("user", "movie")
    }
    return OutputDirectory(spark, output_dir).write(
        "id_mapping", union_with_label(mappings, "kind")
    )


def apply_id_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both splits with the training set's ID mappings, dropping test rows with unseen IDs."""
    dataset = Dataset(spark, data_dir)
    split = sampling.split(dataset.ratings)
    train_df = examples.get_usable_ratings(split.train, dataset.movies)
    user_mapping, movie_mapping = (
        examples.dense_index(train_df, column) for column in ("user_id", "movie_id")
    )
    encoded_df = examples.encode(
        examples.get_usable_ratings(split.rows, dataset.movies),
        user_mapping,
        movie_mapping,
    )
    return encoded_df.select("rating_id", "is_test", "user_idx", "movie_idx", "rating")


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each test row 'warm' if a model fit on the training set could score it, or with the reason it could not."""
    dataset = Dataset(spark, data_dir)
    return examples.with_cold_start_status(
        sampling.split(dataset.ratings), dataset.movies
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test rows by cold-start status, showing how many cannot be scored and why."""
    return examples.count_by_status(cold_start_rows(spark, data_dir))


def model_dimensions(
    spark: SparkSession, data_dir: str, n_factors: int = 128
) -> DataFrame:
    """Count the users, movies, age buckets and parameters of a model trained on all usable ratings."""
    dataset = Dataset(spark, data_dir)
    return examples.dimensions(
        examples.get_usable_ratings(dataset.ratings, dataset.movies), n_factors
    )


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's year, month and weekday, both raw and min-max scaled using the training set's range."""
    ratings = Dataset(spark, data_dir).ratings
    scaled_df = examples.with_scaled_calendar(
        ratings.select("rating_id", "epoch_s"), sampling.split(ratings).train
    )
    return scaled_df.drop("epoch_s")
