"""Jobs that generate and evaluate movie recommendations from a saved model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelscore.model.storage import open_model
from reelscore.operators import catalog, sampling
from reelscore.search import recommend
from reelscore.search.lookalikes import CandidateSearchSettings
from reelscore.search.nearest import nearest_others
from reelscore.sources.dataset import Dataset


def recommend_all_users(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top-k movies for every user in the model, including movies they have already rated."""
    movies = Dataset(spark, data_dir).movies
    model = open_model(spark, data_dir, model_dir)
    return recommend.with_titles(recommend.recommend(model, movies, k=k), movies)


def recommend_for_user(
    spark: SparkSession,
    data_dir: str,
    user_id: int,
    model_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Return the top-k movies for one user, or no rows if the user is not in the model."""
    movies = Dataset(spark, data_dir).movies
    model = open_model(spark, data_dir, model_dir)
    single_user_model = replace(
        model, users=model.users.filter(col("user_id") == user_id)
    )
    return recommend.with_titles(
        recommend.recommend(single_user_model, movies, k=k), movies
    ).orderBy("rank")


def recommend_unseen(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top-k movies for every user in the model, excluding movies they have already rated."""
    dataset = Dataset(spark, data_dir)
    model = open_model(spark, data_dir, model_dir)
    recommendations = recommend.recommend(
        model, dataset.movies, seen=dataset.ratings, k=k
    )
    return recommend.with_titles(recommendations, dataset.movies)


def recommend_with_fallback(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Recommend movies for each requesting user, falling back to the most-rated movies for cold-start users."""
    dataset = Dataset(spark, data_dir)
    model = open_model(spark, data_dir, model_dir)
    recommendations = recommend.recommend_or_most_rated(
        model, dataset.movies, dataset.requests, dataset.ratings, k
    )
    return recommend.with_titles(recommendations, dataset.movies)


def recommend_as_of_request(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Return point-in-time recommendations from movies released and not yet rated by the user as of each request."""
    dataset = Dataset(spark, data_dir)
    model = open_model(spark, data_dir, model_dir)
    return recommend.recommend_as_of(
        model, dataset.movies, dataset.requests, dataset.ratings, k
    )


def recommend_approx(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = 10,
    settings: CandidateSearchSettings = CandidateSearchSettings(),
) -> DataFrame:
    """Return approximate top-k movies for every user in the model, scoring a subset of the catalogue per user."""
    movies = Dataset(spark, data_dir).movies
    model = open_model(spark, data_dir, model_dir)
    return recommend.recommend_approximately(model, movies, k, settings)


def recommendation_exposure(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Compare each movie's recommendation count with its rating count."""
    dataset = Dataset(spark, data_dir)
    model = open_model(spark, data_dir, model_dir)
    recommendations = recommend.recommend(model, dataset.movies, k=k)
    return recommend.exposure(
        recommendations, recommend.candidates(model, dataset.movies), dataset.ratings
    )


def ranking_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Compute precision@k, recall@k and hit rate on the test set for the model and a popularity baseline."""
    dataset = Dataset(spark, data_dir)
    model = open_model(spark, data_dir, model_dir)
    return recommend.ranking_quality(
        model, dataset.movies, sampling.split(dataset.ratings), k
    )


def similar_movies(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Find each catalogue movie's k nearest neighbours by raw factor vector, for 'more like this' recommendations."""
    movies = Dataset(spark, data_dir).movies
    model = open_model(spark, data_dir, model_dir)
    neighbors = nearest_others(
        catalog.filter_in_catalog(model.movies, movies), "movie_id", model.n_factors, k
    )
    titles = movies.select(
        col("movie_id").alias("neighbor_id"), col("title").alias("similar_title")
    )
    similar_id = col("neighbor_id").alias("similar_movie_id")
    return neighbors.join(titles, "neighbor_id").select(
        "movie_id", "rank", similar_id, "similar_title", "distance"
    )
