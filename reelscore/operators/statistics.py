"""Rating statistics per title, user, movie, genre and movie age."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from reelscore.functions.calendar import age_bucket, movie_age, utc_year
from reelscore.functions.stars import HIGH_RATING, LOW_RATING
from reelscore.functions.titles import genre_tokens, release_year
from reelscore.operators import catalog


def _rating_sums() -> list[Column]:
    """Build additive aggregates for later rollups: row count, non-null rating count and rating sum."""
    return [
        count("*").alias("n_ratings"),
        count("rating").alias("n_filled"),
        F.sum("rating").alias("stars"),
    ]


def _mean_rating() -> Column:
    return try_divide(F.sum("stars"), F.sum("n_filled")).alias("mean_rating")


def count_by_rating(ratings: DataFrame, *keys: str) -> DataFrame:
    """Count the occurrences (`n`) of each rating value per key, including null ratings."""
    return ratings.groupBy(*keys, "rating").agg(count("*").alias("n"))


def quantile(probability: float, total_count: Column) -> Column:
    """Aggregate value counts (rating, n, n_before) into an exact quantile using linear interpolation."""
    position = probability * (total_count - 1)

    def value_at(index: Column) -> Column:
        return F.max(when(col("n_before") <= index, col("rating")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def describe_rating_counts(rating_counts: DataFrame, key: str) -> DataFrame:
    """Compute the count, mean, exact median and sample standard deviation per key from (key, rating, n) rows.

    Each key has one row per rating value regardless of its rating count, so hot keys do not cause skew.
    """
    rating = col("rating")
    n = col("n")
    total_count = col("n_filled")
    n_non_null = when(rating.isNotNull(), n).otherwise(0)
    window = Window.partitionBy(key).orderBy(rating)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative_df = rating_counts.withColumns(
        {
            "n_before": F.sum(n_non_null).over(cumulative_window) - n_non_null,
            "n_filled": F.sum(n_non_null).over(full_window),
            "mean": try_divide(
                F.sum(rating * n).over(full_window), F.sum(n_non_null).over(full_window)
            ),
        }
    )
    sum_of_squares = when(F.min(rating) == F.max(rating), 0.0).otherwise(
        F.sum(n * F.pow(rating - col("mean"), 2))
    )
    return cumulative_df.groupBy(key).agg(
        F.sum(n).alias("n_ratings"),
        F.max("mean").alias("mean_rating"),
        quantile(0.5, total_count).alias("median_rating"),
        sqrt(try_divide(sum_of_squares, F.max(total_count) - 1)).alias("std_rating"),
    )


def titles(movies: DataFrame) -> DataFrame:
    """Return (movie_id, title) for movies with a non-null title. Several IDs may share a title."""
    return movies.filter(col("title").isNotNull()).select("movie_id", "title")


def title_stats(movie_tally: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the count, mean, median and standard deviation per title from rating value counts by movie_id."""
    return describe_rating_counts(catalog.merge(movie_tally, titles(movies)), "title")


def title_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count and mean rating for each rated title."""
    per_movie = catalog.merge(
        ratings.groupBy("movie_id").agg(*_rating_sums()), titles(movies)
    )
    return per_movie.groupBy("title").agg(
        F.sum("n_ratings").alias("n_ratings"), _mean_rating()
    )


def top_by_count(df: DataFrame, tiebreak_col: str, n: int) -> DataFrame:
    """Return the top `n` rows by n_ratings, prepending a one-based `rank` column."""
    top_df = df.orderBy(desc("n_ratings"), tiebreak_col).limit(n)
    sort_struct = struct(
        -col("n_ratings"), tiebreak_col, struct(*df.columns).alias("row")
    )
    ranked_df = top_df.agg(
        sort_array(collect_list(sort_struct)).alias("entries")
    ).select(posexplode("entries"))
    return ranked_df.select((col("pos") + 1).alias("rank"), "col.row.*")


def user_stats(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count, distinct movie count, and rating mean, median and standard deviation."""
    ratings = ratings.filter(col("user_id").isNotNull())
    movies_per_user = ratings.groupBy("user_id").agg(
        count_distinct("movie_id").alias("n_movies")
    )
    stats = describe_rating_counts(count_by_rating(ratings, "user_id"), "user_id").join(
        movies_per_user, "user_id"
    )
    return stats.select(
        "user_id", "n_ratings", "n_movies", "mean_rating", "median_rating", "std_rating"
    )


def movie_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return every catalog movie with its release year, rating count and distinct user count."""
    counts = ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"), count_distinct("user_id").alias("n_users")
    )
    movies_with_year = movies.select("movie_id", "title", release_year().alias("year"))
    return movies_with_year.join(counts, "movie_id", "left").fillna(
        0, ["n_ratings", "n_users"]
    )


def size_summary(ratings_with_year: DataFrame) -> DataFrame:
    """Return a one-row summary: row, user and movie counts, maximum IDs and the number of rows without a year."""
    return ratings_with_year.agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        F.max("user_id").alias("max_user_id"),
        F.max("movie_id").alias("max_movie_id"),
        count_if(col("year").isNull()).alias("n_without_year"),
    )


def genre_year_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating, movie and user counts and the mean rating per genre and release year.

    A rating counts toward each of its movie's genres.
    """
    movie_genres = movies.select(
        "movie_id", explode(genre_tokens()).alias("genre"), release_year().alias("year")
    )
    per_movie = (
        ratings.groupBy("movie_id").agg(*_rating_sums()).join(movie_genres, "movie_id")
    )
    per_user = (
        ratings.filter(col("user_id").isNotNull())
        .join(movie_genres, "movie_id")
        .select("genre", "year", "user_id")
    )
    return (
        per_movie.unionByName(per_user.distinct(), allowMissingColumns=True)
        .groupBy("genre", "year")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            count("movie_id").alias("n_movies"),
            count("user_id").alias("n_users"),
            _mean_rating(),
        )
    )


def age_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating and movie counts, the mean rating and the shares of low and high ratings per age bucket.

    Buckets are based on the movie's age at the time of the rating.
    """
    release_years = movies.select("movie_id", release_year().alias("year")).dropna()
    rating = col("rating")
    return (
        catalog.merge(
            ratings.filter(rating.isNotNull() & col("epoch_s").isNotNull()),
            release_years,
        )
        .groupBy(age_bucket(movie_age(utc_year(), col("year"))).alias("age_bucket"))
        .agg(
            count("*").alias("n_ratings"),
            count_distinct("movie_id").alias("n_movies"),
            avg(rating).alias("mean_rating"),
            avg((rating < LOW_RATING).cast("int")).alias("low_share"),
            avg((rating > HIGH_RATING).cast("int")).alias("high_share"),
        )
    )
