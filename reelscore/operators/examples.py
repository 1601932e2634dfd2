"""Build training examples from ratings: movie age, targets, sample weights, dense indices and time features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    when,
)

from reelscore.functions.calendar import age_bucket, calendar_parts, movie_age, utc_year
from reelscore.functions.stars import LossWeights, to_unit_scale
from reelscore.functions.titles import release_year
from reelscore.operators.numbering import with_row_index
from reelscore.operators.sampling import Split
from reelscore.sources.scratch import materialize

TEST_ROW_STATUSES = ("unusable", "new_both", "new_user", "new_movie", "warm")


def release_years(movies: DataFrame) -> DataFrame:
    """Return (movie_id, year) for movies that have a release year."""
    return movies.select("movie_id", release_year().alias("year")).filter(
        col("year").isNotNull()
    )


def with_age(events: DataFrame) -> DataFrame:
    """Add `movie_age` and `age_bucket`, derived from `epoch_s` and the release `year`."""
    events_with_age = events.withColumn("movie_age", movie_age(utc_year(), col("year")))
    return events_with_age.withColumn("age_bucket", age_bucket(col("movie_age")))


def _is_usable() -> Column:
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL"
            for name in ("user_id", "movie_id", "rating", "epoch_s", "year")
        )
    )


def get_usable_ratings(
    ratings: DataFrame, movies: DataFrame | None = None
) -> DataFrame:
    """Keep rows with a non-null user, movie, rating, timestamp and release year, and add the movie's age.

    The year is joined from `movies` if given. Otherwise `ratings` must already have a `year` column.
    """
    ratings_with_year = (
        ratings if movies is None else ratings.join(release_years(movies), "movie_id")
    )
    return with_age(ratings_with_year.filter(_is_usable()))


def with_target(examples: DataFrame, weights: LossWeights = LossWeights()) -> DataFrame:
    """Add the unit-scale training `target` and the sample `weight`."""
    return examples.withColumns(
        {"target": to_unit_scale(col("rating")), "weight": weights.of(col("rating"))}
    )


def dimensions(examples: DataFrame, n_factors: int) -> DataFrame:
    """Return one row with the dimensions and parameter count of a model trained on these examples."""
    counts = examples.agg(
        count("*").alias("n_examples"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        coalesce(F.max("age_bucket") + 1, lit(0)).alias("n_age_buckets"),
    )
    n_entities = col("n_users") + col("n_movies")
    n_norm_vectors, n_global_biases = 6, 1
    n_vectors = n_entities + col("n_age_buckets") + n_norm_vectors
    return counts.withColumn(
        "n_parameters", n_factors * n_vectors + n_entities + n_global_biases
    )


def dense_index(ratings: DataFrame, id_col: str) -> DataFrame:
    """Index distinct ids from 0 in order of first appearance. Returns (raw_id, first_rating_id, idx)."""
    ids = ratings.filter(col(id_col).isNotNull()).groupBy(col(id_col).alias("raw_id"))
    return with_row_index(
        ids.agg(F.min("rating_id").alias("first_rating_id")), ["first_rating_id"], "idx"
    )


def encode(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `user_idx` and `movie_idx` from the dense indices, dropping rows with an id missing from either."""
    for side, index in (("movie", movies), ("user", users)):
        lookup = index.select(
            col("raw_id").alias(f"{side}_id"), col("idx").alias(f"{side}_idx")
        )
        ratings = ratings.join(lookup, f"{side}_id")
    return ratings


def with_cold_start_status(split: Split, movies: DataFrame) -> DataFrame:
    """Label each test row with a `status` indicating whether a model fitted on the training set could score it."""
    train_ids = (
        get_usable_ratings(split.train, movies)
        .groupingSets([["user_id"], ["movie_id"]], "user_id", "movie_id")
        .count()
    )
    train_ids = materialize(train_ids, "trained-ids")
    test_df = split.test.join(release_years(movies), "movie_id", "left")
    for side in ("movie", "user"):
        seen_ids = train_ids.filter(col(f"{side}_id").isNotNull()).select(
            f"{side}_id", lit(True).alias(f"_{side}")
        )
        test_df = test_df.join(seen_ids, f"{side}_id", "left")
    is_new_user = col("_user").isNull()
    is_new_movie = col("_movie").isNull()
    status = (
        when(~_is_usable(), "unusable")
        .when(is_new_user & is_new_movie, "new_both")
        .when(is_new_user, "new_user")
        .when(is_new_movie, "new_movie")
        .otherwise("warm")
    )
    return test_df.select(*split.test.columns, status.alias("status"))


def count_by_status(test_df: DataFrame) -> DataFrame:
    """Count rows, distinct users and distinct movies for each of TEST_ROW_STATUSES, with zeros for absent statuses."""
    counts = test_df.groupBy("status").agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
    )
    statuses = test_df.sparkSession.tvf.explode(lit(list(TEST_ROW_STATUSES))).toDF(
        "status"
    )
    return statuses.join(counts, "status", "left").fillna(0)


def with_scaled_calendar(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add raw and min-max scaled year, month and weekday features, with the scaling fitted on `train_df`."""
    parts = calendar_parts()
    ranges = train_df.agg(
        *(array(F.min(part), F.max(part)).alias(name) for name, part in parts.items())
    ).first()
    columns = {f"rated_{name}": part for name, part in parts.items()}
    for name, part in parts.items():
        low, high = ranges[name]
        columns[f"{name}_scaled"] = (
            when(part.isNotNull(), 0.0) if low == high else (part - low) / (high - low)
        )
    return df.withColumns(columns)
