"""Join ratings with the movie catalogue.

Movie-level columns are computed on the catalogue before the join. No join hints are used: Spark broadcasts
the catalogue when it is small enough, and otherwise splits the skewed partitions of popular movies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, timestamp_seconds

from reelscore.functions.titles import release_year
from reelscore.sources.scratch import materialize


def with_year(df: DataFrame) -> DataFrame:
    """Add the release `year` parsed from the title."""
    return df.withColumn("year", release_year())


def with_timestamp(events: DataFrame, output_col: str = "rated_at") -> DataFrame:
    """Replace `epoch_s` with a timestamp column. No-op if the DataFrame has already been converted."""
    if "epoch_s" not in events.columns:
        return events
    return events.withColumn(output_col, timestamp_seconds("epoch_s")).drop("epoch_s")


def filter_in_catalog(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep only rows whose `movie_id` is in the catalogue."""
    return df.join(movies, "movie_id", "left_semi")


def merge(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join ratings with the catalogue on `movie_id`."""
    return ratings.join(movies, "movie_id")


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add catalogue columns, release year and timestamp to ratings, matching the processed store's schema."""
    merged = with_timestamp(merge(ratings, with_year(movies)))
    return merged.select(
        "rating_id",
        "user_id",
        "movie_id",
        "title",
        "genres",
        "rating",
        "year",
        "rated_at",
    )


def with_rating_count(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add `n_ratings`, the number of rating rows per movie (0 for unrated movies)."""
    counts = ratings.groupBy("movie_id").agg(count("*").alias("n_ratings"))
    return movies.join(counts, "movie_id", "left").fillna(0, ["n_ratings"])


def catalog_variants(merged: DataFrame) -> DataFrame:
    """Return each distinct (movie_id, title, genres) with its row count and the movie's number of variants."""
    variants = merged.filter(col("movie_id").isNotNull()).groupBy(
        "movie_id", "title", "genres"
    )
    variants = materialize(variants.agg(count("*").alias("n_rows")), "spellings")
    variant_counts = materialize(
        variants.groupBy("movie_id").agg(count("*").alias("n_variants")), "variants"
    )
    return variants.join(variant_counts, "movie_id")


def most_common_variants(merged: DataFrame) -> DataFrame:
    """Rebuild the catalogue from merged ratings using each movie's most frequent (title, genres) pair."""
    counts = merged.groupBy("movie_id", "title", "genres").count()
    most_common = counts.groupBy("movie_id").agg(
        F.max(struct("count", "title", "genres")).alias("usual")
    )
    return most_common.select("movie_id", "usual.title", "usual.genres")
