"""Upsert delivered changes into the current ratings and the catalog, and refresh the store derived from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    every,
    lit,
    row_number,
    struct,
    when,
)

from reelscore.functions.titles import release_year
from reelscore.operators import catalog
from reelscore.operators.validation import REQUIRED_COLUMNS
from reelscore.sources import store

PAIR = ("user_id", "movie_id")

CURRENT_RATINGS_SCHEMA = (
    "user_id bigint, movie_id bigint, epoch_s bigint, is_delivered boolean, source_id bigint, rating double, "
    "was_logged boolean"
)


def rating_versions(
    ratings: DataFrame, source_id_col: str, is_delivered: bool
) -> DataFrame:
    """Convert logged or delivered ratings to the input schema of `current_ratings`, dropping incomplete rows."""
    return ratings.dropna(subset=REQUIRED_COLUMNS["ratings"]).select(
        *PAIR,
        "epoch_s",
        lit(is_delivered).alias("is_delivered"),
        col(source_id_col).alias("source_id"),
        "rating",
        lit(not is_delivered).alias("was_logged"),
    )


def current_ratings(versions: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie. Timestamp ties prefer delivered rows, then the higher source ID.

    Deduplication uses a max aggregate, so it is order-independent and idempotent when rows are replayed.
    """
    latest = F.max(struct("epoch_s", "is_delivered", "source_id", "rating"))
    latest_df = versions.groupBy(*PAIR).agg(
        latest.alias("newest"), bool_or("was_logged").alias("was_logged")
    )
    return latest_df.select(*PAIR, "newest.*", "was_logged")


def rating_status() -> Column:
    """Return the upsert status of a current rating: 'kept', 'updated' or 'inserted'."""
    return (
        when(~col("is_delivered"), "kept")
        .when(col("was_logged"), "updated")
        .otherwise("inserted")
    )


def get_latest_movie_records(delivered_movies: DataFrame) -> DataFrame:
    """Return the latest delivered record for each movie as (movie_id, title, genres)."""
    window = Window.partitionBy("movie_id").orderBy(desc("line_id"))
    ranked_df = delivered_movies.filter(col("movie_id").isNotNull()).withColumn(
        "age", row_number().over(window)
    )
    return ranked_df.filter(col("age") == 1).select(*REQUIRED_COLUMNS["movies"])


def apply_catalog_changes(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest delivered record for each movie into the catalog.

    `change` is 'added', 'moved' (release year changed), 'edited' (any other title or genre change) or 'same'.
    """
    attributes = struct("title", "genres", release_year().alias("year"))
    updates = get_latest_movie_records(changes).select(
        "movie_id", attributes.alias("delivered")
    )
    joined_df = movies.select("movie_id", attributes.alias("old")).join(
        updates, "movie_id", "full"
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(~new.year.eqNullSafe(old.year), "moved")
        .when(
            new.title.eqNullSafe(old.title) & new.genres.eqNullSafe(old.genres), "same"
        )
        .otherwise("edited")
    )
    return joined_df.withColumn("new", coalesce("delivered", old)).select(
        "movie_id", "new.*", change_type.alias("change")
    )


def refresh_store(
    ratings: DataFrame, movies: DataFrame, store_path: str
) -> list[int | None]:
    """Rebuild the store's year partitions that no longer match the catalog, and return their years.

    Actual and expected contents are compared per movie. Stale partitions are rebuilt from the rating log rather
    than from the store, so an interrupted refresh is safe to rerun.
    """
    movie_cols = ["movie_id", "title", "genres", "year"]
    enriched_df = catalog.enrich(ratings, movies)
    stored_by_movie = store.read_table(
        ratings.sparkSession, store_path, enriched_df.schema
    ).groupBy(*movie_cols)
    expected_counts = catalog.merge(
        ratings.groupBy("movie_id").agg(count("*").alias("n_due")),
        catalog.with_year(movies),
    )
    # Collects at most one row per four-digit year.
    stale_partitions = (
        stored_by_movie.agg(count("*").alias("n_held"))
        .unionByName(
            expected_counts.select(*movie_cols, "n_due"), allowMissingColumns=True
        )
        .groupBy(*movie_cols)
        .agg(F.sum("n_held").alias("n_held"), F.sum("n_due").alias("n_due"))
        .groupBy("year")
        .agg(
            every(equal_null("n_held", "n_due")).alias("is_current"),
            F.sum("n_due").alias("n_due"),
        )
        .filter(~col("is_current"))
        .collect()
    )
    stale_years = [row.year for row in stale_partitions]
    if stale_years:
        is_stale = coalesce(
            release_year().isin([year for year in stale_years if year is not None]),
            lit(False),
        )
        affected_movies = movies.filter(
            is_stale | (release_year().isNull() & lit(None in stale_years))
        )
        empty_years = [row.year for row in stale_partitions if row.n_due is None]
        store.overwrite_year_partitions(
            catalog.enrich(ratings, affected_movies), store_path, empty_years
        )
    return stale_years
