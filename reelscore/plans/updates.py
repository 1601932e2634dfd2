"""Jobs that apply incremental updates to the current ratings, the catalog and the processed store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelscore.operators import catalog, upserts
from reelscore.sources import records, store
from reelscore.sources.dataset import Dataset
from reelscore.sources.output import OutputDirectory
from reelscore.sources.versions import MergedTable


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming ratings into a table of the latest rating per user and movie, seeded from the rating log."""
    dataset = Dataset(spark, data_dir)
    path = OutputDirectory(spark, output_dir).path("current_ratings")
    table = MergedTable(
        spark,
        path,
        upserts.CURRENT_RATINGS_SCHEMA,
        upserts.PAIR,
        upserts.current_ratings,
    )
    table.merge(
        upserts.rating_versions(dataset.ratings, "rating_id", is_delivered=False),
        number=0,
    )
    table.merge(
        upserts.rating_versions(
            records.parse_dat_records(dataset.dat_lines, "ratings"),
            "line_id",
            is_delivered=True,
        )
    )
    return table.read().select(
        "user_id",
        "movie_id",
        "rating",
        "epoch_s",
        upserts.rating_status().alias("status"),
    )


def _write_updated_catalog(dataset: Dataset, output: OutputDirectory) -> DataFrame:
    changes = records.parse_dat_records(dataset.dat_lines, "movies")
    return output.write(
        "movies", upserts.apply_catalog_changes(dataset.movies, changes)
    )


def upsert_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected movies into the catalog and write the result."""
    movies = _write_updated_catalog(
        Dataset(spark, data_dir), OutputDirectory(spark, output_dir)
    )
    change = col("change")
    status = (
        when(change == "added", "inserted")
        .when(change == "same", "unchanged")
        .otherwise("updated")
    )
    return movies.select("movie_id", "title", "genres", "year", status.alias("status"))


def refresh_store_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply catalog changes to the enriched ratings store, rewriting only the affected year partitions.

    If the store is missing or incomplete, it is first built from the original catalog.
    """
    dataset = Dataset(spark, data_dir)
    output = OutputDirectory(spark, output_dir)
    path = output.path("movie_ratings")
    enriched_ratings = catalog.enrich(dataset.ratings, dataset.movies)
    store.write_if_absent(spark, path, lambda: enriched_ratings)
    movies = _write_updated_catalog(dataset, output)
    output.report(
        rewritten_years=upserts.refresh_store(
            dataset.ratings, movies.drop("change"), path
        )
    )
    stored_ratings = store.read_table(spark, path, enriched_ratings.schema)
    statuses = movies.select("movie_id", col("change").alias("status"))
    return stored_ratings.join(statuses, "movie_id").select(
        "rating_id", "movie_id", "title", "genres", "year", "status"
    )
