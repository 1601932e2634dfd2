"""Ingestion jobs that parse raw lines into typed CSV and load the processed store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from reelscore.operators import (
    catalog,
    cleaning,
    profiling,
    statistics,
    upserts,
    validation,
)
from reelscore.operators.genres import Vocabulary
from reelscore.operators.stacking import union_by_name, union_with_label
from reelscore.sources import folders, records, store, text_files
from reelscore.sources.csv_files import write_csv
from reelscore.sources.dataset import Dataset
from reelscore.sources.formats import MERGED_FIELDS
from reelscore.sources.output import OutputDirectory
from reelscore.sources.scratch import materialize
from reelscore.sources.text_files import Source

# Target table in the data directory for each kind of file.
TABLE_NAMES = {"movies": "movies", "ratings": "ratings", "tags": "movie_tags"}
LOADED_SCHEMA = (
    "kind string, user_id bigint, movie_id bigint, title string, genres string, rating double, tag string, "
    "epoch_s bigint"
)

STORE_TABLE = "movie_ratings"
EXPORT_STORE_SCHEMA = (
    "line_id bigint, user_id bigint, movie_id bigint, title string, genres string, rating double, year int, "
    "rated_at timestamp"
)


def to_store_schema(export_df: DataFrame) -> DataFrame:
    """Convert export records to EXPORT_STORE_SCHEMA."""
    enriched_df = catalog.with_timestamp(catalog.with_year(export_df))
    return enriched_df.select(
        "line_id",
        "user_id",
        "movie_id",
        "title",
        "genres",
        "rating",
        "year",
        "rated_at",
    )


def read_merged_csv(
    spark: SparkSession, data_dir: str, separator: str = ","
) -> DataFrame:
    """Read the merged movie-and-rating export as typed rows."""
    return records.parse_export_records(Dataset(spark, data_dir).csv_lines, separator)


def load_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise a data directory from '::'-delimited files: write its three input tables and return their row counts.

    Movies are deduplicated, keeping the record from the latest delivery. Rating IDs stay stable when new files arrive.
    Invalid lines are written to the `quarantine` table and counted by reason in the report.
    """
    lines = Dataset(spark, data_dir).dat_lines
    output = OutputDirectory(spark, output_dir)
    if (
        not records.filter_lines_by_kind(lines, "ratings")
        .groupBy("line_key")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise validation.InvalidInputError(
            "The paths of two rating files give overlapping ids. Rename the newer delivery."
        )
    tables = {
        "movies": upserts.get_latest_movie_records(
            records.parse_dat_records(lines, "movies")
        ),
        "ratings": records.parse_dat_records(
            lines, "ratings", keep=["line_key"]
        ).withColumnRenamed("line_key", "rating_id"),
        "movie_tags": records.parse_dat_records(lines, "tags", keep=()),
    }
    stored_tables = {
        name: output.write(f"{name}.parquet", df) for name, df in tables.items()
    }
    rejected_df = output.write("quarantine", records.find_bad_dat_lines(lines))
    output.report(
        n_lines_left_out=dict(rejected_df.groupBy("reason").count().collect())
    )
    row_counts = {
        name: df.agg(count("*").alias("n_rows")) for name, df in stored_tables.items()
    }
    return union_with_label(row_counts, "table_name")


def load_separate_csvs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    movies: str | None = "movies",
    ratings: str | None = "ratings",
    tags: str | None = "tags",
) -> DataFrame:
    """Initialise a data directory from movie, rating and tag CSV files, and return all rows labelled by `kind`.

    Each source is a file, directory or glob, either absolute or relative to `data_dir`; None skips it. Columns are
    matched by each file's own header. Movies are deduplicated, keeping the last row. Each rating's position becomes its
    rating_id. Invalid lines are written to the `quarantine` table.
    """
    output = OutputDirectory(spark, output_dir)
    locations = {"movies": movies, "ratings": ratings, "tags": tags}
    sources = {
        kind: text_files.parse_table_csv(
            text_files.read_csv_lines(
                spark, folders.resolve_relative_path(data_dir, location)
            ),
            kind,
        )
        for kind, location in locations.items()
        if location is not None
    }
    inputs = {
        kind: validation.validate_table(source.records(["position"]), kind)
        for kind, source in sources.items()
    }
    tables = {
        kind: output.write(f"{TABLE_NAMES[kind]}.parquet", _to_input_table(df, kind))
        for kind, df in inputs.items()
    }
    rejected_df = union_with_label(
        {kind: source.rejected() for kind, source in sources.items()}, "kind"
    )
    rejected_df = output.write(
        "quarantine",
        rejected_df.select("kind", "file_path", "line_no", "reason", "line_text"),
    )
    output.report(
        n_rows={kind: df.count() for kind, df in tables.items()},
        n_lines_left_out=dict.fromkeys(tables, 0)
        | dict(rejected_df.groupBy("kind").count().collect()),
    )
    combined_df = union_by_name(
        [spark.createDataFrame([], LOADED_SCHEMA), union_with_label(tables, "kind")]
    )
    return combined_df.drop("rating_id")


def _to_input_table(rows: DataFrame, kind: str) -> DataFrame:
    if kind == "movies":
        return upserts.get_latest_movie_records(
            rows.withColumn("line_id", struct("line_id", "position"))
        )
    id_columns = [col("position").alias("rating_id")] if kind == "ratings" else []
    return rows.select(*id_columns, *validation.REQUIRED_COLUMNS[kind])


def _write_converted(lines: DataFrame, output: OutputDirectory) -> dict[str, DataFrame]:
    output.report(n_lines_left_out=records.find_bad_dat_lines(lines).count())
    return {
        kind: write_csv(
            records.parse_dat_records(lines, kind), output.path(kind), quote_all=True
        )
        for kind in records.DAT_FILES
    }


def _write_merged_csv(
    ratings: DataFrame, movies: DataFrame, key: str, location: str
) -> DataFrame:
    merged_df = catalog.merge(ratings, movies).select(
        *(field.name or key for field in MERGED_FIELDS.values())
    )
    return write_csv(merged_df, location, headings=list(MERGED_FIELDS))


def _write_store(export_df: DataFrame, output: OutputDirectory) -> DataFrame:
    vocabulary = Vocabulary.of(export_df.select("genres").distinct())
    output.write("genres", vocabulary.table(output.spark))
    encoded_df = vocabulary.with_columns(to_store_schema(export_df))
    stored_df = store.write_table(
        encoded_df, output.path(STORE_TABLE), store.YEAR_PARTITION_COLUMNS
    )
    output.report(**statistics.size_summary(stored_df).first().asDict())
    return vocabulary.columns_to_flags(stored_df)


def convert_dat_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the '::'-delimited files to one fully quoted CSV directory per kind, and return the records."""
    csv_tables = _write_converted(
        Dataset(spark, data_dir).dat_lines, OutputDirectory(spark, output_dir)
    )
    combined_df = union_with_label(
        {records.DAT_FILES[kind]: df for kind, df in csv_tables.items()}, "file_name"
    )
    columns = ["user_id", "movie_id", "title", "genres", "rating", "tag", "epoch_s"]
    return combined_df.select("line_id", "file_name", *columns)


def build_movie_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join ratings to the movie catalogue and export as CSV, with rating_id as the unnamed first column."""
    dataset = Dataset(spark, data_dir)
    output = OutputDirectory(spark, output_dir)
    ratings, movies = (
        validation.validate_table(dataset.as_stored(name), name)
        for name in ("ratings", "movies")
    )
    return _write_merged_csv(ratings, movies, "rating_id", output.path("movie_ratings"))


def clean_tags_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop incomplete tag rows, write the rest as fully quoted CSV, and report the null counts before and after."""
    tags = Dataset(spark, data_dir).tags
    output = OutputDirectory(spark, output_dir)
    cleaned_df = write_csv(
        cleaning.drop_incomplete_tags(tags), output.path("tags"), quote_all=True
    )
    nulls_before, nulls_after = (
        dict(profiling.null_counts(df).collect()) for df in (tags, cleaned_df)
    )
    output.report(nulls_before=nulls_before, nulls_after=nulls_after)
    return cleaned_df


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid .dat and CSV export lines to the `quarantine` table with their rejection reasons."""
    dataset = Dataset(spark, data_dir)
    rejected_by_source = {
        "dat_lines": records.find_bad_dat_lines(dataset.dat_lines),
        "csv_lines": records.find_bad_export_lines(dataset.csv_lines),
    }
    rejected_df = union_with_label(rejected_by_source, "source_table")
    rejected_df = rejected_df.select(
        "source_table", "line_id", "file_name", "reason", "line_text"
    )
    return OutputDirectory(spark, output_dir).write("quarantine", rejected_df)


def union_rating_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ratings from the log, .dat files and CSV export, labelling each with its source and source ID."""
    dataset = Dataset(spark, data_dir)

    def select_common_columns(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(
            col(key).alias("origin_id"), *validation.REQUIRED_COLUMNS["ratings"]
        )

    batches = {
        "log": select_common_columns(dataset.ratings, "rating_id"),
        "dat": select_common_columns(
            records.parse_dat_records(dataset.dat_lines, "ratings"), "line_id"
        ),
        "csv": select_common_columns(
            records.parse_export_records(dataset.csv_lines), "line_id"
        ),
    }
    return union_with_label(batches, "origin")


def etl_csv_to_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the merged export partitioned by release year, with typed timestamps and one indicator column per genre."""
    return _write_store(
        read_merged_csv(spark, data_dir), OutputDirectory(spark, output_dir)
    )


def prepare_store_from_dat(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the processed store from '::'-delimited files, staging one CSV directory per kind and the merged CSV.

    Each rating is joined to the title and genres of its movie's latest record. Unmatched ratings are dropped and
    counted in the report. The output directory can be used as the data directory for the training jobs.
    """
    lines = Dataset(spark, data_dir).dat_lines
    output = OutputDirectory(spark, output_dir)
    for kind in ("movies", "ratings"):
        validation.validate_table(records.parse_dat_records(lines, kind), kind)
    csv_tables = _write_converted(lines, output)
    ratings = csv_tables["ratings"]
    movies = upserts.get_latest_movie_records(csv_tables["movies"])
    stored_df = _write_store(
        _write_merged_csv(ratings, movies, "line_id", output.path("merged")), output
    )
    output.report(n_ratings_without_movie=ratings.count() - stored_df.count())
    return stored_df


def ingest_if_absent(
    spark: SparkSession, data_dir: str, location: str
) -> tuple[DataFrame, bool]:
    """Ingest the export unless `location` has a complete store. Return the stored table and whether ingestion ran."""
    was_ingested = store.write_if_absent(
        spark, location, lambda: to_store_schema(read_merged_csv(spark, data_dir))
    )
    return store.read_table(spark, location, EXPORT_STORE_SCHEMA), was_ingested


def ensure_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the export unless a complete store exists. Return one row with the action taken and store statistics."""
    stored_df, was_ingested = ingest_if_absent(
        spark, data_dir, OutputDirectory(spark, output_dir).path(STORE_TABLE)
    )
    return stored_df.agg(
        lit("ingested" if was_ingested else "reused").alias("action"),
        count("*").alias("n_rows"),
        count_distinct("year").alias("n_years"),
        F.sum("rating").alias("rating_sum"),
    )


def load_sources(
    spark: SparkSession, sources: dict[str, Source], output: OutputDirectory
) -> dict[str, DataFrame]:
    """Extract and validate the sources, write movie_ratings and (if provided) tags, and return the stored tables.

    Also write the pre- and post-transform profiles, genre indicators and per-title statistics.
    """
    if "movie_ratings" not in sources:
        raise validation.InvalidInputError("No source is named for movie_ratings.")
    inputs = {
        name: validation.validate_table(df, name)
        for name, df in text_files.extract(spark, sources).items()
    }
    tags = (
        catalog.with_timestamp(
            cleaning.drop_incomplete_tags(inputs["tags"]), "tagged_at"
        )
        if "tags" in sources
        else None
    )
    transformed_tables = {
        "movie_ratings": to_store_schema(inputs["movie_ratings"]),
        "tags": tags,
    }
    stored_tables = store.write_tables(transformed_tables, output.location)

    merged_df = stored_tables["movie_ratings"]
    profiles = {
        "pre": profiling.profile(inputs["movie_ratings"]),
        "post": profiling.profile(merged_df),
    }
    output.write("quality", union_with_label(profiles, "stage"))
    counts_df = materialize(
        statistics.count_by_rating(merged_df, "movie_id", "title", "genres"),
        "export-tally",
    )
    output.write(
        "rating_stats",
        statistics.describe_rating_counts(
            counts_df.filter(col("title").isNotNull()), "title"
        ),
    )
    vocabulary = Vocabulary.of(counts_df)
    output.write("genres", vocabulary.table(spark))
    output.write(
        "genre_indicators",
        vocabulary.with_columns(counts_df.select("movie_id", "genres").distinct()),
    )
    return stored_tables


def etl_sources_to_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the deliveries and the export into the store, and summarise each stored table by release year."""
    dataset = Dataset(spark, data_dir)
    sources = {
        kind: Source(name, records.filter_lines_by_kind(dataset.dat_lines, kind))
        for kind, name in records.DAT_FILES.items()
    }
    sources["movie_ratings"] = Source("*.csv", dataset.csv_lines)
    stored_tables = load_sources(spark, sources, OutputDirectory(spark, output_dir))
    event_time = coalesce("rated_at", "tagged_at")
    return (
        union_with_label(stored_tables, "table_name")
        .groupBy("table_name", "year")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("movie_id").alias("n_movies"),
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
        )
    )
