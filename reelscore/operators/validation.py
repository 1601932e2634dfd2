"""Schema validation and data quality checks for tables, deliveries and the rating log."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from reelscore.functions.calendar import utc_year
from reelscore.functions.stars import HALF_STARS
from reelscore.functions.titles import release_year
from reelscore.operators.grouping import SLICE, in_slices
from reelscore.operators.stacking import union_with_label
from reelscore.sources import records
from reelscore.sources.formats import InvalidInputError, LineFormat

# Required columns for each schema. Names are case-sensitive, and extra columns are allowed.
REQUIRED_COLUMNS = {
    "movies": ("movie_id", "title", "genres"),
    "ratings": ("user_id", "movie_id", "rating", "epoch_s"),
    "tags": ("user_id", "movie_id", "tag", "epoch_s"),
    "movie_ratings": ("movie_id", "title", "genres", "user_id", "rating", "epoch_s"),
}
INPUT_SCHEMA_NAMES = ("movies", "ratings", "tags")


def missing_columns(df: DataFrame, schema_name: str) -> list[str]:
    """Return the schema's required columns that are missing from the DataFrame."""
    return [name for name in REQUIRED_COLUMNS[schema_name] if name not in df.columns]


def validate_table(
    df: DataFrame, schema_name: str, table_name: str | None = None
) -> DataFrame:
    """Return `df` if it has rows and all required columns; otherwise raise an error naming the table and cause."""
    if missing := missing_columns(df, schema_name):
        raise InvalidInputError(
            f"Table {table_name or schema_name} lacks the columns {', '.join(missing)}."
        )
    if df.isEmpty():
        raise InvalidInputError(f"Table {table_name or schema_name} is empty.")
    return df


def schema_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check every table against every input schema, which also reveals swapped inputs."""

    def check_schemas(df: DataFrame) -> DataFrame:
        missing_by_schema = [
            struct(
                lit(schema_name).alias("layout"),
                lit(",".join(missing_columns(df, schema_name))).alias("missing"),
            )
            for schema_name in INPUT_SCHEMA_NAMES
        ]
        report_df = df.agg(F.count("*").alias("n_rows")).select(
            "n_rows", inline(array(*missing_by_schema))
        )
        is_valid = (col("missing") == "") & (col("n_rows") > 0)
        return report_df.select(
            "layout",
            "n_rows",
            col("missing").alias("missing_columns"),
            is_valid.alias("ok"),
        )

    return union_with_label(
        {name: check_schemas(df) for name, df in tables.items()}, "table_name"
    )


def delivery_report(dat_lines: DataFrame) -> DataFrame:
    """Count the lines, records and complete records per delivery and expected file.

    `status` is 'missing', 'empty' or 'ok'.
    """
    line_flags = dat_lines.select(
        "delivery_id",
        "file_name",
        records.check_by_file_format(LineFormat.is_record, lit(False)).alias(
            "is_record"
        ),
        records.check_by_file_format(LineFormat.has_empty_field, lit(False)).alias(
            "has_gap"
        ),
    )
    file_aggs = []
    for name in records.DAT_FILES.values():
        in_file = col("file_name") == name
        file_aggs.append(
            struct(
                lit(name).alias("file_name"),
                count_if(in_file).alias("n_lines"),
                count_if(in_file & col("is_record")).alias("n_records"),
                count_if(in_file & col("is_record") & ~col("has_gap")).alias(
                    "n_complete"
                ),
            )
        )
    status = (
        when(col("n_lines") == 0, "missing")
        .when(col("n_records") == 0, "empty")
        .otherwise("ok")
    )
    per_delivery = line_flags.groupBy("delivery_id").agg(
        array(*file_aggs).alias("files")
    )
    return per_delivery.select("delivery_id", inline("files")).withColumn(
        "status", status
    )


def audit(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the ratings that fail each data quality check, as (check_name, n_rows, share).

    The checks flag ratings that would be dropped or would distort results during merging and training.
    The log is partitioned by user and movie, then aggregated twice: to distinct records and to user-movie pairs.
    """
    rating_cols = REQUIRED_COLUMNS["ratings"]
    user_id, movie_id, rating, _ = map(col, rating_cols)
    row_count = col("copies")
    year = col("year")
    in_catalog = col("listed").isNotNull()
    failure_counts = {
        "missing_value": when(
            reduce(or_, [col(name).isNull() for name in rating_cols]), row_count
        ),
        "unlisted_movie": when(movie_id.isNotNull() & ~in_catalog, row_count),
        "no_release_year": when(in_catalog & year.isNull(), row_count),
        "before_release": when(utc_year() < year, row_count),
        "off_grid": when(~rating.isin(*HALF_STARS), row_count),
        "sent_twice": row_count - 1,
    }
    per_user_movie = (
        in_slices(ratings.select(*rating_cols), ratings.count(), "user_id", "movie_id")
        .groupBy(SLICE, *rating_cols)
        .agg(F.count("*").alias("copies"))
        .join(
            movies.select(
                "movie_id", release_year().alias("year"), lit(True).alias("listed")
            ),
            "movie_id",
            "left",
        )
        .groupBy(SLICE, user_id, movie_id)
        .agg(
            F.sum(row_count).alias("copies"),
            *(F.sum(count).alias(name) for name, count in failure_counts.items()),
        )
        .withColumn(
            "rated_again",
            when(user_id.isNotNull() & movie_id.isNotNull(), row_count - 1),
        )
    )
    check_names = [*failure_counts, "rated_again"]
    totals = per_user_movie.agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ["copies", *check_names]
        )
    )
    return totals.unpivot("copies", check_names, "check_name", "n_rows").select(
        "check_name", "n_rows", try_divide("n_rows", row_count).alias("share")
    )
