"""Data quality jobs that validate and profile the inputs."""

from pyspark.sql import DataFrame, SparkSession

from reelscore.functions.calendar import utc_year
from reelscore.operators import profiling, validation
from reelscore.operators.stacking import union_with_label
from reelscore.sources.dataset import Dataset

# Maps each input table to the name of its expected schema.
INPUT_TABLES = {"movies": "movies", "ratings": "ratings", "movie_tags": "tags"}


def validate_tables(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each input table against every schema. With `strict`, raise if a table fails its expected schema."""
    dataset = Dataset(spark, data_dir)
    tables = {name: dataset.as_stored(name) for name in INPUT_TABLES}
    if strict:
        for name, schema_name in INPUT_TABLES.items():
            validation.validate_table(tables[name], schema_name, name)
    return validation.schema_report(tables)


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every delivery contains usable movie, rating and tag files."""
    return validation.delivery_report(Dataset(spark, data_dir).dat_lines)


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that would be dropped or distort results, by data quality check."""
    dataset = Dataset(spark, data_dir)
    return validation.audit(dataset.ratings, dataset.movies)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count, distinct count and size of every column in the input tables."""
    dataset = Dataset(spark, data_dir)
    return union_with_label(
        {name: profiling.profile(dataset.table(name)) for name in INPUT_TABLES},
        "table_name",
    )


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for each ratings column, per year and overall."""
    return profiling.approximate_distinct(Dataset(spark, data_dir).ratings, utc_year())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the merged ratings before and after the transform."""
    dataset = Dataset(spark, data_dir)
    return profiling.transform_profile(dataset.ratings, dataset.movies).drop(
        "data_type"
    )
