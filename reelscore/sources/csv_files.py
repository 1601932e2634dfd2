"""CSV reader and writer that round-trip strings exactly, except that empty strings are read back as null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling them, treat backslashes as literals, and preserve leading and trailing whitespace.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default name for the first column when its header is empty.
UNNAMED_FIRST_COLUMN = "_c0"

# Maps column names used by other tools to the canonical names.
COLUMN_ALIASES = {
    "movieId": "movie_id",
    "movieID": "movie_id",
    "id": "movie_id",
    "userId": "user_id",
    "userID": "user_id",
    "timestamp": "epoch_s",
}


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Read CSV files with a header, failing on any malformed line.

    An explicit schema is applied by position. Without one, types are inferred at the cost of an extra pass,
    any unnamed leading index column is dropped and column names are normalized.
    """
    reader = spark.read.options(**DIALECT, sep=separator, mode="FAILFAST")
    if schema is not None:
        return reader.schema(schema).csv(paths)
    return (
        reader.csv(paths, inferSchema=True)
        .drop(UNNAMED_FIRST_COLUMN)
        .withColumnsRenamed(COLUMN_ALIASES)
    )


def write_csv(
    df: DataFrame,
    path: str,
    quote_all: bool = False,
    headings: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite the CSV directory at `path` and read it back. `headings` defaults to the column names."""
    output_df = df.toDF(*headings) if headings else df
    output_df.write.mode("overwrite").options(
        **DIALECT, quoteAll=quote_all, emptyValue=""
    ).csv(path)
    return read_csv(df.sparkSession, path, df.schema)
