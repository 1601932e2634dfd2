"""Filters for dropping incomplete rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def drop_incomplete_tags(tags: DataFrame) -> DataFrame:
    """Drop rows with a null in any column or an empty tag. Strings such as 'NA' or a space are valid tags."""
    return tags.dropna().filter(col("tag") != "")
