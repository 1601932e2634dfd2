"""Parse the release year and genres from movie catalogue entries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    split,
)

# Four ASCII digits in parentheses, as in "Paper Moonrise (1995)".
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)"


def release_year(title: Column | str = "title") -> Column:
    """Extract the first year in parentheses from a title, or null if there is none."""
    return nullif(regexp_extract(title, RELEASE_YEAR_PATTERN, 1), lit("")).cast("int")


def genre_tokens(genres: Column | str = "genres") -> Column:
    """Split a '|'-delimited genre list into distinct non-empty tokens, kept verbatim. Null gives an empty array."""
    tokens = split(coalesce(genres, lit("")), r"\|")
    return array_distinct(array_remove(tokens, ""))
