"""Multi-hot genre encoding, using a vocabulary inferred from the data or supplied by the caller."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    col,
    explode,
    get,
    lit,
    posexplode,
    size,
    transform,
)

from reelscore.functions.titles import genre_tokens
from reelscore.functions.vectors import array_literal

# Limit cardinality because each token becomes a column. More tokens than this means the field does not hold genres.
MAX_GENRES = 10_000


def token_totals(
    df: DataFrame, value: Column, max_genres: int = MAX_GENRES
) -> dict[str, int]:
    """Sum `value` per genre token and return the totals sorted by token in code point order.

    Raises ValueError instead of truncating if there are more than `max_genres` distinct tokens.
    """
    exploded = df.select(explode(genre_tokens()).alias("token"), value.alias("amount"))
    totals = exploded.groupBy("token").agg(F.sum("amount")).take(max_genres + 1)
    if len(totals) > max_genres:
        raise ValueError(
            f"More than {max_genres} genre tokens are too many to encode as indicators."
        )
    return dict(sorted(totals))


@dataclass(frozen=True)
class Vocabulary:
    """Genre tokens in encoding order. Reuse an instance to keep the schema consistent across batches."""

    tokens: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, max_genres: int = MAX_GENRES) -> "Vocabulary":
        """Build a vocabulary from the distinct tokens in the `genres` column, sorted by code point."""
        return cls(tuple(token_totals(df, lit(1), max_genres)))

    @property
    def column_names(self) -> list[str]:
        """Sanitised column name per token. The index disambiguates tokens that differ only in case or punctuation."""
        slugs = (
            re.sub("[^a-z0-9]+", "_", token.lower()).strip("_") for token in self.tokens
        )
        return [f"genre_{position}_{slug}" for position, slug in enumerate(slugs)]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame of (pos, token, column_name)."""
        tokens = spark.range(1, numPartitions=1).select(
            posexplode(self._literal()).alias("pos", "token")
        )
        return tokens.withColumn(
            "column_name", get(array_literal(self.column_names, "array<string>"), "pos")
        )

    def with_flags(self, df: DataFrame) -> DataFrame:
        """Add the multi-hot array `genre_flags` and its sum, `n_genres`."""
        row_tokens = col("_tokens")
        flags = transform(
            self._literal(), lambda token: array_contains(row_tokens, token).cast("int")
        )
        n_genres = size(array_intersect(row_tokens, self._literal()))
        tokenized = df.withColumn("_tokens", genre_tokens())
        return tokenized.withColumns({"genre_flags": flags, "n_genres": n_genres}).drop(
            "_tokens"
        )

    def with_columns(self, df: DataFrame) -> DataFrame:
        """Add one 0/1 indicator column per token."""
        indicators = {
            name: array_contains("_tokens", token).cast("int")
            for name, token in zip(self.column_names, self.tokens)
        }
        return (
            df.withColumn("_tokens", genre_tokens())
            .withColumns(indicators)
            .drop("_tokens")
        )

    def columns_to_flags(self, df: DataFrame) -> DataFrame:
        """Replace the indicator columns from `with_columns` with a single `genre_flags` array."""
        flags = array(*self.column_names).cast("array<int>")
        return df.withColumn("genre_flags", flags).drop(*self.column_names)

    def _literal(self) -> Column:
        return array_literal(self.tokens, "array<string>")
