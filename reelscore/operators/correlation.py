"""Pearson correlations between numeric columns and genre indicators, using pairwise complete observations.

Indicators are never built per rating. A single pass aggregates ratings by movie and null pattern. Movie
attributes are constant within each group, so every correlation can be derived from the group moments.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    count,
    covar_pop,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import NumericType

from reelscore.functions.titles import genre_tokens
from reelscore.functions.vectors import array_literal
from reelscore.operators.genres import Vocabulary, token_totals
from reelscore.operators.stacking import union_by_name
from reelscore.sources.output import create_small_df
from reelscore.sources.scratch import materialize

GENRE_PREFIX = "genre:"
CELL_SCHEMA = "col_a string, col_b string, n_pairs bigint, pearson double"


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def correlation_matrix(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Correlate all numeric columns of both tables and all genre tokens, over ratings of movies in the catalogue.

    Returns one CELL_SCHEMA row per ordered pair. `pearson` is null if either variable is constant.
    """
    moments = _Moments(*_aggregate_groups(ratings, movies))
    cells = union_by_name(
        [
            moments.between_numbers(),
            moments.numbers_with_genres(),
            moments.between_genres(),
        ]
    )
    a = col("col_a")
    b = col("col_b")
    pearson = col("pearson")
    symmetric_pairs = array_distinct(
        array(struct(a, b), struct(b.alias("col_a"), a.alias("col_b")))
    )
    clipped = when(pearson > 1, 1.0).when(pearson < -1, -1.0).otherwise(pearson)
    return cells.select(inline(symmetric_pairs), "n_pairs", clipped.alias("pearson"))


def _genre_name(token: Column) -> Column:
    return concat(lit(GENRE_PREFIX), token)


def _aggregate_groups(
    ratings: DataFrame, movies: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return per-group row counts, column statistics and covariances, along with the numeric column names."""
    rating_cols = [name for name in numeric_columns(ratings) if name != "movie_id"]
    cov_cols = {
        (a, b): f"{a}_with_{b}"
        for a, b in combinations_with_replacement(rating_cols, 2)
    }

    def build_stats(
        mean: Column, variance: Column, low: Column, high: Column
    ) -> Column:
        return struct(mean, variance, low, high).cast(
            "struct<mean: double, var: double, low: double, high: double>"
        )

    groups = ratings.groupBy(
        "movie_id", *(col(name).isNull() for name in rating_cols)
    ).agg(
        count("*").alias("n"),
        *(
            build_stats(avg(name), var_pop(name), F.min(name), F.max(name)).alias(name)
            for name in rating_cols
        ),
        *(
            (var_pop(a) if a == b else covar_pop(a, b)).alias(name)
            for (a, b), name in cov_cols.items()
        ),
    )
    movie_stats = [
        build_stats(col(name), lit(0), col(name), col(name))
        for name in numeric_columns(movies)
    ]
    column_names = rating_cols + numeric_columns(movies)
    covariances = [
        cov_cols.get(pair, lit(0.0))
        for pair in combinations_with_replacement(column_names, 2)
    ]
    group_stats = groups.join(movies, "movie_id").select(
        "genres",
        "n",
        array(*rating_cols, *movie_stats).alias("columns"),
        array(*covariances).alias("covariances"),
    )
    return materialize(group_stats, "correlation-groups"), column_names


class _PairTotals(NamedTuple):
    """Totals over the `n` rows where both columns are non-null. `products` is the sum of centred cross products.
    `squares` is the geometric mean of the two sums of squared deviations, or None if either column is constant.
    """

    n: int = 0
    products: float = 0.0
    squares: float | None = None

    @property
    def pearson(self) -> float | None:
        return self.products / self.squares if self.squares else None

    @property
    def spread(self) -> float | None:
        return math.sqrt(self.squares / self.n) if self.squares else None


class _Moments:
    """Per-group moments, plus totals for each pair of numeric columns over the groups where both are non-null."""

    def __init__(self, groups: DataFrame, column_names: Sequence[str]):
        self._groups, self._numbers = groups, column_names
        pairs = list(combinations_with_replacement(range(len(column_names)), 2))
        # Centre each column on its overall mean to avoid catastrophic cancellation with large ids.
        stats, n = col("own"), col("n")
        per_column = self._groups.select(
            "n", posexplode("columns").alias("pos", "own")
        ).filter(stats.mean.isNotNull())
        means = dict(
            per_column.groupBy("pos").agg(F.sum(n * stats.mean) / F.sum(n)).collect()
        )
        self._means = array_literal(
            means.get(position) for position in range(len(column_names))
        )
        totals = {
            pair_idx: _PairTotals(*sums)
            for pair_idx, *sums in self._pair_totals(pairs).collect()
        }
        self._totals = {
            pair: totals.get(pair_idx, _PairTotals())
            for pair_idx, pair in enumerate(pairs)
        }

    def _pair_totals(self, pairs: Sequence[tuple[int, int]]) -> DataFrame:
        i, j = (
            get(array_literal(positions, "array<int>"), "pair")
            for positions in zip(*pairs)
        )
        a = get("columns", i)
        b = get("columns", j)
        n = col("n")
        delta_a = a.mean - get(self._means, i)
        delta_b = b.mean - get(self._means, j)

        def sum_products(group_cov: Column, dx: Column, dy: Column) -> Column:
            return F.sum(n * (group_cov + dx * dy)) - F.sum(n * dx) * F.sum(
                n * dy
            ) / F.sum(n)

        def sum_squares(stats: Column, delta: Column) -> Column:
            return when(
                F.min(stats.low) < F.max(stats.high),
                sum_products(stats["var"], delta, delta),
            )

        per_pair = self._groups.select(
            "n", "columns", posexplode("covariances").alias("pair", "covariance")
        )
        complete_pairs = per_pair.filter(a.mean.isNotNull() & b.mean.isNotNull())
        return complete_pairs.groupBy("pair").agg(
            F.sum(n).alias("n"),
            sum_products(col("covariance"), delta_a, delta_b).alias("products"),
            sqrt(sum_squares(a, delta_a) * sum_squares(b, delta_b)).alias("squares"),
        )

    def between_numbers(self) -> DataFrame:
        names = self._numbers
        cells = [
            (names[i], names[j], total.n, total.pearson)
            for (i, j), total in self._totals.items()
        ]
        return create_small_df(self._groups.sparkSession, cells, CELL_SCHEMA)

    def numbers_with_genres(self) -> DataFrame:
        """Compute point-biserial correlations from the difference between each genre's mean and the overall mean."""
        column_totals = [
            self._totals[position, position] for position in range(len(self._numbers))
        ]
        n_valid = get(
            array_literal([total.n for total in column_totals], "array<bigint>"), "pos"
        )
        stddev = get(array_literal([total.spread for total in column_totals]), "pos")
        n_in_genre = F.sum(when(col("mean").isNotNull(), col("n"))).cast("double")
        deviation_sum = F.sum(col("n") * (col("mean") - get(self._means, "pos")))
        return (
            self._groups.select(explode(genre_tokens()).alias("genre"), "n", "columns")
            .select("genre", "n", posexplode("columns.mean").alias("pos", "mean"))
            .groupBy("genre", "pos")
            .agg(
                try_divide(
                    deviation_sum, stddev * sqrt(n_in_genre * (n_valid - n_in_genre))
                ).alias("pearson")
            )
            .select(
                get(array_literal(self._numbers, "array<string>"), "pos").alias(
                    "col_a"
                ),
                _genre_name(col("genre")).alias("col_b"),
                n_valid.alias("n_pairs"),
                "pearson",
            )
        )

    def between_genres(self) -> DataFrame:
        """Compute the phi coefficient for each pair of genres from co-occurrence counts."""
        genre_counts = token_totals(self._groups, col("n"))
        vocabulary = Vocabulary(tuple(genre_counts))
        n_rows = self._groups.agg(F.sum("n")).first()[0] or 0
        genre_b = get(array_literal(genre_counts, "array<string>"), "pos")
        n_b = get(array_literal(genre_counts.values()), "pos")
        n_a = F.sum("n").cast("double")
        n_both = F.sum(col("n") * col("flag")).cast("double")
        denominator = sqrt(n_a * (n_rows - n_a) * n_b * (n_rows - n_b))
        return (
            vocabulary.with_flags(self._groups)
            .select(explode(genre_tokens()).alias("genre"), "genre_flags", "n")
            .select("genre", "n", posexplode("genre_flags").alias("pos", "flag"))
            .filter(col("genre") <= genre_b)
            .groupBy("genre", "pos")
            .agg(try_divide(n_rows * n_both - n_a * n_b, denominator).alias("pearson"))
            .select(
                _genre_name(col("genre")).alias("col_a"),
                _genre_name(genre_b).alias("col_b"),
                lit(n_rows).alias("n_pairs"),
                "pearson",
            )
        )
