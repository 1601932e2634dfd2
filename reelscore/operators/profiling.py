"""Column profiling: null counts, distinct counts and size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from reelscore.operators import catalog
from reelscore.operators.grouping import SLICE, in_slices
from reelscore.operators.stacking import union_by_name

# Logical width in bytes of the fixed-size types narrower than 8 bytes.
NARROW_TYPE_BYTES = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
}

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def null_count_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build a null count aggregate for each column, aliased to the column name."""
    return [count_if(col(name).isNull()).alias(name) for name in columns]


def null_counts(df: DataFrame) -> DataFrame:
    """Return the null count of each column as (column_name, n_null)."""
    return df.agg(*null_count_aggregates(df.columns)).unpivot(
        [], df.columns, "column_name", "n_null"
    )


def profile(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row per column with data_type, n_rows, n_null, exact n_distinct and logical n_bytes.

    All metrics are derived from per-column value counts, which are computed in a single scan.
    Counts are pre-aggregated within slices of the input so that frequent values do not skew the shuffle.
    `weight` optionally names a column holding the number of records each row represents.
    """
    dtypes = {name: data_type for name, data_type in df.dtypes if name != weight}
    n_cells = df.count() * len(dtypes)
    group_cols = ["_column", *dtypes]

    def build_cell_struct(col_index: int, col_name: str) -> Column:
        fields = (
            col(name) if name == col_name else lit(None).cast(dtypes[name]).alias(name)
            for name in dtypes
        )
        return struct(lit(col_index).alias("_column"), *fields)

    def count_values(cells: DataFrame) -> DataFrame:
        return cells.groupBy(SLICE, *group_cols).agg(F.sum("_n").alias("_n"))

    exploded_cells = inline(
        array(*(build_cell_struct(*column) for column in enumerate(dtypes)))
    )
    row_weight = (col(weight) if weight else lit(1)).alias("_n")
    partial_counts = count_values(
        in_slices(df, n_cells, *dtypes).select(SLICE, row_weight, exploded_cells)
    )
    value_counts = count_values(in_slices(partial_counts, n_cells, *group_cols))

    def sum_or_zero(expr: Column) -> Column:
        return coalesce(F.sum(expr), lit(0))

    def build_metrics(col_index: int, name: str, data_type: str) -> Column:
        value = col(name)
        n = when(col("_column") == col_index, col("_n"))
        width = (
            octet_length(value)
            if data_type in ("string", "binary")
            else lit(NARROW_TYPE_BYTES.get(data_type, 8))
        )
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            sum_or_zero(n).alias("n_rows"),
            sum_or_zero(when(value.isNull(), n)).alias("n_null"),
            count(value).alias("n_distinct"),
            sum_or_zero(when(value.isNotNull(), n * width)).alias("n_bytes"),
        )

    metrics = array(
        *(
            build_metrics(col_index, *column)
            for col_index, column in enumerate(dtypes.items())
        )
    )
    return value_counts.agg(metrics.alias("columns")).select(inline("columns"))


def transform_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Profile the merged ratings before and after enrichment with a release year and a timestamp.

    Columns shared by both stages are profiled once. Catalog columns are profiled per movie and weighted by its
    rating count, which avoids joining titles onto every rating.
    """
    per_rating = catalog.filter_in_catalog(ratings, movies).withColumn(
        "rated_at", timestamp_seconds("epoch_s")
    )
    per_movie = catalog.merge(
        ratings.groupBy("movie_id").count(), catalog.with_year(movies)
    ).drop("movie_id")
    stage_cols = {
        "pre": catalog.merge(ratings, movies).columns,
        "post": catalog.enrich(ratings, movies).columns,
    }
    stages = array(
        *(
            when(col("column_name").isin(names), stage)
            for stage, names in stage_cols.items()
        )
    )
    profiles = union_by_name([profile(per_rating), profile(per_movie, weight="count")])
    return profiles.select(explode(array_compact(stages)).alias("stage"), "*")


def approximate_distinct(df: DataFrame, period: Column) -> DataFrame:
    """Return the exact non-null count (n_filled) and estimated distinct count (approx_distinct) per period and column.

    The 'all' period is the union of the per-period HyperLogLog sketches, which avoids a second scan.
    """
    sketches = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_filled"),
            hll_sketch_agg(
                when(col(name).isNotNull(), xxhash64(name)), SKETCH_BITS
            ).alias("sketch"),
        )
        for name in df.columns
    ]
    by_period = df.groupBy(period.alias("period")).agg(
        array(*sketches).alias("columns")
    )
    labels = array(coalesce(col("period").cast("string"), lit("unknown")), lit("all"))
    return (
        by_period.select(explode(labels).alias("period"), "columns")
        .select("period", inline("columns"))
        .groupBy("period", "column_name")
        .agg(
            F.sum("n_filled").alias("n_filled"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
