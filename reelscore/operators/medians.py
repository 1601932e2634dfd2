"""Exact weighted medians per key, including skewed keys that are too large to sort in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, shiftright, try_divide

from reelscore.session import partition_count
from reelscore.sources.scratch import materialize

# Each iteration splits the range containing a key's median into this many bins.
N_HISTOGRAM_BINS = 4096

# Lower and upper bounds on the per-task sort limit, regardless of the average partition size.
SORTABLE_ROWS = (50_000, 5_000_000)


def max_sortable_rows(rows: DataFrame) -> int:
    """Return the maximum number of rows per key that one task can sort without becoming a straggler."""
    return min(
        max(rows.count() // partition_count(rows.sparkSession), SORTABLE_ROWS[0]),
        SORTABLE_ROWS[1],
    )


def _first_row_reaching_weight(
    rows: DataFrame, key: str, order_col: str, target_weight: Column
) -> DataFrame:
    """Return the first row per key whose cumulative weight reaches `target_weight`.

    The `need` column holds the target minus the total weight of the preceding rows.
    """
    window = (
        Window.partitionBy(key)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    remaining = target_weight - (F.sum("weight").over(window) - col("weight"))
    return rows.withColumn("need", remaining).filter(
        (col("need") > 0) & (col("need") <= col("weight"))
    )


def _half_weight(key: str, order_col: str) -> Column:
    window = (
        Window.partitionBy(key)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return shiftright(F.sum("weight").over(window) + 1, 1)


def weighted_medians_by_sort(rows: DataFrame, key: str) -> DataFrame:
    """Return the smallest `value` per key whose cumulative integer `weight` reaches half the total.

    Each key is sorted in one task. For keys larger than `max_sortable_rows`, use `weighted_medians_by_histogram`.
    """
    return _first_row_reaching_weight(
        rows, key, "value", _half_weight(key, "value")
    ).select(key, "value")


def weighted_medians_by_histogram(
    rows: DataFrame, key: str, max_sorted_rows: int
) -> DataFrame:
    """Compute the same medians as `weighted_medians_by_sort` for keys of any size.

    A per-key histogram, partially aggregated before the shuffle, locates the bin containing the median. The search
    repeats within that bin until no key has more than `max_sorted_rows` distinct values left.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    rows = materialize(
        rows.groupBy(key, value).agg(F.sum("weight").alias("weight")), "median-values"
    )
    range_aggs = (
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        count("*").alias("n_values"),
    )
    ranges = rows.groupBy(key).agg(
        *range_aggs, shiftright(F.sum("weight") + 1, 1).alias("need")
    )
    while True:
        ranges = materialize(ranges, "median-ranges")
        candidates = rows.join(ranges, key).filter(value.between(low, high))
        if ranges.filter(col("n_values") > max_sorted_rows).isEmpty():
            return _first_row_reaching_weight(
                candidates, key, "value", col("need")
            ).select(key, "value")
        bin_index = floor(try_divide(value - low, high - low) * N_HISTOGRAM_BINS).alias(
            "band"
        )
        histogram = candidates.groupBy(key, "need", bin_index).agg(
            F.sum("weight").alias("weight"), *range_aggs
        )
        ranges = _first_row_reaching_weight(histogram, key, "band", col("need")).select(
            *ranges.columns
        )
