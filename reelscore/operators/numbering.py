"""Global row indices and prefix sums without shuffling the data into a single partition.

Rows are range-partitioned and each partition is processed independently. A per-partition offset, the total of all
preceding partitions, is then added.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from reelscore.functions.vectors import array_literal
from reelscore.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
ROW_IN_PARTITION_MASK = 2**33 - 1


def _partition_offset(partitioned_df: DataFrame, total_agg: Column) -> Column:
    totals = dict(partitioned_df.groupBy("_range").agg(total_agg).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return get(array_literal(offsets, "array<bigint>"), "_range")


def with_row_index(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive zero-based row index. Ordering by `order_cols` must not produce ties."""
    index_cols = {
        "_range": spark_partition_id(),
        output_col: monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK),
    }
    partitioned_df = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(index_cols),
        "numbered",
    )
    return partitioned_df.withColumn(
        output_col, col(output_col) + _partition_offset(partitioned_df, count("*"))
    ).drop("_range")


def with_exclusive_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over all preceding rows. Ordering by `order_cols` must not produce ties."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_cols).withColumn("_range", spark_partition_id()),
        "ranged",
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sum = F.sum(value_col).over(window) - col(value_col)
    return partitioned_df.withColumn(
        output_col, local_sum + _partition_offset(partitioned_df, F.sum(value_col))
    ).drop("_range")


def select_row_slices(
    df: DataFrame, group_col: str, key: str, slices: Sequence[range]
) -> DataFrame:
    """Select rows whose zero-based `row_pos`, ordered by the non-null `group_col` and `key`, falls in a slice.

    Group sizes determine which groups overlap the slices, so only those groups are sorted.
    """

    def overlaps_any_slice(first: Column, last: Column) -> Column:
        return reduce(
            or_,
            [
                (first < row_slice.stop) & (last >= row_slice.start)
                for row_slice in slices
            ],
        )

    sizes = with_exclusive_prefix_sum(
        df.groupBy(group_col).agg(count("*").alias("size")),
        [group_col],
        "size",
        "start",
    )
    # Collects at most one group per requested position.
    selected_groups = sorted(
        sizes.filter(
            overlaps_any_slice(col("start"), col("start") + col("size") - 1)
        ).collect()
    )

    offset, n_selected_rows = lit(0), 0
    for group_value, size, start in selected_groups:
        offset = when(col(group_col) == group_value, start - n_selected_rows).otherwise(
            offset
        )
        n_selected_rows += size
    indexed_df = with_row_index(
        df.filter(col(group_col).isin([row[group_col] for row in selected_groups])),
        [group_col, key],
        "row_pos",
    )
    position = col("row_pos")
    return indexed_df.withColumn("row_pos", position + offset).filter(
        overlaps_any_slice(position, position)
    )
