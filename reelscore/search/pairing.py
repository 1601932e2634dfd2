"""Block-wise joins of two tables with bounded input size per task.

A search compares each row of one table with many rows of another but keeps only a few matches. A regular join would
materialize every pair. Instead, each task multiplies a block from each table as matrices and returns only the
selected matches.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    lit,
    sequence,
)

from reelscore.functions.hashing import hash_bucket
from reelscore.operators.stacking import union_with_label
from reelscore.session import partition_count
from reelscore.shipping import ship_package
from reelscore.sources.scratch import materialize

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

# Maximum size of a broadcast block, and the approximate per-task limit for either table.
BLOCK_BYTES = 32 * 2**20

# Broadcast threshold for tables used only to look up users or movies.
LOOKUP_BYTES = 64 * 2**20

# Estimated size of one group's join key and block counts in a broadcast hash table.
GROUP_BYTES = 128

MIN_ROWS_PER_TASK = 5_000

TILE_COLUMNS = ("left_piece", "right_piece")


def rows_per_block(row_bytes: int) -> int:
    """Return the number of rows of the given size that fit in a block, at least one."""
    return max(BLOCK_BYTES // row_bytes, 1)


def can_broadcast(lookup: DataFrame, row_bytes: int) -> bool:
    """Return whether a materialized table's estimated size is within LOOKUP_BYTES."""
    return lookup.count() * row_bytes <= LOOKUP_BYTES


def columns_ddl(rows: DataFrame, columns: Sequence[str]) -> str:
    """Return a DDL string for the given columns, for use in a kernel's output schema."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in rows.select(*columns).dtypes
    )


def map_with_broadcast(
    rows: DataFrame, small_df: DataFrame, max_rows: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Broadcast `small_df` and call `kernel(block, broadcast table)` on each block of `rows`, without a shuffle.

    Raises ValueError if `small_df` exceeds `max_rows`; use `map_tiles` for larger tables.
    """
    table = small_df.limit(max_rows + 1).toArrow()
    if len(table) > max_rows:
        raise ValueError(f"More than {max_rows} rows are too many to broadcast.")
    ship_package(rows.sparkSession)
    broadcast_table = rows.sparkSession.sparkContext.broadcast(table.combine_chunks())

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use blocks much larger than the broadcast table to amortize the per-block cost of processing that table.
        for block in _iter_blocks(
            batches, min(16 * broadcast_table.value.nbytes, BLOCK_BYTES)
        ):
            if block.num_rows and broadcast_table.value.num_rows:
                yield from kernel(block, broadcast_table.value).to_batches()

    return rows.mapInArrow(apply_kernel, schema)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


class JoinSide(NamedTuple):
    """One side of a block join: its DataFrame, unique key columns and approximate row limit per task."""

    rows: DataFrame
    key: Sequence[str]
    block_rows: int


def partition_into_tiles(
    left: JoinSide, right: JoinSide, on: Sequence[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Replicate rows into tiles keyed by `on` and TILE_COLUMNS, so each pair with equal join keys shares one tile.

    A group that is too large on either side is salted into blocks, and each block is paired with every block of the
    other side. Skewed keys therefore produce more tiles rather than larger ones. Returns both tiled sides and an upper
    bound on their total row count. If there are too many groups to broadcast, only the split groups are looked up,
    so unmatched rows are retained.
    """
    sides = {"left": left, "right": right}
    labeled_keys = union_with_label(
        {name: side.rows.select(*on) for name, side in sides.items()}, "side"
    )
    groups = labeled_keys.groupBy(*on).agg(
        *(count_if(col("side") == name).alias(f"n_{name}") for name in sides)
    )
    block_counts = {
        f"{name}_pieces": ceil(col(f"n_{name}") / sides[name].block_rows).cast("int")
        for name in sides
    }
    groups = materialize(
        groups.filter("n_left > 0 AND n_right > 0").withColumns(block_counts), "tiles"
    )
    n_rows = groups.agg(
        expr("sum(n_left * right_pieces + n_right * left_pieces)")
    ).first()[0]
    # Tiling already shuffles the rows, so broadcast the group lookup where possible to avoid a second shuffle.
    join_type, use_broadcast = "inner", can_broadcast(groups, GROUP_BYTES)
    if not use_broadcast:
        n_rows += (
            labeled_keys.count() - groups.agg(expr("sum(n_left + n_right)")).first()[0]
        )
        groups = groups.filter("left_pieces > 1 OR right_pieces > 1")
        join_type, use_broadcast = "left", can_broadcast(groups, GROUP_BYTES)
    lookup = broadcast(groups) if use_broadcast else groups

    def assign_tiles(name: str, other_name: str) -> DataFrame:
        rows = sides[name].rows
        block_id = hash_bucket(col(f"{name}_pieces"), *sides[name].key).alias(
            f"{name}_piece"
        )
        other_block_ids = explode(
            sequence(lit(0), col(f"{other_name}_pieces") - 1)
        ).alias(f"{other_name}_piece")
        joined_df = (
            rows.dropna(subset=list(on))
            .join(lookup, list(on), join_type)
            .fillna(1, list(block_counts))
        )
        tiled_df = joined_df.select(*rows.columns, block_id, other_block_ids)
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
        return tiled_df.toDF(*tiled_df.columns)

    return assign_tiles("left", "right"), assign_tiles("right", "left"), n_rows or 0


def map_cogroups(
    left: DataFrame, right: DataFrame, on: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Call `kernel(left block, right block)` for each group present on both sides. Group sizes must be bounded."""
    ship_package(left.sparkSession)

    def apply_kernel(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return (
            kernel(left_block, right_block)
            if len(left_block) and len(right_block)
            else pa.table({})
        )

    return (
        left.groupBy(*on).cogroup(right.groupBy(*on)).applyInArrow(apply_kernel, schema)
    )


def map_tiles(
    left: JoinSide, right: JoinSide, on: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Call `kernel(left block, right block)` per tile, covering each row pair with equal `on` keys exactly once."""
    *sides, n_rows = partition_into_tiles(left, right, on)
    tile_key = [*on, *TILE_COLUMNS]
    n_partitions = min(
        1 + n_rows // MIN_ROWS_PER_TASK, partition_count(left.rows.sparkSession)
    )
    return map_cogroups(
        *(df.repartition(n_partitions, *tile_key) for df in sides),
        tile_key,
        kernel,
        schema,
    )


def map_all_pairs(
    queries: JoinSide, rows: JoinSide, kernel: Kernel, schema: str
) -> DataFrame:
    """Call `kernel(query block, row block)` over the Cartesian product, covering each pair exactly once.

    Queries that fit in one block are broadcast to avoid shuffling the rows. Otherwise, both sides are tiled.
    """
    if queries.rows.count() <= queries.block_rows:
        return map_with_broadcast(
            rows.rows,
            queries.rows,
            queries.block_rows,
            lambda block, query_block: kernel(query_block, block),
            schema,
        )
    sides = (
        side._replace(rows=side.rows.withColumn("cell", lit(0)))
        for side in (queries, rows)
    )
    return map_tiles(*sides, ["cell"], kernel, schema)
