"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Resharding from n to n + 1
shards moves about 1 / (n + 1) of the rows, all into the new shard.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from reelscore.functions.vectors import array_literal
from reelscore.llm.runtime import checkpoint, apply_arrow_udf
from reelscore.operators.numbering import with_row_index
from reelscore.sources.scratch import discard

# The multiplier of the linear congruential generator in the published algorithm.
JUMP_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard for each 64-bit key: the last value below `n_shards` in its increasing jump sequence."""
    shards = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_idx):
        states = states * JUMP_MULTIPLIER + 1
        targets = np.floor(
            (shards[active_idx] + 1.0) * (2.0**31 / ((states >> 33) + 1))
        )
        in_range = targets < n_shards
        active_idx = active_idx[in_range]
        states = states[in_range]
        shards[active_idx] = targets[in_range]
    return shards


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard for a key. Keys of any type are hashed as strings; null is a distinct key."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    return apply_arrow_udf(
        lambda keys: pa.array(jump_hash(keys.to_numpy(), n_shards)), "int", _hash(key)
    )


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace the `shard` and `slot` columns. Slots are consecutive, zero-based indices within a shard.

    Slots are ordered by key hash, giving each shard a reproducible pseudorandom order. Rows with equal keys get
    adjacent slots in one shard. Indexing is range-partitioned, so a large shard or hot key does not overload one task.
    """
    keyed = df.select(
        shard_for_key(df[key], n_shards).alias("shard"),
        _hash(df[key]).alias("hash"),
        monotonically_increasing_id().alias("serial"),
        struct("*").alias("row"),
    )
    keyed = checkpoint(keyed, "sharded")
    indexed = with_row_index(keyed, ["shard", "hash", "serial"], "position")
    sizes = dict(keyed.groupBy("shard").count().collect())
    discard(keyed)
    offsets = array_literal(
        accumulate((sizes.get(shard, 0) for shard in range(n_shards)), initial=0),
        "array<bigint>",
    )
    slot = col("position") - get(offsets, "shard")
    sharded_row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return indexed.select(sharded_row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, location: str, n_shards: int, key: str = "doc_id"
) -> None:
    """Write a DataFrame as Parquet to a new directory, partitioned by shard (`shard=N`) and sorted by slot."""
    sharded = assign_shards(df, n_shards, key)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        location
    )


def _hash(key: Column) -> Column:
    return xxhash64(key.cast("string"))
