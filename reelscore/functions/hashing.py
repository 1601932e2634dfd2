"""Repeatable randomness. Every draw is a hash of a seed and a key, so retries and partitioning cannot change it."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    cos,
    lit,
    log,
    md5,
    pmod,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
)

DEFAULT_SEED = 42


def sampling_hash(key: str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """A row's place in a random order, as 32 hexadecimal digits that any tool with MD5 can reproduce.

    Each `purpose` gives an independent order, so that a sample is not also the test set.
    """
    return md5(concat(lit(f"{seed}:{purpose}:"), col(key).cast("string")))


def uniform(*keys: Column) -> Column:
    """A uniform draw strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def normal_draws(n: int, *keys: Column) -> Column:
    """An array of n standard normal draws: the Box-Muller transform of the two halves of one hash each."""

    def draw(bits: Column) -> Column:
        radius = sqrt(-2 * log((shiftrightunsigned(bits, 32) + 0.5) / float(2**32)))
        return radius * cos(bits.bitwiseAND(2**32 - 1) * (math.tau / 2**32))

    return transform(
        transform(array_repeat(xxhash64(*keys), n), lambda key, i: xxhash64(key, i)),
        draw,
    )


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Spread keys evenly over the numbers from 0 to `n_buckets` - 1."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")
