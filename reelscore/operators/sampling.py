"""Exact-size random samples and splits that are independent of partitioning and row order.

Each row's unique key is hashed, and a sample of size n consists of the n rows with the lowest hashes. Instead of
sorting, we search for a cutoff with exactly n hashes below it. Sampling is then a filter with no shuffle.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, substring, when

from reelscore.functions.hashing import DEFAULT_SEED, sampling_hash

HASH_DIGITS = 32
HASH_SPACE = 16**HASH_DIGITS

# Maximum number of buckets per hash range in one pass, which bounds the data collected to the driver.
MAX_CELLS = 2**18


def _to_sortable_hex(value: int) -> str:
    """Format a hash as a hex string that sorts in numeric order. The sentinel 'g' sorts after every hash."""
    return f"{value:0{HASH_DIGITS}x}" if value < HASH_SPACE else "g"


class _Stretch(NamedTuple):
    """A half-open range of hash values, [low, high)."""

    low: int
    high: int

    @classmethod
    def likely(cls, size: int, n_rows: int) -> "_Stretch":
        """Return a range that contains the cutoff with high probability, assuming uniformly distributed hashes."""
        margin = 4 * math.isqrt(size * (n_rows - size) // n_rows) + 8
        low = max(size - margin, 0)
        high = min(size + margin, n_rows)
        return cls(HASH_SPACE * low // n_rows, HASH_SPACE * high // n_rows)

    @property
    def digits(self) -> int:
        """The length of the longest hash prefix that splits the range into at most MAX_CELLS buckets."""
        prefix_lengths = range(HASH_DIGITS, 0, -1)
        return next(
            n
            for n in prefix_lengths
            if self.high - self.low <= MAX_CELLS * 16 ** (HASH_DIGITS - n)
        )

    def cell(self, row_hash: Column) -> Column:
        """Return the bucket for a hash: its prefix if in range, an empty string if below, or null if above."""
        prefix = substring(row_hash, 1, self.digits)
        return when(row_hash < _to_sortable_hex(self.low), "").when(
            row_hash < _to_sortable_hex(self.high), prefix
        )

    def narrow(self, bucket_counts: dict[str, int], size: int) -> "_Stretch":
        """Return the next hash range to search, or an empty range at the cutoff once it is found."""
        buckets = sorted(bucket_counts)
        cumulative_counts = list(
            accumulate(bucket_counts[bucket] for bucket in buckets)
        )
        index = bisect_left(cumulative_counts, size)
        if index == len(buckets):
            if self.high == HASH_SPACE:
                raise ValueError("Cannot sample by a key that has nulls.")
            return _Stretch(self.high, HASH_SPACE)
        if buckets[index]:
            width = 16 ** (HASH_DIGITS - self.digits)
            start = int(buckets[index], 16) * width
            cutoff_range = _Stretch(max(start, self.low), min(start + width, self.high))
        else:
            cutoff_range = _Stretch(0, self.low)
        if cumulative_counts[index] == size:
            return _Stretch(cutoff_range.high, cutoff_range.high)
        if cutoff_range.high - cutoff_range.low == 1:
            raise ValueError(
                "Cannot draw a sample of exact size by a key that is not unique."
            )
        return cutoff_range


def find_hash_cutoffs(
    rows: DataFrame, row_hash: Column, sizes: Sequence[int], n_rows: int
) -> dict[int, str]:
    """For each size, find a hash cutoff with exactly min(size, n_rows) of the `n_rows` rows below it.

    A single scan of the key resolves all sizes for up to a few hundred million rows; larger inputs need two.
    """
    cutoffs = {
        size: _to_sortable_hex(HASH_SPACE if size > 0 else 0)
        for size in sizes
        if not 0 < size < n_rows
    }
    search_ranges = {
        size: _Stretch.likely(size, n_rows) for size in sizes if size not in cutoffs
    }
    hashes_df = rows.select(row_hash.alias("ticket"))
    while search_ranges:
        buckets = [
            hash_range.cell(col("ticket")).alias(f"cell_{size}")
            for size, hash_range in search_ranges.items()
        ]
        counts_pdf = hashes_df.groupBy(*buckets).count().toPandas()
        for size, hash_range in list(search_ranges.items()):
            search_ranges[size] = hash_range.narrow(
                counts_pdf.groupby(f"cell_{size}")["count"].sum().to_dict(), size
            )
            if search_ranges[size].low == search_ranges[size].high:
                cutoffs[size] = _to_sortable_hex(search_ranges.pop(size).low)
    return cutoffs


def nested_samples(
    rows: DataFrame,
    sizes: Sequence[int],
    key: str = "rating_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the largest nested sample, with `sample_size` set to the smallest size whose sample contains the row."""
    row_hash = sampling_hash(key, "sample", seed)
    cutoffs = find_hash_cutoffs(rows, row_hash, sizes, rows.count())
    min_sample_size = coalesce(
        *(when(col("_ticket") < cutoffs[size], size) for size in sorted(cutoffs))
    )
    sampled_df = rows.where(row_hash < cutoffs[max(sizes)]).withColumn(
        "_ticket", row_hash
    )
    return sampled_df.select(
        *rows.columns, min_sample_size.cast("bigint").alias("sample_size")
    )


def sample(
    rows: DataFrame, size: int, key: str = "rating_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `size` rows without replacement, or return all rows if there are fewer."""
    return nested_samples(rows, [size], key, seed).drop("sample_size")


class Split(NamedTuple):
    """A train/test split: rows flagged with `is_test`, and the size of each set."""

    rows: DataFrame
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.where(~col("is_test")).drop("is_test")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.where("is_test").drop("is_test")


def split(
    rows: DataFrame,
    key: str = "rating_id",
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
    purpose: str = "split",
) -> Split:
    """Hold out exactly ceil(test_share * n) of n rows. Use a different `purpose` to split either set again."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    n_rows = rows.count()
    n_test = math.ceil(Fraction(str(test_share)) * n_rows)
    row_hash = sampling_hash(key, purpose, seed)
    cutoff = find_hash_cutoffs(rows, row_hash, [n_test], n_rows)[n_test]
    return Split(rows.withColumn("is_test", row_hash < cutoff), n_rows - n_test, n_test)
