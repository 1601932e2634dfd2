"""Test sampling, row indexing and weighted medians against sort-based Python reference implementations."""

import hashlib
import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from reelscore.operators import medians, numbering, sampling
from reelscore.sources.output import create_small_df
from tests.support import collect_sorted_rows

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def sort_by_hash(ids, salt: str) -> list[int]:
    return sorted(
        ids, key=lambda key: hashlib.md5(f"42:{salt}:{key}".encode()).hexdigest()
    )


def make_rating_ids_df(spark, ids):
    return create_small_df(spark, [(key,) for key in ids], "rating_id bigint")


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    ids=st.sets(st.integers(-(2**63), 2**63 - 1), max_size=40),
    partitions=st.integers(1, 5),
)
def test_split_holds_out_lowest_20_percent_by_hash(spark, ids, partitions):
    split = sampling.split(make_rating_ids_df(spark, ids).repartition(partitions))
    expected = set(sort_by_hash(ids, "split")[: -(-len(ids) // 5)])
    assert collect_sorted_rows(split.rows) == [
        (key, key in expected) for key in sorted(ids)
    ]
    assert (split.n_train, split.n_test) == (len(ids) - len(expected), len(expected))


def test_split_size_is_unaffected_by_floating_point_error(spark):
    assert (
        sampling.split(
            make_rating_ids_df(spark, range(100)), test_share=0.07
        ).test.count()
        == 7
    )


@pytest.mark.parametrize(
    "ids",
    [
        range(3000),
        sort_by_hash(range(9000), "sample")[:900],
        sort_by_hash(range(9000), "sample")[-900:],
    ],
    ids=["uniform", "low tickets", "high tickets"],
)
def test_nested_samples_are_exact_with_coarse_buckets_and_skewed_hashes(
    spark, monkeypatch, ids
):
    monkeypatch.setattr(sampling, "MAX_CELLS", 16)
    sizes = [1, 250, 700, 5000]
    sorted_ids = sort_by_hash(ids, "sample")
    expected = [
        (key, next(size for size in sizes if index < size))
        for index, key in enumerate(sorted_ids)
    ]
    assert collect_sorted_rows(
        sampling.nested_samples(make_rating_ids_df(spark, ids), sizes)
    ) == sorted(expected)


@pytest.mark.parametrize("ids", [[5] * 10, [None] * 9 + [1]])
def test_sample_rejects_duplicate_or_null_keys(spark, ids):
    with pytest.raises(ValueError, match="key"):
        sampling.sample(make_rating_ids_df(spark, ids), 3)


def test_row_index_and_prefix_sum_continue_across_partitions(spark, configure):
    configure(MANY_PARTITIONS)
    df = spark.range(500).select(
        (col("id") * 7919 % 500).alias("key"), (col("id") % 4).alias("n")
    )
    indexed_df = numbering.with_row_index(df, ["key"], "place")
    assert collect_sorted_rows(indexed_df, "key", "place") == [
        (key, key) for key in range(500)
    ]
    totals = collect_sorted_rows(
        numbering.with_exclusive_prefix_sum(df, ["key"], "n", "before")
    )
    assert [prefix_sum for _, _, prefix_sum in totals] == list(
        accumulate((n for _, n, _ in totals), initial=0)
    )[:-1]


def test_select_row_slices_handles_large_offsets_and_hot_key(spark, configure):
    configure(MANY_PARTITIONS)
    df = spark.range(900).select(
        when(col("id") % 3 == 0, 20).otherwise(col("id") % 41).alias("group"), "id"
    )
    slices = [range(0, 3), range(270, 330), range(500, 502), range(897, 950)]
    expected = [
        (*row, index)
        for index, row in enumerate(collect_sorted_rows(df))
        if any(index in row_slice for row_slice in slices)
    ]
    assert (
        collect_sorted_rows(numbering.select_row_slices(df, "group", "id", slices))
        == expected
    )


def test_weighted_medians_by_sort_and_histogram_match_reference(spark):
    rng = random.Random(3)
    groups = {
        "spread": [(rng.gauss(0, 1), rng.randint(1, 9)) for _ in range(2000)],
        "outlier": [(rng.random() * 1e-9, 1) for _ in range(300)] + [(1e6, 1)],
        "tied": [(0.25, 2)] * 200 + [(0.1, 1), (0.9, 1)],
        "exact half": [(1.0, 3), (2.0, 3)],
        "single": [(-4.0, 1)],
    }

    def compute_weighted_median(pairs: list[tuple[float, int]]) -> float:
        expanded_values = sorted(
            value for value, weight in pairs for _ in range(weight)
        )
        return expanded_values[(len(expanded_values) - 1) // 2]

    rows = [(key, *pair) for key in groups for pair in groups[key]]
    df = create_small_df(spark, rows, "key string, value double, weight bigint")
    expected = sorted(
        (key, compute_weighted_median(pairs)) for key, pairs in groups.items()
    )
    assert collect_sorted_rows(medians.weighted_medians_by_sort(df, "key")) == expected
    assert (
        collect_sorted_rows(
            medians.weighted_medians_by_histogram(df, "key", max_sorted_rows=10)
        )
        == expected
    )
