"""Tests for shuffle behaviour and cell ranking in the nearest-neighbour search, using synthetic data."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import least, lit
from reelscore.search import pairing, selection

N_USERS, N_MOVIES, N_QUERIES, K = 600, 40, 150, 5
KEY = ["rating_id"]


def make_random_ratings(spark, n: int, seed: int):
    rng = np.random.default_rng(seed)
    upper_bounds = {"user_id": N_USERS, "movie_id": N_MOVIES, "epoch_s": 10**9}
    columns = {name: rng.integers(0, high, n) for name, high in upper_bounds.items()}
    return spark.createDataFrame(
        pa.table({"rating_id": np.arange(n), **columns, "residual": rng.normal(size=n)})
    )


@pytest.fixture(scope="module")
def queries(spark):
    return make_random_ratings(spark, N_QUERIES, 2)


@pytest.mark.parametrize("n_broadcast", [7, 1])
def test_tile_lookup_does_not_shuffle_rows(spark, configure, monkeypatch, n_broadcast):
    monkeypatch.setattr(pairing, "LOOKUP_BYTES", n_broadcast * pairing.GROUP_BYTES)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cell = least("id", lit(6))
    left, right = (
        pairing.JoinSide(spark.range(n).withColumn("cell", cell), ["id"], 10)
        for n in (26, 36)
    )
    *tiled_dfs, n_rows = pairing.partition_into_tiles(left, right, ["cell"])
    assert sum(df.count() for df in tiled_dfs) == n_rows == 2 * 6 + 3 * 20 + 2 * 30
    assert (
        tiled_dfs[0].join(tiled_dfs[1], ["cell", *pairing.TILE_COLUMNS]).count()
        == 6 + 20 * 30
    )
    assert not any(
        "hashpartitioning" in df._jdf.queryExecution().executedPlan().toString()
        for df in tiled_dfs
    )


@pytest.mark.parametrize(("n", "size"), [(0, 1), (500, 1e-10), (500, 1), (500, 1e12)])
def test_ranks_cells_by_row_cost_and_id_at_any_cost_scale(n, size):
    rng = np.random.default_rng(5)
    rows = rng.integers(0, 9, n)
    costs = size * rng.integers(-20, 20, n)
    ids = rng.integers(0, 30, n)
    expected = np.lexsort((ids, np.rint(costs * 1e9), rows))
    np.testing.assert_array_equal(selection.rank_cells(rows, costs, ids)[0], expected)
