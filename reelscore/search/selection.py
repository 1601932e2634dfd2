"""Row-wise top-k selection on a cost matrix, with consistent ordering in NumPy and Spark."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import rint

from reelscore.arrays import positions_in_runs

# Scores and distances are compared to nine decimal places so that floating-point error cannot break a tie.
RESOLUTION = 1e-9

# Cost matrices are built in chunks of this many cells so that they fit in the CPU cache.
CELLS_PER_STEP = 2**18


def quantize_cost(cost: Column) -> Column:
    """Quantize a cost to an integer-valued sort key."""
    return rint(cost * round(1 / RESOLUTION))


def approx_k_smallest(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the approximate k smallest costs per row, from distinct columns, largest last and padded with infinity.

    The last value is an upper bound on the row's exact k-th smallest cost. Reducing column groups to their minima
    first makes the bound much cheaper to compute than the exact value while keeping it tight.
    """
    n_rows, n_columns = costs.shape
    n_groups = max(64, 4 * k)
    if n_columns > 2 * n_groups:
        split_index = n_columns - n_columns % n_groups
        costs = np.hstack(
            [
                costs[:, :split_index].reshape(n_rows, -1, n_groups).min(axis=1),
                costs[:, split_index:],
            ]
        )
    elif n_columns < k:
        costs = np.pad(costs, [(0, 0), (0, k - n_columns)], constant_values=np.inf)
    return np.partition(costs, k - 1, axis=1)[:, :k]


def find_cells_within_limits(
    costs: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of costs at or below their row's limit."""
    return np.divmod(np.flatnonzero(costs <= limits[:, None]), costs.shape[1])


def rank_cells(
    row_indices: np.ndarray, costs: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort cells by row, cost and id, and each sorted cell's zero-based rank in its row."""
    quantized_costs = np.rint(costs * round(1 / RESOLUTION))
    cost_range = 2 * np.abs(quantized_costs).max(initial=0) + 1
    if cost_range * (int(row_indices.max(initial=0)) + 1) < 2**61:
        # Pack row and cost into one integer key, which sorts several times faster. Ids are only needed to break ties.
        keys = row_indices.astype(np.int64) * (
            2 * int(cost_range)
        ) + quantized_costs.astype(np.int64)
        order = np.argsort(keys, kind="stable")
        equals_next = np.diff(keys[order]) == 0
        tie_indices = np.flatnonzero(
            np.append(equals_next, False) | np.append(False, equals_next)
        )
        order[tie_indices] = order[tie_indices][
            np.lexsort((ids[order[tie_indices]], keys[order[tie_indices]]))
        ]
    else:
        order = np.lexsort((ids, quantized_costs, row_indices))
    return order, positions_in_runs(row_indices[order])
