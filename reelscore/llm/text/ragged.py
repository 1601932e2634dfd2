"""Index arithmetic for ragged arrays: variable-length lists stored in one flat array."""

from collections.abc import Iterator, Sequence

import numpy as np


def bounds_of(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = bounds_of(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def batch_slices(sizes: Sequence[int] | np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive lists with total size <= `max_size`. An oversized list gets its own batch."""
    bounds, start = bounds_of(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end
