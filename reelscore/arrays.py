"""Conversions between Arrow columns and NumPy arrays, for the steps that run on blocks inside tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix with one row per list."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """One list per row of a matrix."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def positions_in_runs(ascending: np.ndarray) -> np.ndarray:
    """Each element's place, from 0, among its equals in a sorted array."""
    return np.arange(len(ascending)) - np.searchsorted(ascending, ascending)


def run_starts(ordered: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Whether each row differs from the one before in any of the non-null columns."""
    starts = np.arange(len(ordered)) == 0
    for name in columns:
        values = ordered[name].to_numpy()
        starts[1:] |= values[1:] != values[:-1]
    return starts


def sum_runs(matrix: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Add up the runs of rows that begin at `first`, using the matrix as working space.

    Folding neighbours pairwise is several times faster than np.add.reduceat when most runs are short.
    """
    places = np.arange(len(matrix)) - np.repeat(
        first, np.diff(first, append=len(matrix))
    )
    lowest_bit = places & -places
    for level in range(int(places.max()).bit_length()):
        rows = np.flatnonzero(lowest_bit == 2**level)
        matrix[rows - 2**level] += matrix[rows]
    return matrix[first]


def reduce_runs(
    batches: Iterator[pa.RecordBatch],
    key: Sequence[str],
    reduce: Callable[[pa.Table], pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Apply `reduce` to rows that come in key order, so that each key's result covers all its rows.

    `reduce` must accept its own output: a key with very many rows is reduced along the way, not held in memory.
    """
    unfinished = []
    for batch in batches:
        rows = pa.concat_tables([*unfinished, pa.Table.from_batches([batch])])
        last = np.flatnonzero(run_starts(rows, key))[-1]
        if last > 0:
            yield from reduce(rows.slice(0, last)).to_batches()
        unfinished = [rows.slice(last) if last > 0 else reduce(rows).cast(rows.schema)]
    for rows in unfinished:
        yield from reduce(rows).to_batches()
