"""Best-two-fit bin packing (Friesen and Langston, 1991), computed on a histogram of item lengths.

Each bin is filled greedily with the longest item that fits. Its smallest item is then replaced by the best-fitting
pair of remaining items if that leaves less free space. Items of equal length are interchangeable, so a bin's layout
is repeated for as long as the counts allow. Running time and plan size depend on the capacity, not on the number of
items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BinLayout:
    """A layout shared by `n_bins` bins. `items` maps each item length to its count per bin."""

    items: Counter[int]
    n_bins: int


def plan_bins(length_counts: Mapping[int, int], capacity: int) -> Iterator[BinLayout]:
    """Yield bin layouts for a histogram of item lengths. The result matches packing the items one at a time."""
    remaining = np.zeros(capacity + 1, np.int64)
    for length, count in length_counts.items():
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"A length must be between 1 and {capacity}, not {length}")
        remaining[length] = count
    while remaining.any():
        greedy_items = _fill(remaining, capacity)
        items = _swap_smallest(greedy_items, remaining, capacity)
        # The layout repeats as long as enough items remain for both the greedy fill and the swap.
        required = greedy_items | items
        n_bins = 1 + min(
            int(remaining[length] - required[length]) // count
            for length, count in items.items()
        )
        for length, count in items.items():
            remaining[length] -= count * n_bins
        yield BinLayout(items, n_bins)


def _fill(remaining: np.ndarray, capacity: int) -> Counter[int]:
    items = Counter()
    free_space = capacity
    max_length = capacity
    while len(
        candidates := np.flatnonzero(remaining[: min(free_space, max_length) + 1])
    ):
        length = int(candidates[-1])
        items[length] = min(int(remaining[length]), free_space // length)
        free_space = free_space - items[length] * length
        max_length = length - 1
    return items


def _swap_smallest(
    items: Counter[int], remaining: np.ndarray, capacity: int
) -> Counter[int]:
    """Replace the smallest item with a pair of remaining items if that fills the bin better.

    Single-item bins are unchanged: the item is the longest one left and would be no easier to place later.
    """
    free_space = capacity - sum(length * count for length, count in items.items())
    if free_space == 0 or items.total() == 1:
        return items
    available = remaining.copy()
    available[list(items)] -= list(items.values())
    smallest = min(items)
    pair = _best_pair(available, free_space + smallest)
    return (
        items - Counter([smallest]) + Counter(pair) if sum(pair) > smallest else items
    )


def _best_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the two lengths with the largest sum that fits, or [] if none do. Ties go to the most balanced pair."""
    lengths = np.repeat(np.arange(free_space), np.minimum(remaining[:free_space], 2))
    longer_indices = np.searchsorted(lengths, free_space - lengths, "right") - 1
    shorter_indices = np.flatnonzero(longer_indices > np.arange(len(lengths)))[::-1]
    if not len(shorter_indices):
        return []
    best_index = shorter_indices[
        np.argmax(lengths[shorter_indices] + lengths[longer_indices[shorter_indices]])
    ]
    return [int(lengths[longer_indices[best_index]]), int(lengths[best_index])]
