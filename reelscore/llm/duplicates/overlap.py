"""Exact shingle-based similarity, for given pairs of texts or for all pairs in a tile of bounded size."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import struct

from reelscore.arrays import to_list_array
from reelscore.llm.duplicates.components import label_local_components
from reelscore.llm.duplicates.shingles import Sketch
from reelscore.llm.runtime import apply_arrow_udf, per_text, to_strings
from reelscore.llm.text import ragged
from reelscore.llm.text.blocks import TextBlock, iter_blocks

MATRIX_CELLS = 2**22


def similarity(left: Column, right: Column, sketch: Sketch) -> Column:
    """Return the exact similarity of two texts under the sketch's measure, from 0 to 1. Null is treated as empty."""
    return apply_arrow_udf(
        partial(_similarities, sketch),
        "double",
        struct(left.alias("a"), right.alias("b")),
    )


def elements(text: Column, sketch: Sketch) -> Column:
    """Return a text's element set under the sketch's measure, as an array."""
    return per_text(partial(_element_lists, sketch), "array<long>", text)


def find_component_links(tile: pa.Table, sketch: Sketch, threshold: float) -> pa.Table:
    """Return a minimal set of (`a`, `b`) edges connecting the components in a tile that have similar texts."""
    sets = list(_iter_element_sets(sketch, tile["text"]))
    sizes = np.array([len(members) for members in sets])
    intersections = _intersection_sizes(np.concatenate(sets), sizes)
    src, dst = np.nonzero(
        intersections / (sizes[:, None] + sizes - intersections) >= threshold
    )
    components, inverse = np.unique(tile["component"].to_numpy(), return_inverse=True)
    roots = components[
        label_local_components(len(components), inverse[src], inverse[dst])
    ]
    return pa.table({"a": roots, "b": components}).filter(roots != components)


def _intersection_sizes(members: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets by multiplying bounded-size indicator matrices."""
    order = np.argsort(members)
    _, counts = np.unique(members, return_counts=True)
    rows = ragged.parent_indices(sizes)[order][np.repeat(counts > 1, counts)]
    columns = ragged.parent_indices(counts[counts > 1])
    intersections = np.zeros((len(sizes), len(sizes)))
    n_columns = int((counts > 1).sum())
    width = max(1, min(n_columns, MATRIX_CELLS // len(sizes)))
    for start in range(0, n_columns, width):
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        indicator = np.zeros((len(sizes), width), np.float32)
        indicator[rows[chunk], columns[chunk] - start] = 1
        intersections += indicator @ indicator.T
    return intersections


def _iter_element_sets(
    sketch: Sketch, texts: pa.Array | pa.ChunkedArray
) -> Iterator[np.ndarray]:
    for block in iter_blocks(to_strings(texts)):
        yield from sketch.elements(sketch.shingles(block))


def _similarities(sketch: Sketch, pairs: pa.StructArray) -> pa.Array:
    scores = []
    for left, right in zip(
        _iter_element_sets(sketch, pairs.field("a")),
        _iter_element_sets(sketch, pairs.field("b")),
        strict=True,
    ):
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        scores.append(intersection_size / (len(left) + len(right) - intersection_size))
    return pa.array(scores, pa.float64())


def _element_lists(sketch: Sketch, block: TextBlock) -> pa.Array:
    sets = sketch.elements(sketch.shingles(block))
    return to_list_array(
        np.concatenate(sets).view(np.int64), [len(members) for members in sets]
    )
