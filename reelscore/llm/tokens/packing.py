"""Pack document pieces into training sequences using best-two-fit bin packing.

A single plan covers the whole corpus. It is built from a histogram of piece lengths with at most `capacity` entries.
Each piece is then assigned a row index in length order, which determines its placement in the plan.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from reelscore.llm.runtime import checkpoint, apply_arrow_udf
from reelscore.llm.text import ragged
from reelscore.llm.tokens.best_two_fit import plan_bins
from reelscore.operators.numbering import with_row_index
from reelscore.sources.scratch import scratch_scope


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset` within that sequence, both contiguous from 0.

    Expects rows as returned by `tokenize_into_pieces`: doc_id, piece and a length from 1 to `capacity`. Pieces of equal
    length are ordered by doc_id and piece, so the result is independent of partitioning. Duplicate rows are placed
    separately. Only those three columns are sorted; the others are joined back afterwards.
    """
    rows = pieces.select(
        monotonically_increasing_id().alias("serial"), struct("*").alias("row")
    )
    rows = checkpoint(rows, "pieces")
    with scratch_scope() as scope:
        sort_keys = rows.select("row.length", "row.doc_id", "row.piece", "serial")
        plan = _PackingPlan(
            dict(sort_keys.groupBy("length").count().collect()), capacity
        )
        indexed_keys = with_row_index(sort_keys, sort_keys.columns, "number")
        placement = apply_arrow_udf(
            plan.places, "sequence_id long, offset long", "number"
        )
        placements = scope.keep(
            checkpoint(
                indexed_keys.select("serial", placement.alias("place")), "places"
            )
        )
    packed_row = col("row").withField("sequence_id", col("place.sequence_id"))
    packed_row = packed_row.withField("offset", col("place.offset"))
    return (
        rows.join(placements, "serial").select(packed_row.alias("row")).select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: sequence_id, ids, and the pieces' doc_ids and offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


class _PackingPlan:
    """Run-length encoded piece placements, with one run per piece length and bin layout."""

    def __init__(self, length_counts: dict[int, int], capacity: int):
        runs, first_sequence_id = [], 0
        for layout in plan_bins(length_counts, capacity):
            offset = 0
            for length, count in sorted(layout.items.items(), reverse=True):
                runs.append(
                    (length, first_sequence_id, offset, count, count * layout.n_bins)
                )
                offset += length * count
            first_sequence_id += layout.n_bins
        run_table = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self._runs = run_table[:, :4]
        self._first_numbers = ragged.bounds_of(run_table[:, 4])

    def places(self, row_indices: pa.Array) -> pa.StructArray:
        """Return each piece's sequence_id and offset, given its global row index in length order."""
        run_index = (
            np.searchsorted(self._first_numbers, row_indices.to_numpy(), "right") - 1
        )
        length, first_sequence_id, first_offset, pieces_per_sequence = self._runs[
            run_index
        ].T
        sequence_index, slot = np.divmod(
            row_indices.to_numpy() - self._first_numbers[run_index], pieces_per_sequence
        )
        return pa.StructArray.from_arrays(
            [first_sequence_id + sequence_index, first_offset + slot * length],
            ["sequence_id", "offset"],
        )
