"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm (Cao and Wang, 2004).

The dimensions are split into m slices. Each slice produces one list of partial scores per query, and a vector's score
is the sum of its m partial scores.

1. Take the top k vectors of each list as candidates. The k-th best candidate score is a safe cutoff for the query.
2. Collect the partial scores of at least cutoff / m from each list. Prune vectors that meet this threshold in no list,
   and those whose upper bound is below the cutoff.
3. Look up the missing partial scores of the remaining vectors to get their exact scores.

Partial scores can be negative, so a partial sum is not a lower bound. Phase 1 therefore computes exact scores for its
candidates. A task holds all m lists for one block of vectors and one block of queries, so lookups need no shuffle.

Blocks are small because their lists hold a score for every (query, vector) pair. Rows are exchanged in much larger
chunks ("parcels" in column and setting names) because the query and vector chunks are cross joined. Each pair of
chunks emits at most k rows per query.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from reelscore.arrays import positions_in_runs
from reelscore.functions.hashing import hash_bucket
from reelscore.llm.runtime import checkpoint, prepare_session
from reelscore.llm.text import ragged
from reelscore.session import partition_count

LOWEST, HIGHEST = -(2**63), 2**63 - 1
MAX_BROADCAST_COMPONENTS = 2**22
LOOKUPS_PER_BATCH = 2**14
# Size of a row excluding its vector, measured in vector components.
ROW_OVERHEAD = 4


@dataclass(frozen=True)
class SearchSettings:
    """Top-k search settings. `n_lists`, the block sizes and `parcel_components` affect performance but not results."""

    k: int = 20
    skip_own_id: bool = True
    n_lists: int = 2
    query_block: int = 512
    vector_block: int = 4096
    parcel_components: int = 2**21


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null if the vector is null or contains null, NaN or infinity."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return up to k vectors with the highest inner product per query: query_id, rank (1-based), vec_id and score.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the smaller vec_id.
    Rows with a null id, vector or component are dropped, and ids are deduplicated by keeping the smallest vector.
    Shorter vectors are zero-padded. Scores are clipped to the int64 range.
    """
    prepare_session(queries.sparkSession)
    queries = _deduplicate_vectors(queries)
    vectors = _deduplicate_vectors(vectors)
    cross_join = _ChunkCrossJoin(queries, vectors, settings)
    candidates = _rank_top_k(
        cross_join.run(_find_local_candidates, queries), settings.k
    )
    cutoffs = candidates.filter(col("rank") == settings.k).select(
        col("query_id").alias("id"),
        col("score").alias("cutoff"),
        col("vec_id").alias("cutoff_id"),
    )
    queries_with_cutoffs = checkpoint(queries.join(cutoffs, "id", "left"), "cutoffs")
    return _rank_top_k(
        cross_join.run(_collect_and_resolve, queries_with_cutoffs), settings.k
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    typed_rows = rows.select(
        col("vec_id").cast("long").alias("id"), col("vector").cast("array<long>")
    )
    valid_rows = typed_rows.filter(col("id").isNotNull() & forall("vector", isnotnull))
    return checkpoint(
        valid_rows.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class _Scores(NamedTuple):
    """Exact scores of (query, vector) pairs."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def best(self, k: int) -> "_Scores":
        """Return the top k pairs for each query."""
        order = np.lexsort((self.vec_id, ~self.score, self.query_id))
        top_indices = order[positions_in_runs(self.query_id[order]) < k]
        return _Scores(*(column[top_indices] for column in self))


class _Tile:
    """Partial scores for one query block and one vector block. Rows index queries and columns index vectors."""

    def __init__(
        self, queries: pa.StructArray, vectors: pa.StructArray, settings: SearchSettings
    ):
        self.queries, self.settings = queries, settings
        self.query_ids = queries.field("id").to_numpy()
        self.vec_ids = vectors.field("id").to_numpy()
        left = _to_padded_matrix(queries.field("vector"))
        right = _to_padded_matrix(vectors.field("vector"))
        n_dims = min(left.shape[1], right.shape[1])
        score_bound = (
            n_dims
            * np.abs(left, dtype=float).max(initial=0)
            * np.abs(right, dtype=float).max(initial=0)
        )
        # float64 multiplication is fast and exact for integers in this range. Larger scores fall back to Python ints.
        self.dtype = np.float64 if score_bound < 2**50 else object
        slices = np.array_split(np.arange(n_dims), settings.n_lists)
        self._slices = [
            (left.take(s, 1).astype(self.dtype), right.take(s, 1).astype(self.dtype))
            for s in slices
        ]

    def lists(self) -> Iterator[np.ndarray]:
        """Yield the partial score matrix of each slice, with one row per query."""
        return (left @ right.T for left, right in self._slices)

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices selected by `mask`, excluding self-matches if `skip_own_id` is set."""
        rows, columns = np.nonzero(mask)
        is_allowed = (self.query_ids[rows] != self.vec_ids[columns]) | (
            not self.settings.skip_own_id
        )
        return rows[is_allowed], columns[is_allowed]

    def look_up(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute the exact scores of the given pairs."""
        scores = np.zeros(len(rows), self.dtype)
        for start in range(0, len(rows), LOOKUPS_PER_BATCH):
            batch_slice = slice(start, start + LOOKUPS_PER_BATCH)
            for left, right in self._slices:
                scores[batch_slice] += np.einsum(
                    "ij,ij->i", left[rows[batch_slice]], right[columns[batch_slice]]
                )
        return np.clip(scores, LOWEST, HIGHEST).astype(np.int64)

    def best(
        self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
    ) -> _Scores:
        """Return the top k scored pairs for each query."""
        return _Scores(self.query_ids[rows], self.vec_ids[columns], scores).best(
            self.settings.k
        )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[ragged.parent_indices(sizes), ragged.concat_ranges(0, sizes)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _find_local_candidates(tile: _Tile) -> _Scores:
    """Run phase 1, taking k + 1 candidates from each list because one may be a self-match."""
    is_candidate = np.zeros((len(tile.query_ids), len(tile.vec_ids)), bool)
    n_candidates = min(tile.settings.k + 1, len(tile.vec_ids))
    for partial_scores in tile.lists():
        np.put_along_axis(
            is_candidate,
            np.argpartition(partial_scores, -n_candidates)[:, -n_candidates:],
            True,
            axis=1,
        )
    rows, columns = tile.pairs(is_candidate)
    return tile.best(rows, columns, tile.look_up(rows, columns))


def _collect_and_resolve(tile: _Tile) -> _Scores:
    """Run phases 2 and 3. A query with fewer than k candidates has no cutoff, so none of its pairs are pruned."""
    cutoffs = tile.queries.field("cutoff").fill_null(LOWEST).to_numpy()
    cutoff_ids = tile.queries.field("cutoff_id").fill_null(HIGHEST).to_numpy()
    quotients, remainders = np.divmod(cutoffs, tile.settings.n_lists)
    thresholds = (quotients + (remainders > 0)).astype(tile.dtype)
    no_cutoff = cutoffs == LOWEST

    score_lists = list(tile.lists())
    meets_threshold = np.any(
        [partial_scores >= thresholds[:, None] for partial_scores in score_lists],
        axis=0,
    )
    rows, columns = tile.pairs(meets_threshold | no_cutoff[:, None])
    # Partial scores are integers, so any below the threshold are at most threshold - 1.
    upper_bounds = sum(
        np.maximum(partial_scores[rows, columns], thresholds[rows] - 1)
        for partial_scores in score_lists
    )
    is_candidate = (upper_bounds >= cutoffs[rows]) | no_cutoff[rows]
    rows, columns = rows[is_candidate], columns[is_candidate]

    scores = tile.look_up(rows, columns)
    meets_cutoff = np.where(
        scores == cutoffs[rows],
        tile.vec_ids[columns] <= cutoff_ids[rows],
        scores > cutoffs[rows],
    )
    return tile.best(rows[meets_cutoff], columns[meets_cutoff], scores[meets_cutoff])


def _run_phase_on_tiles(
    phase: Callable[[_Tile], _Scores],
    settings: SearchSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, vectors in zip(batch["queries"], batch["vectors"], strict=True):
            vector_blocks = _split_into_blocks(vectors.values, settings.vector_block)
            for query_block in _split_into_blocks(queries.values, settings.query_block):
                tile_scores = [
                    phase(_Tile(query_block, vector_block, settings))
                    for vector_block in vector_blocks
                ]
                merged_scores = _Scores(
                    *map(np.concatenate, zip(*tile_scores, strict=True))
                )
                yield pa.record_batch(
                    list(merged_scores.best(settings.k)), _Scores._fields
                )


def _split_into_blocks(rows: pa.StructArray, size: int) -> list[pa.StructArray]:
    return [rows.slice(start, size) for start in range(0, len(rows), size)]


class _ChunkCrossJoin:
    """Cross joins query and vector chunks, using a broadcast join for small query sets and a shuffle otherwise."""

    def __init__(
        self, queries: DataFrame, vectors: DataFrame, settings: SearchSettings
    ):
        (_, query_components), (n_vectors, vector_components) = _measure_size(
            queries
        ), _measure_size(vectors)
        self._few_queries = query_components <= MAX_BROADCAST_COMPONENTS
        self._n_partitions = partition_count(vectors.sparkSession)
        n_tasks = min(self._n_partitions, math.ceil(n_vectors / settings.vector_block))
        self._n_query_parcels = max(
            1, math.ceil(query_components / settings.parcel_components)
        )
        self._n_vector_parcels = max(
            1, math.ceil(vector_components / settings.parcel_components), n_tasks
        )
        self._vectors, self._settings = vectors, settings

    def run(self, phase: Callable[[_Tile], _Scores], queries: DataFrame) -> DataFrame:
        """Run `phase` on every pair of chunks and return the scored rows."""
        query_chunks = self._packed(queries, self._n_query_parcels).toDF(
            "query_parcel", "queries"
        )
        vector_chunks = self._packed(self._vectors, self._n_vector_parcels).toDF(
            "vector_parcel", "vectors"
        )
        vector_chunks = vector_chunks.withColumn(
            "query_parcel", _explode_range(self._n_query_parcels)
        )
        if self._few_queries:
            pairs = vector_chunks.join(broadcast(query_chunks), "query_parcel")
        else:
            query_chunks = query_chunks.withColumn(
                "vector_parcel", _explode_range(self._n_vector_parcels)
            )
            pairs = vector_chunks.join(
                query_chunks.hint("merge"), ["query_parcel", "vector_parcel"]
            )
        run_phase = partial(_run_phase_on_tiles, phase, self._settings)
        return pairs.select("queries", "vectors").mapInArrow(
            run_phase, "query_id long, vec_id long, score long"
        )

    def _packed(self, rows: DataFrame, n_chunks: int) -> DataFrame:
        """Group rows into chunks, partitioned round-robin because hashing so few chunk ids would leave tasks idle."""
        bucketed_rows = rows.select(
            hash_bucket(n_chunks, "id").alias("parcel"), struct("*").alias("row")
        )
        return (
            bucketed_rows.repartitionById(self._n_partitions, "parcel")
            .groupBy("parcel")
            .agg(collect_list("row"))
        )


def _measure_size(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the total size in vector components, including row overhead."""
    n_rows, n_components = rows.agg(
        count("*"), F.sum(F.size("vector") + ROW_OVERHEAD)
    ).first()
    return n_rows, n_components or 0


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(0), lit(n - 1)))
