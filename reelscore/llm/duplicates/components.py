"""Connected components by repeated graph contraction, with a bounded number of edges per task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode, lit

from reelscore.functions.hashing import hash_bucket
from reelscore.llm.runtime import checkpoint, prepare_session
from reelscore.llm.text.hashing import combine
from reelscore.sources.scratch import scratch_scope

LINKS_PER_TASK = 2**19


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each `node` of a materialised (`a`, `b`) edge list with its `component`, identified by a member node.

    Edges are hash-partitioned across tasks, which also spreads out those of high-degree nodes. Each task contracts its
    local components, and nodes shared between tasks connect those components at the next level. Representatives are
    chosen at random, so even a long chain shrinks by a constant fraction at every level.
    """
    prepare_session(edges.sparkSession)
    with scratch_scope() as scope:
        return scope.keep(_contract(edges, edges_per_task, level=0))


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each `node`. An isolated node is its own component."""
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node 0, 1, ... of an in-memory graph with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _contract(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    partitioned = edges.select(
        "a", "b", hash_bucket(n_tasks, "a", "b", lit(level)).alias("task")
    )
    labels = partitioned.groupBy("task").applyInArrow(
        lambda group: _parts(group, level), "node long, component long"
    )
    if n_tasks == 1:
        return checkpoint(labels, "components")
    # A node belongs to at most one local component per task.
    labels = checkpoint(
        labels.groupBy("node").agg(collect_set("component").alias("parts")), "parts"
    )
    cross_edges = labels.select(
        array_min("parts").alias("a"), explode("parts").alias("b")
    ).filter("a != b")
    merged = _contract(
        checkpoint(cross_edges.distinct(), "links"), edges_per_task, level + 1
    )
    resolved = with_component(
        labels.select(col("node").alias("member"), array_min("parts").alias("node")),
        merged,
    )
    return checkpoint(
        resolved.select(col("member").alias("node"), "component"), "components"
    )


def _parts(edges: pa.Table, level: int) -> pa.Table:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    _, unique_indices, inverse = np.unique(
        combine(endpoints, level), return_index=True, return_inverse=True
    )
    nodes = endpoints[unique_indices]
    return pa.table(
        {
            "node": nodes,
            "component": nodes[
                label_local_components(len(nodes), *inverse.reshape(2, -1))
            ],
        }
    )
