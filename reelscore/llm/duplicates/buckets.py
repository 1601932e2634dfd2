"""Build verified similarity edges from LSH buckets without enumerating every pair in a bucket.

Any two texts in a bucket are a candidate pair, and a skewed bucket can hold a large fraction of the corpus. Three exact
steps resolve all its pairs:

1. Verify every member against the bucket's leader. This connects most of a duplicate cluster in linear time, and a
   bucket is resolved if all its non-leader members end up in one component.
2. In the remaining buckets, prune texts that have too many unique shingles to reach the threshold with any other
   text.
3. Compare the members outside a bucket's main component with all others, in tiles of bounded size. A tile returns
   only the edges that merge components. This is the only step that can take superlinear time.

A `node` is the id of a distinct text, and its `size` is its shingle count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from reelscore.functions.hashing import hash_bucket
from reelscore.llm.duplicates import overlap
from reelscore.llm.duplicates.components import connected_components, with_component
from reelscore.llm.duplicates.shingles import Sketch
from reelscore.llm.runtime import broadcast_if_small, checkpoint

BLOCK_WEIGHT = 2**18
# Fixed overhead added to each text's shingle count, which bounds the number of texts in a block.
TEXT_WEIGHT = 512


@dataclass(frozen=True)
class BucketLinker:
    """Links texts that share a bucket and meet the similarity threshold. `block_weight` only affects task size."""

    sketch: Sketch
    threshold: float
    block_weight: int = BLOCK_WEIGHT

    def components(self, entries: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the connected components of linked nodes, given (bucket, node, size) and (node, text) rows."""
        members = _filter_shared_buckets(entries)
        candidates = checkpoint(members.select("node").distinct(), "candidates")
        texts = checkpoint(
            texts.join(broadcast_if_small(candidates), "node", "left_semi"),
            "candidate-texts",
        )
        non_leaders = _with_leader(members)
        leader_edges = checkpoint(
            self._links_to_leaders(non_leaders, texts), "leader-links"
        )
        components = connected_components(leader_edges)

        unresolved = _filter_multi_component_buckets(
            with_component(non_leaders, components)
        )
        # Buckets with the same leader overlap heavily, so tile them together rather than once per band.
        by_leader = self._within_reach(unresolved, texts).withColumn(
            "bucket", col("leader")
        )
        tile_candidates = _filter_multi_component_buckets(
            by_leader.dropDuplicates(["bucket", "node"])
        )
        tile_edges = checkpoint(
            self._links_in_tiles(tile_candidates, texts), "tile-links"
        )
        return (
            components
            if tile_edges.isEmpty()
            else connected_components(leader_edges.union(tile_edges))
        )

    def _links_to_leaders(self, non_leaders: DataFrame, texts: DataFrame) -> DataFrame:
        pairs = join_pair_texts(non_leaders, texts, self.block_weight)
        scored = pairs.withColumn(
            "similarity",
            overlap.similarity(col("text"), col("leader_text"), self.sketch),
        )
        return (
            scored.filter(col("similarity") >= self.threshold)
            .select("node", "leader")
            .toDF("a", "b")
        )

    def _within_reach(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Keep the members whose similarity upper bound meets the threshold.

        The bound assumes that all of a member's shared shingles occur in the smallest text in its bucket.
        """
        member_texts = texts.join(
            members.select("node").distinct(), "node", "left_semi"
        )
        elements = member_texts.select(
            "node", explode(overlap.elements(col("text"), self.sketch)).alias("element")
        )
        doc_freqs = elements.groupBy("element").agg(
            count("*").alias("n_users"), F.min("node").alias("node")
        )
        unique_counts = (
            doc_freqs.filter(col("n_users") == 1)
            .groupBy("node")
            .agg(count("*").alias("n_private"))
        )
        n_unique = coalesce("n_private", lit(0))
        n_shared = col("size") - n_unique
        upper_bound = n_shared / (n_unique + greatest(n_shared, "smallest"))
        return members.join(unique_counts, "node", "left").filter(
            upper_bound >= self.threshold
        )

    def _links_in_tiles(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Find edges between components by comparing texts in tiles, one per pair of blocks.

        Blocks outside the main component are numbered first and paired with every other block. Blocks of the main
        component are not paired with each other.
        """
        n_outer = ceil(col("outer_weight") / self.block_weight)
        n_main = ceil(col("main_weight") / self.block_weight)
        is_outer = col("component") != col("main")
        block = when(is_outer, hash_bucket(n_outer, "node")).otherwise(
            n_outer + hash_bucket(n_main, "node")
        )
        others = array_remove(
            sequence(lit(0), n_outer + when(is_outer, n_main).otherwise(0) - 1), block
        )
        tiles = transform(
            others,
            lambda other: xxhash64(
                "bucket", least(block, other), greatest(block, other)
            ),
        )
        tiled = members.join(texts, "node").select(
            explode(tiles).alias("tile"), "component", "text"
        )
        return tiled.groupBy("tile").applyInArrow(
            lambda tile: overlap.find_component_links(
                tile, self.sketch, self.threshold
            ),
            "a long, b long",
        )


def join_pair_texts(
    non_leaders: DataFrame, texts: DataFrame, block_weight: int
) -> DataFrame:
    """Return each distinct (`node`, `leader`) pair with the node's `text` and the `leader_text`.

    A node has at most one leader per band, but a leader can have any number of nodes, so the join is salted to handle
    skew. Nodes are hashed into blocks of about `block_weight` and the leader's text is replicated to each block, so no
    single task has to verify an entire large group.
    """
    pairs = checkpoint(non_leaders.select("node", "leader", "size").distinct(), "pairs")
    n_blocks = ceil(F.sum(col("size") + TEXT_WEIGHT) / block_weight).alias("n_blocks")
    skewed = checkpoint(
        pairs.groupBy("leader").agg(n_blocks).filter(col("n_blocks") > 1),
        "crowded-leaders",
    )
    skewed = broadcast_if_small(skewed)
    n_blocks = coalesce("n_blocks", lit(1))
    salted = pairs.join(skewed, "leader", "left").select(
        "node", "leader", hash_bucket(n_blocks, "node").alias("block")
    )
    replicas = texts.toDF("leader", "leader_text").join(skewed, "leader", "left")
    replicas = replicas.select(
        "leader", explode(sequence(lit(0), n_blocks - 1)).alias("block"), "leader_text"
    )
    return salted.join(texts, "node").join(replicas, ["leader", "block"])


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Drop singleton buckets and add `company`, the total member count across a node's remaining buckets."""
    shared_buckets = checkpoint(
        entries.groupBy("bucket").count().filter(col("count") > 1), "buckets"
    )
    members = entries.join(broadcast_if_small(shared_buckets), "bucket")
    total_members = F.sum("count").over(Window.partitionBy("node"))
    return checkpoint(
        members.select("bucket", "node", "size", total_members.alias("company")),
        "members",
    )


def _with_leader(members: DataFrame) -> DataFrame:
    """Add each bucket's `leader` and drop the leader's own row.

    The leader is the node with the most bucket collisions (`company`), usually the original that the others copy.
    """
    leader = max_by("node", struct("company", "node")).alias("leader")
    leaders = checkpoint(members.groupBy("bucket").agg(leader), "leaders")
    return members.join(broadcast_if_small(leaders), "bucket").filter(
        col("node") != col("leader")
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with per-bucket statistics."""
    members = checkpoint(
        members.select("bucket", "leader", "node", "size", "component"), "members"
    )
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum(col("size") + TEXT_WEIGHT).alias("weight"),
        F.min("size").alias("smallest"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        max_by("component", "weight").alias("main"),
        F.max("weight").alias("main_weight"),
        (F.sum("weight") - F.max("weight")).alias("outer_weight"),
        F.min("smallest").alias("smallest"),
    )
    return members.join(
        broadcast_if_small(
            checkpoint(buckets.filter(col("outer_weight") > 0), "unsettled")
        ),
        "bucket",
    )
