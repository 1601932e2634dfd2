"""Near-duplicate classes: clusters of documents that are transitively connected by similar pairs.

Exact duplicates are first collapsed into one node. Node signatures are split into LSH bands, each band is hashed to a
bucket, and `buckets` verifies the candidates in each bucket against their shingles. There are therefore no false
positive edges, and a pair exactly at the threshold is missed with a probability of at most MAX_MISS_RATE.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, first, min_by, sha2, struct, unhex

from reelscore.arrays import from_matrix
from reelscore.llm.corpus import text_or_empty
from reelscore.llm.duplicates.buckets import BLOCK_WEIGHT, BucketLinker
from reelscore.llm.duplicates.components import with_component
from reelscore.llm.duplicates.shingles import Sketch
from reelscore.llm.runtime import broadcast_if_small, checkpoint, per_text
from reelscore.llm.text.blocks import TextBlock
from reelscore.llm.text.hashing import combine
from reelscore.sources.scratch import scratch_scope

THRESHOLD = 0.8
MAX_MISS_RATE = 1e-4


def duplicate_classes(
    docs: DataFrame,
    sketch: Sketch,
    threshold: float = THRESHOLD,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return one row per doc_id with its `class_id`, the smallest doc_id in its near-duplicate class.

    Null, empty and blank texts form one class. Rows with a null doc_id are dropped, and duplicate doc_ids keep their
    lexicographically smallest text. Other columns are ignored.
    """
    with scratch_scope() as scope:
        texts = _deduplicate_by_id(
            docs.select("doc_id", "text").dropna(subset="doc_id")
        )
        texts = texts.select(
            col("doc_id").cast("long").alias("node"), text_or_empty().alias("text")
        )
        compute_bands = partial(
            _compute_lsh_bands, sketch, values_per_band(sketch.n_hashes, threshold)
        )
        bands = per_text(compute_bands, "size long, buckets array<long>", "text")
        hashed = texts.select(
            "node", unhex(sha2("text", 256)).alias("digest"), bands.alias("bands")
        )
        hashed = checkpoint(hashed, "signed")
        distinct = hashed.groupBy("digest").agg(
            F.min("node").alias("node"), first("bands").alias("bands")
        )
        distinct = checkpoint(distinct, "distinct")

        entries = distinct.select(
            explode("bands.buckets").alias("bucket"), "node", "bands.size"
        )
        components = BucketLinker(sketch, threshold, block_weight).components(
            entries, texts
        )
        class_ids = checkpoint(
            components.groupBy("component").agg(F.min("node").alias("name")), "names"
        )
        relabelled = components.join(class_ids, "component").select(
            "node", col("name").alias("component")
        )
        by_digest = with_component(
            distinct.select("digest", "node"), relabelled
        ).select("digest", "component")
        classes = (
            hashed.join(by_digest, "digest")
            .select("node", "component")
            .toDF("doc_id", "class_id")
        )
        return scope.keep(checkpoint(classes, "classes"))


def drop_near_duplicates(
    docs: DataFrame, sketch: Sketch, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the full row with the smallest doc_id in each class. All rows with a null doc_id are retained."""
    duplicates = (
        duplicate_classes(docs, sketch, threshold)
        .filter(col("doc_id") != col("class_id"))
        .select("doc_id")
    )
    rows = _deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    return rows.join(broadcast_if_small(duplicates), "doc_id", "left_anti").select(
        "row.*"
    )


def values_per_band(n_hashes: int, threshold: float) -> int:
    """Return the largest band size that satisfies MAX_MISS_RATE, which minimises false positive candidates."""
    if not 0 < threshold <= 1 or (1 - threshold) ** n_hashes > MAX_MISS_RATE:
        raise ValueError(
            f"{n_hashes} hashes cannot find the pairs with a similarity of {threshold}"
        )
    return max(
        n
        for n in range(1, n_hashes + 1)
        if (1 - threshold**n) ** (n_hashes // n) <= MAX_MISS_RATE
    )


def _compute_lsh_bands(
    sketch: Sketch, band_size: int, block: TextBlock
) -> pa.StructArray:
    shingles = sketch.shingles(block)
    n_bands = sketch.n_hashes // band_size
    bands = sketch.signatures(shingles)[:, : n_bands * band_size].reshape(
        len(block), n_bands, band_size
    )
    buckets = combine(np.arange(n_bands), *np.moveaxis(bands, 2, 0)).view(np.int64)
    sizes = pa.array(
        [len(members) for members in sketch.elements(shingles)], pa.int64()
    )
    return pa.StructArray.from_arrays(
        [sizes, from_matrix(buckets)], ["size", "buckets"]
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically smallest text for each non-null doc_id.

    Full rows are shuffled only for duplicate ids, after map-side aggregation reduces them to one per id and task.
    """
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = checkpoint(
        counts.filter(col("count") > 1).select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    duplicate_ids = broadcast_if_small(duplicate_ids)
    deduped = (
        rows.join(duplicate_ids, "doc_id")
        .groupBy("doc_id")
        .agg(min_by("row", text_or_empty()).alias("row"))
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduped.select("row.*"))
    )
