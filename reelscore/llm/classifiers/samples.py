"""Size-limited samples of full texts for training the small networks."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from reelscore.functions.vectors import array_literal
from reelscore.llm.corpus import text_or_empty
from reelscore.llm.runtime import checkpoint, to_strings
from reelscore.sources.scratch import scratch_scope


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of texts and total characters to sample per class."""

    n_texts: int = 4000
    n_chars: int = 12_000_000


@dataclass(frozen=True)
class Sample:
    """Distinct texts, their 0/1 labels, and the number of distinct texts in each class before sampling."""

    texts: list[str]
    labels: np.ndarray
    class_sizes: np.ndarray


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one `label` per doc_id. Labels other than 0 and 1 are dropped, and conflicts resolve to 1."""
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> Sample:
    """Sample labelled documents in text hash order, so the result is independent of ids and partitioning.

    Selection uses only hashes and lengths, so only the sampled texts are shuffled and collected.
    """
    metadata = docs.select(
        "doc_id", _text_hash(), length(text_or_empty()).alias("n_chars")
    )
    distinct = metadata.join(deduplicate_labels(labels), "doc_id").groupBy(
        "ticket", "n_chars"
    )
    with scratch_scope():
        distinct = checkpoint(distinct.agg(F.max("label").alias("label")), "labelled")
        sizes = Counter(dict(distinct.groupBy("label").count().collect()))
        sampled = {
            label: _sample_hashes(distinct.filter(col("label") == label), size, limits)
            for label, size in sizes.items()
        }
    label_by_hash = {
        text_hash: label for label, hashes in sampled.items() for text_hash in hashes
    }
    texts = _fetch_texts(docs, list(label_by_hash))
    return Sample(
        list(texts.values()),
        np.array([label_by_hash[key] for key in texts], int),
        np.array([sizes[0], sizes[1]]),
    )


def text_sample(docs: DataFrame, n_texts: int, max_chars: int) -> list[str]:
    """Sample up to `n_texts` documents by doc_id hash, then return the texts no longer than `max_chars`."""
    with scratch_scope():
        ids = checkpoint(docs.select("doc_id").dropna().distinct(), "ids")
        id_rows = _get_lowest_hash_rows(
            ids.withColumn("ticket", xxhash64("doc_id")), ids.count(), n_texts
        )
    sampled = docs.filter(
        col("doc_id").isin([row.doc_id for row in id_rows])
        & (length("text") <= max_chars)
    )
    return to_strings(
        sampled.groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")["text"]
    )


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("ticket")


def _sample_hashes(metadata: DataFrame, n_rows: int, limits: SampleLimits) -> list[int]:
    hashes, remaining_chars = [], limits.n_chars
    for text_hash, n_chars in _get_lowest_hash_rows(
        metadata.select("ticket", "n_chars"), n_rows, limits.n_texts
    ):
        if n_chars <= remaining_chars:
            hashes.append(text_hash)
            remaining_chars -= n_chars
    return hashes


def _get_lowest_hash_rows(df: DataFrame, n_rows: int, n: int) -> list[Row]:
    """Return the `n` rows with the lowest hash in the `ticket` column.

    Distinct hashes are uniformly distributed, so a cutoff leaves a small multiple of `n` rows to merge, regardless of
    the number of tasks.
    """
    cutoff = min(2**64 * (2 * n + 100) // max(n_rows, 1), 2**64 - 1) - 2**63
    return df.filter(col("ticket") <= cutoff).orderBy("ticket").take(n)


def _fetch_texts(docs: DataFrame, hashes: list[int]) -> dict[int, str]:
    hashes_df = docs.sparkSession.tvf.explode(
        array_literal(hashes, "array<bigint>")
    ).toDF("ticket")
    texts = (
        docs.select(_text_hash(), "text")
        .join(broadcast(hashes_df), "ticket", "left_semi")
        .dropDuplicates(["ticket"])
    )
    table = texts.toArrow()
    return dict(
        sorted(zip(table["ticket"].to_pylist(), to_strings(table["text"]), strict=True))
    )
