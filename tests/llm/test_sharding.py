"""Tests for jump consistent hashing, slot assignment and shard files."""

import zlib

import numpy as np
import pyarrow.parquet as pq

from reelscore.llm import jobs, sharding
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    write_corpus,
)
from tests.support import collect_sorted_rows

KEYS = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_vectorized_jump_hash_matches_scalar_reference():
    for n_shards in (1, 2, 40, 2**31 - 1):
        assert sharding.jump_hash(KEYS[:300], n_shards).tolist() == [
            reference_jump_hash(int(k), n_shards) for k in KEYS[:300]
        ]


def test_shards_are_balanced_and_keys_move_only_to_new_shard():
    before = sharding.jump_hash(KEYS, 40)
    after = sharding.jump_hash(KEYS, 41)
    assert set(after[before != after]) == {40}
    assert np.abs(np.bincount(after) / (len(KEYS) / 41) - 1).max() < 0.1


def test_assigns_contiguous_slots_and_preserves_columns_with_hot_and_null_keys(spark):
    rows = (
        [(doc_id, "text") for doc_id in range(100)]
        + [(7, "text")] * 50
        + [(None, None)] * 3
    )
    docs = documents(spark, rows).withColumnRenamed("source", "slot")
    sharded = sharding.assign_shards(docs, 4).toPandas()
    assert list(sharded.columns) == [*docs.columns, "shard"] and len(sharded) == len(
        rows
    )
    assert (sharded[CONFLICTING_COLUMN_NAMES] == CONFLICTING_COLUMN_NAMES).all(
        axis=None
    )
    assert (sharded.groupby("doc_id", dropna=False).shard.nunique() == 1).all()
    assert all(
        sorted(group.slot) == list(range(len(group)))
        for _, group in sharded.groupby("shard")
    )


def test_assignments_are_independent_of_partitioning_and_files_are_sorted_by_slot(
    spark, tmp_path
):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(200)])
    sharding.write_shards(docs.repartition(5), str(tmp_path / "shards"), 3)
    written = pq.read_table(tmp_path / "shards").to_pandas()
    assert all(
        group.slot.tolist() == list(range(len(group)))
        for _, group in written.groupby("shard", observed=True)
    )
    assignments = sorted(zip(written.doc_id, written.shard, written.slot))
    assert assignments == collect_sorted_rows(
        sharding.assign_shards(docs, 3), "doc_id", "shard", "slot"
    )


def test_job_reports_size_checksum_and_shard_for_each_document(spark, tmp_path):
    result_df = jobs.shard_documents(
        spark, write_corpus(tmp_path, documents=enumerate(EDGE_CASE_TEXTS)), n_shards=2
    )
    payloads = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, len(payload) + 16, zlib.crc32(payload))
        for doc_id, payload in enumerate(payloads)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "size", "text_crc32") == expected
    assert set(collect_sorted_rows(result_df, "shard", "grown_shard")) <= {
        (0, 0),
        (1, 1),
        (0, 2),
        (1, 2),
    }
