"""Intermediate tables written to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelscore.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_roots = weakref.WeakKeyDictionary()
_folder_by_df = weakref.WeakKeyDictionary()
_scope: ContextVar["ScratchScope | None"] = ContextVar("scratch scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelscore-"))
    return sc.getCheckpointDir()


def get_or_create_scratch_root(spark: SparkSession) -> str:
    """Return the application's scratch root, which is created on first use and deleted on exit."""
    if spark.sparkContext not in _scratch_roots:
        _scratch_roots[spark.sparkContext] = (
            f"{get_shared_folder(spark)}/reelscore-scratch-{uuid.uuid4().hex}"
        )
        file_system, path = folders.resolve(spark, _scratch_roots[spark.sparkContext])
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
    return _scratch_roots[spark.sparkContext]


class ScratchFolder:
    """A uniquely named scratch directory owned by the caller."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self.location = (
            f"{get_or_create_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
        )
        if (scope := _scope.get()) is not None:
            scope.folders.append(self)

    def discard(self) -> None:
        """Delete the directory to free space before the application exits."""
        file_system, path = folders.resolve(self._spark, self.location)
        file_system.delete(path, True)


class ScratchScope:
    """Tracks the scratch directories created within a `scratch_scope` block."""

    def __init__(self, parent: "ScratchScope | None"):
        self._outer = parent
        self.folders: list[ScratchFolder] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a table materialized in this scope from its cleanup, moving it to the parent scope if any."""
        scratch_dir = _folder_by_df[df]
        self.folders.remove(scratch_dir)
        if self._outer is not None:
            self._outer.folders.append(scratch_dir)
        return df


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the block's scratch directories on exit so they do not accumulate in a long-running application."""
    scope = ScratchScope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for scratch_dir in scope.folders:
            scratch_dir.discard()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once, write it to a scratch table and read it back.

    Besides truncating lineage, this gives Spark accurate size statistics. A later join broadcasts the table only
    if it is small, and can otherwise split skewed partitions, which is not possible directly after an aggregation.
    """
    spark = df.sparkSession
    scratch_dir = ScratchFolder(spark, label)
    df.write.parquet(scratch_dir.location)
    materialized_df = spark.read.schema(df.schema).parquet(scratch_dir.location)
    _folder_by_df[materialized_df] = scratch_dir
    return materialized_df


def discard(df: DataFrame) -> None:
    """Delete a table returned by `materialize` once a later table has superseded it."""
    _folder_by_df[df].discard()
