"""Versioned tables that write each update to a new directory, so readers never see a partial write.

This module never deletes data. Directories older than the latest snapshot are no longer read and may be expired.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelscore.sources import folders, store

SNAPSHOT, CHANGES = "snapshot", "changes"


class Version(NamedTuple):
    """A committed write: either a full snapshot or a delta from the previous version."""

    number: int
    kind: str
    location: str


class VersionedTable:
    """A small table that is written as a full snapshot on every update."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.location = location
        self.schema = schema

    def live_versions(self) -> list[Version]:
        """Return committed versions, newest first, back to and including the latest snapshot."""
        versions = []
        for name in reversed(folders.list_names(self.spark, self.location)):
            match = re.fullmatch(rf"(\d+)-({SNAPSHOT}|{CHANGES})", name)
            if match and folders.is_write_complete(
                self.spark, f"{self.location}/{name}"
            ):
                versions.append(
                    Version(int(match[1]), match[2], f"{self.location}/{name}")
                )
                if match[2] == SNAPSHOT:
                    break
        return versions

    def read(self) -> DataFrame:
        """Read the current version of the table, which is empty before the first write."""
        return self._scan(self.live_versions())

    def publish(self, df: DataFrame, number: int) -> bool:
        """Write `df` as snapshot `number` unless that version or a later one exists. Return whether it was written."""
        if any(version.number >= number for version in self.live_versions()):
            return False
        self._write(df, number, SNAPSHOT)
        return True

    def _scan(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(version.location for version in versions)
        )

    def _write(self, df: DataFrame, number: int, kind: str) -> None:
        store.write_table(df, f"{self.location}/{number:010d}-{kind}")


class MergedTable(VersionedTable):
    """A large, keyed merge-on-read table. Merges write deltas, which are periodically compacted into a snapshot.

    `combine` reduces rows to one per `key`, which must not be null. It must be associative and commutative, so that
    the result does not depend on how its input is grouped or ordered.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        merges_per_snapshot: int = 16,
    ):
        super().__init__(spark, location, schema)
        self.key = list(key)
        self.combine = combine
        self.merges_per_snapshot = merges_per_snapshot

    def read(self) -> DataFrame:
        """Read the table with all committed deltas applied. Only rows with changed keys are recombined."""
        versions = self.live_versions()
        if len(versions) <= 1:
            return self._scan(versions)
        changes = self._scan(versions[:-1])
        snapshot = self._scan(versions[-1:])
        matched_df, unmatched_df = (
            snapshot.join(changes, self.key, how) for how in ("left_semi", "left_anti")
        )
        return self.combine(changes.unionByName(matched_df)).unionByName(unmatched_df)

    def merge(self, df: DataFrame, number: int | None = None) -> None:
        """Merge `df` as version `number` (by default the next), unless that version or a later one exists."""
        versions = self.live_versions()
        next_number = versions[0].number + 1 if versions else 0
        number = next_number if number is None else number
        if number < next_number:
            return
        if not versions:
            self._write(self.combine(df), number, SNAPSHOT)
        elif len(versions) < self.merges_per_snapshot:
            self._write(self.combine(df), number, CHANGES)
        else:
            self._write(
                self.combine(df.unionByName(self._scan(versions))), number, SNAPSHOT
            )
