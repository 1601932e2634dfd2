"""Atomic multi-table snapshots. A failed write leaves the previous snapshot usable.

Each snapshot gets a new numbered directory and is committed by writing its manifest. This module never deletes data:
directories older than the latest committed snapshot are no longer read and may be expired.
"""

import re
from typing import NamedTuple

from pyspark.sql import SparkSession

from reelscore.sources import folders

MANIFEST = "manifest.json"


class IncompleteSnapshotError(ValueError):
    """Raised when a location has no committed snapshot or the snapshot is missing a table."""


class Snapshot(NamedTuple):
    """A committed snapshot."""

    folder: str
    manifest: dict


def begin_snapshot(spark: SparkSession, location: str) -> str:
    """Return the directory path for the next snapshot."""
    return _folder(location, max(_numbers(spark, location), default=0) + 1)


def commit_snapshot(
    spark: SparkSession, snapshot_dir: str, tables: list[str], **metadata: object
) -> None:
    """Commit a snapshot by writing its manifest. Call only after all its tables have been written."""
    folders.write_json(
        spark, f"{snapshot_dir}/{MANIFEST}", {"tables": tables, **metadata}
    )


def get_latest_snapshot(spark: SparkSession, location: str) -> Snapshot:
    """Return the latest committed snapshot at `location`, which may also point to a specific snapshot."""
    if (snapshot := find_latest_snapshot(spark, location)) is None:
        raise IncompleteSnapshotError(f"There is no finished save at {location}.")
    return snapshot


def find_latest_snapshot(spark: SparkSession, location: str) -> Snapshot | None:
    """Like `get_latest_snapshot`, but return None if no snapshot has been committed yet."""
    for snapshot_dir in [
        *(
            _folder(location, version)
            for version in reversed(_numbers(spark, location))
        ),
        location,
    ]:
        if manifest := folders.read_json(spark, f"{snapshot_dir}/{MANIFEST}"):
            if not all(
                folders.is_write_complete(spark, f"{snapshot_dir}/{name}")
                for name in manifest["tables"]
            ):
                raise IncompleteSnapshotError(
                    f"The save at {snapshot_dir} has lost a table."
                )
            return Snapshot(snapshot_dir, manifest)
    return None


def _folder(location: str, version: int) -> str:
    return f"{location}/save-{version:06d}"


def _numbers(spark: SparkSession, location: str) -> list[int]:
    matches = (
        re.fullmatch(r"save-([0-9]+)", name)
        for name in folders.list_names(spark, location)
    )
    return sorted(int(match[1]) for match in matches if match)
