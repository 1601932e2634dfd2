"""Distribute this package to the executors so it does not need to be installed on the cluster."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from reelscore.sources import folders
from reelscore.sources.scratch import get_or_create_scratch_root

ARCHIVE = "reelscore.zip"

_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers. Call this before defining a transformation that runs on them."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it was already distributed as an archive through --py-files.
        if package_dir.is_dir() and not any(
            file.endswith(f"/{ARCHIVE}") for file in sc.listFiles
        ):
            archive_path = f"{get_or_create_scratch_root(spark)}/{ARCHIVE}"
            folders.write_bytes(spark, archive_path, _zip_package(package_dir))
            sc.addPyFile(folders.qualify_path(spark, archive_path))


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
