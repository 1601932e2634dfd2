"""File system helpers that use the Hadoop FileSystem API so they work on any storage Spark supports."""

import json
import re

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_relative_path(base_dir: str, path: str) -> str:
    """Resolve `path` against `base_dir`, unless it is absolute or has a URI scheme."""
    return (
        path if re.match(r"/|[A-Za-z][A-Za-z0-9+.-]*:/", path) else f"{base_dir}/{path}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains the success marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small dictionary as a JSON file."""
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by `write_json`, returning None if it is missing or truncated."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_bytes(spark, path))
    except json.JSONDecodeError:
        return None
