"""Read raw text files as DataFrames of lines, and parse named sources according to their file extension."""

import posixpath
import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
    shiftrightunsigned,
    xxhash64,
)

from reelscore.operators.numbering import with_row_index, with_exclusive_prefix_sum
from reelscore.sources import folders, records
from reelscore.sources.formats import DAT_FORMATS, Field, TableCsvFormat
from reelscore.sources.headers import HeaderedCsvLines
from reelscore.sources.scratch import materialize

# Supported file extensions for each source.
EXTENSIONS = dict.fromkeys(DAT_FORMATS, (".csv", ".dat")) | {"movie_ratings": (".csv",)}

# Column that preserves the original line order in converted deliveries.
DELIVERY_ORDER = Field("line_id", "bigint", "[0-9]+")


def read_lines(
    spark: SparkSession, paths: str | list[str], name_pattern: str = "*"
) -> DataFrame:
    """Read files, directory trees or globs as (line_id, file_path, file_name, line_no, line_text).

    `line_no` starts at 1 in each file. `line_id` is sequential across all files in natural path order (day2 before
    day10). Neither depends on how Spark splits the files, and both are computed without sorting the lines.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = spark.read.text(
        paths, pathGlobFilter=name_pattern, recursiveFileLookup=True
    ).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_name",
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    lines = materialize(lines, "lines")
    splits = lines.groupBy(*split_keys).agg(
        count("*").alias("n_lines"), F.min("read_order").alias("first_read")
    )
    splits = splits.withColumn("path_order", _natural_sort_key("file_path"))
    offsets = with_exclusive_prefix_sum(
        splits, ["path_order", *split_keys], "n_lines", "before_split"
    )
    file_offset = F.min("before_split").over(Window.partitionBy("file_path"))
    offsets = materialize(
        offsets.withColumn("before_file", file_offset).drop("path_order"),
        "line-offsets",
    )
    line_id = col("before_split") + col("read_order") - col("first_read") + 1
    line_no = (line_id - col("before_file")).alias("line_no")
    return lines.join(offsets, split_keys).select(
        line_id.alias("line_id"), "file_path", "file_name", line_no, "line_text"
    )


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read '.csv' files with `read_lines` and add each file's first line as a `header` column."""
    lines = read_lines(spark, paths, "*.csv")
    headers = lines.filter("line_no = 1").select(
        "file_path", col("line_text").alias("header")
    )
    return lines.join(materialize(headers, "headers"), "file_path")


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines of all '.dat' files under `root`. Each directory is a delivery, numbered from 1 in natural order.

    A new delivery can shift `line_id` and `delivery_id`, but `line_key` is stable: it is the line number within the
    file plus a hash of the file's path relative to `root`.
    """
    lines = read_lines(spark, root, "*.dat").withColumn(
        "folder", regexp_replace("file_path", "/[^/]*$", "")
    )
    delivery_dirs = lines.select(
        _natural_sort_key("folder").alias("order"), "folder"
    ).distinct()
    deliveries = with_row_index(delivery_dirs, delivery_dirs.columns, "position")
    root_depth = (
        len(re.findall("/+", folders.qualify_path(spark, root).rstrip("/"))) + 1
    )
    relative_path = regexp_replace("file_path", f"^([^/]*/+){{{root_depth}}}", "")
    return lines.join(deliveries, "folder").select(
        "line_id",
        (col("position") + 1).alias("delivery_id"),
        "file_name",
        "line_text",
        (shiftrightunsigned(xxhash64(relative_path), 2) + col("line_no")).alias(
            "line_key"
        ),
    )


def _natural_sort_key(path_column: str) -> Column:
    """Zero-pad the numbers in a path to a fixed width so that they sort numerically."""
    return regexp_replace(
        regexp_replace(path_column, "([0-9]+)", "0" * 20 + "$1"), "0*([0-9]{20,})", "$1"
    )


def stream_lines(
    spark: SparkSession, path: str, name_pattern: str = "*", files_per_batch: int = 1000
) -> DataFrame:
    """Stream the lines of new files in a directory tree as (file_path, file_name, line_text)."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(path, pathGlobFilter=name_pattern, recursiveFileLookup=True)
    return lines.select(
        "_metadata.file_path", "_metadata.file_name", col("value").alias("line_text")
    )


class Source(NamedTuple):
    """A path or glob of raw files. `lines` holds their contents if already loaded into a landing table."""

    path: str
    lines: DataFrame | None = None


def parse_table_csv(lines: DataFrame, kind: str) -> HeaderedCsvLines:
    """Build a parser for 'movies', 'ratings' or 'tags' CSV lines, renaming the input `line_id` to `position`.

    The parsed records' `line_id` is read from the file for converted deliveries and is null for other files.
    """
    fields = DAT_FORMATS[kind].fields
    lines = lines.withColumnRenamed("line_id", "position")
    return HeaderedCsvLines(
        lines, fields, optional=[DELIVERY_ORDER], format_type=TableCsvFormat
    )


def extract(spark: SparkSession, sources: Mapping[str, Source]) -> dict[str, DataFrame]:
    """Return the typed records of each named source, validating all file extensions before reading."""
    extensions = {
        name: posixpath.splitext(source.path)[1] for name, source in sources.items()
    }
    for name, extension in extensions.items():
        if extension not in EXTENSIONS.get(name, ()):
            raise ValueError(
                f"Cannot read source {name!r} from a file of type {extension!r}: {sources[name].path}"
            )

    def read_source(name: str, path: str, lines: DataFrame | None) -> DataFrame:
        if extensions[name] == ".dat":
            return DAT_FORMATS[name].parse(
                read_lines(spark, path) if lines is None else lines
            )
        lines = read_csv_lines(spark, path) if lines is None else lines
        if name == "movie_ratings":
            return records.parse_export_records(lines)
        return (
            parse_table_csv(lines, name)
            .records(["position"])
            .drop("line_id")
            .withColumnRenamed("position", "line_id")
        )

    return {name: read_source(name, *source) for name, source in sources.items()}
