"""Parse raw lines into typed records and identify malformed lines."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from reelscore.sources.formats import DAT_FORMATS, MERGED_FIELDS, LineFormat
from reelscore.sources.headers import HeaderedCsvLines

DAT_FILES = {kind: f"{kind}.dat" for kind in DAT_FORMATS}


def filter_lines_by_kind(dat_lines: DataFrame, kind: str) -> DataFrame:
    """Return the lines of the 'movies', 'ratings' or 'tags' files across all deliveries."""
    return dat_lines.filter(col("file_name") == DAT_FILES[kind])


def parse_dat_records(
    dat_lines: DataFrame, kind: str, keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Parse typed records from the '.dat' files of the given kind."""
    return DAT_FORMATS[kind].parse(filter_lines_by_kind(dat_lines, kind), keep)


def parse_export_records(csv_lines: DataFrame, separator: str = ",") -> DataFrame:
    """Parse the merged export, dropping headers and the saved row index."""
    return HeaderedCsvLines(
        csv_lines, list(MERGED_FIELDS.values()), separator
    ).records()


def check_by_file_format(
    check: Callable[[LineFormat], Column], default: Column
) -> Column:
    """Apply `check` to each line using its file's format, falling back to `default` for unknown files."""
    result = default
    for kind, line_format in DAT_FORMATS.items():
        result = when(
            col("file_name") == DAT_FILES[kind], check(line_format)
        ).otherwise(result)
    return result


def find_bad_dat_lines(dat_lines: DataFrame) -> DataFrame:
    """Return the '.dat' lines that are not valid records, with a rejection `reason`."""
    rejected_df = dat_lines.filter(
        ~check_by_file_format(LineFormat.is_record, lit(False))
    )
    return rejected_df.withColumn(
        "reason", check_by_file_format(LineFormat.fault, lit("unknown_file"))
    )


def find_bad_export_lines(csv_lines: DataFrame, separator: str = ",") -> DataFrame:
    """Return malformed export lines with a rejection `reason`, excluding headers."""
    rejected_df = HeaderedCsvLines(
        csv_lines, list(MERGED_FIELDS.values()), separator
    ).rejected()
    return rejected_df.filter(col("line_text") != separator.join(MERGED_FIELDS))
