"""Header-based CSV parsing that tolerates reordered and extra columns in each file."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelscore.operators.stacking import union_by_name
from reelscore.sources.csv_files import COLUMN_ALIASES
from reelscore.sources.formats import SKIPPED, CsvFormat, Field, InvalidInputError

# Each distinct header adds a branch to the query plan. Exceeding this limit indicates a mix of unrelated files.
MAX_HEADERS = 100


class HeaderedCsvLines:
    """Parser for CSV lines with required `fields` and `optional` fields that a file may omit.

    Lines from `text_files.read_csv_lines` include their file's `header`, which is validated before parsing.
    Lines without that column come from a landing table with the fixed layout given by `fields`.
    """

    def __init__(
        self,
        lines: DataFrame,
        fields: Sequence[Field],
        separator: str = ",",
        optional: Sequence[Field] = (),
        format_type: type[CsvFormat] = CsvFormat,
    ):
        self._wanted = [field for field in (*fields, *optional) if field.name]
        self._parts = []
        for header, file_path in _collect_headers(lines):
            data_lines = lines.filter(
                (col("header") == header) & (col("line_text") != header)
            )
            self._parts.append(
                (
                    data_lines,
                    format_type(
                        _resolve_header_fields(
                            header, file_path, separator, self._wanted, optional
                        ),
                        separator,
                    ),
                )
            )
        if not self._parts:
            self._parts.append((lines, format_type(fields, separator)))

    def records(self, keep: Sequence[str] = ("line_id",)) -> DataFrame:
        """Return one typed row per valid record, with the source line's `keep` columns first."""
        parsed_df = union_by_name(
            line_format.parse(lines, keep) for lines, line_format in self._parts
        )
        missing_columns = {
            name: lit(None).cast(data_type)
            for name, data_type, _ in self._wanted
            if name not in parsed_df.columns
        }
        return parsed_df.withColumns(missing_columns).select(
            *keep, *(field.name for field in self._wanted)
        )

    def rejected(self) -> DataFrame:
        """Return malformed lines with a rejection `reason`, excluding each file's header."""
        return union_by_name(
            lines.filter(~line_format.is_record()).withColumn(
                "reason", line_format.fault()
            )
            for lines, line_format in self._parts
        )


def _collect_headers(lines: DataFrame) -> list[tuple[str, str]]:
    """Collect each distinct header with the path of one file that uses it."""
    if "header" not in lines.columns:
        return []
    headers = (
        lines.filter("line_no = 1")
        .groupBy("header")
        .agg(F.min("file_path"))
        .take(MAX_HEADERS + 1)
    )
    if len(headers) > MAX_HEADERS:
        raise InvalidInputError(
            f"The files, such as {headers[0][1]}, have more than {MAX_HEADERS} different headers."
        )
    return sorted(headers)


def _resolve_header_fields(
    header: str,
    file_path: str,
    separator: str,
    fields: Sequence[Field],
    optional: Sequence[Field],
) -> list[Field]:
    """Map each header column to a field, preferring the canonical name and then its aliases in declared order."""
    column_names = next(csv.reader([header], delimiter=separator))
    layout = [SKIPPED] * len(column_names)
    for field in fields:
        candidates = [
            field.name,
            *(alias for alias, name in COLUMN_ALIASES.items() if name == field.name),
        ]
        column_name = next(
            (candidate for candidate in candidates if candidate in column_names), None
        )
        if column_name is None and field not in optional:
            raise InvalidInputError(
                f"File {file_path} lacks the column {field.name}. Its header is: {header[:200]}"
            )
        if column_names.count(column_name) > 1:
            raise InvalidInputError(
                f"File {file_path} has the column {column_name} more than once."
            )
        if column_name is not None:
            layout[column_names.index(column_name)] = field
    return layout
