"""Raw line formats and their validation rules.

Spark's CSV reader is too permissive for these files: it trims numbers, accepts signs and exponents, and tolerates
malformed quoting. Instead, each full line is validated against a regex built from the declared fields.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    explode,
    forall,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)


class InvalidInputError(ValueError):
    """Raised when a table or file is empty or is missing a required column."""


class Field(NamedTuple):
    """A field definition. Non-empty numeric values must match the `digits` regex. Unnamed fields are skipped."""

    name: str
    data_type: str
    digits: str | None = None


USER_ID = Field("user_id", "bigint", "[0-9]{1,18}")
MOVIE_ID = Field("movie_id", "bigint", "[0-9]{1,18}")
RATING = Field("rating", "double", r"[0-9](?:\.[0-9]+)?")
EPOCH_S = Field("epoch_s", "bigint", "[0-9]{1,10}")
TITLE = Field("title", "string")
GENRES = Field("genres", "string")
TAG = Field("tag", "string")
SKIPPED = Field("", "string")


class LineFormat(ABC):
    """Base parser for the `line_text` column of a batch or stream. Values are not trimmed; empty fields become null."""

    def __init__(
        self, fields: Sequence[Field], separator_pattern: str, text_pattern: str
    ):
        self.fields = tuple(fields)
        self._separator = separator_pattern
        self._text = text_pattern

    @abstractmethod
    def _number(self, number_pattern: str) -> str:
        """Return the regex for a numeric field, which may be empty."""

    @abstractmethod
    def _values(self, line: Column) -> Column:
        """Split a well-formed line into an array of string values."""

    def _matches(self, patterns: Sequence[str]) -> Column:
        return col("line_text").rlike(rf"\A{self._separator.join(patterns)}\z")

    @property
    def columns(self) -> list[str]:
        """The names of the fields that `parse` returns."""
        return [field.name for field in self.fields if field.name]

    def is_record(self) -> Column:
        """Return whether the line has exactly the declared fields, with valid numeric values."""
        return self._matches(
            [
                self._number(field.digits) if field.digits else self._text
                for field in self.fields
            ]
        )

    def has_empty_field(self) -> Column:
        """Return whether any field in the record is empty."""
        return array_contains(self._values(col("line_text")), "")

    def fault(self) -> Column:
        """Return the rejection reason ('blank', 'bad_shape' or 'bad_number'), or null for a valid record."""
        return (
            when(self.is_record(), None)
            .when(col("line_text") == "", "blank")
            .when(self._matches([self._text] * len(self.fields)), "bad_number")
            .otherwise("bad_shape")
        )

    def parse(self, lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
        """Parse valid lines into typed rows, passing the `keep` columns through ahead of the parsed fields."""
        # The explode blocks predicate pushdown. Without it, every filter on a field would split the line again.
        values = explode(array(self._values(col("line_text"))))
        records = lines.filter(self.is_record()).select(*keep, values.alias("values"))
        typed_columns = [
            nullif(get("values", position), lit(""))
            .cast(field.data_type)
            .alias(field.name)
            for position, field in enumerate(self.fields)
            if field.name
        ]
        return records.select(*keep, *typed_columns)


class DatFormat(LineFormat):
    """Headerless '::'-delimited format, split from left to right. Quotes are treated as literal characters."""

    def __init__(self, *fields: Field):
        super().__init__(fields, "::", "(?:[^:]++|:(?!:))*+")

    def _number(self, number_pattern: str) -> str:
        return f"(?:{number_pattern})?"

    def _values(self, line: Column) -> Column:
        return split(line, self._separator)


class CsvFormat(LineFormat):
    """CSV format with one record per line. Fields contain no quotes or are fully quoted, with inner quotes doubled."""

    def __init__(self, fields: Iterable[Field], separator: str = ","):
        if len(separator) != 1 or separator in '".0123456789':
            raise ValueError(
                f"The separator must be one character that is no quote, dot or digit: {separator!r}"
            )
        separator_pattern = separator if separator.isalpha() else f"\\{separator}"
        super().__init__(
            list(fields),
            separator_pattern,
            f'(?:"(?:[^"]++|"")*+"|[^"{separator_pattern}]*+)',
        )
        self.separator = separator

    def _number(self, number_pattern: str) -> str:
        return f'(?:{number_pattern}|"(?:{number_pattern})?")?'

    def _values(self, line: Column) -> Column:
        def unquote(field: Column) -> Column:
            unescaped = replace(
                substring(field, 2, length(field) - 2), lit('""'), lit('"')
            )
            return when(field.startswith('"'), unescaped).otherwise(field)

        terminated_line = concat(line, lit(self.separator))
        raw_fields = regexp_extract_all(
            terminated_line, lit(f"({self._text}){self._separator}"), 1
        )
        return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
            split(line, self._separator)
        )


class TableCsvFormat(CsvFormat):
    """CSV format for table exports, which may contain any finite number that fits the column's type."""

    def _number(self, number_pattern: str) -> str:
        return super()._number(r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]{1,3})?")

    def is_record(self) -> Column:
        def can_cast_numbers(values: Column) -> Column:
            numeric_fields = [
                (get(values, position), field)
                for position, field in enumerate(self.fields)
                if field.digits
            ]
            return reduce(
                and_,
                [
                    (text == "") | text.try_cast(field.data_type).isNotNull()
                    for text, field in numeric_fields
                ],
            )

        return super().is_record() & forall(
            array(self._values(col("line_text"))), can_cast_numbers
        )


# Input file formats by record type; each file is named `<record type>.dat`.
DAT_FORMATS = {
    "movies": DatFormat(MOVIE_ID, TITLE, GENRES),
    "ratings": DatFormat(USER_ID, MOVIE_ID, RATING, EPOCH_S),
    "tags": DatFormat(USER_ID, MOVIE_ID, TAG, EPOCH_S),
}

# Column headers of the merged movie and rating export, in file order.
MERGED_FIELDS = {
    "": SKIPPED,
    "movieID": MOVIE_ID,
    "title": TITLE,
    "genres": GENRES,
    "userID": USER_ID,
    "rating": RATING,
    "timestamp": EPOCH_S,
}
