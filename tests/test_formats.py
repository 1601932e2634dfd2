"""Test the line parsers against pure-Python reference parsers. The malformed lines are synthetic."""

import random
import re

import pytest

from reelscore.sources.formats import DAT_FORMATS, MERGED_FIELDS, CsvFormat, LineFormat
from reelscore.sources.output import create_small_df

TYPES = {"bigint": int, "double": float, "string": str}


def split_csv(line: str, separator: str) -> list[str] | None:
    fields, rest = [], line + separator
    while rest:
        if rest[0] == '"':
            text, rest = "", rest[1:]
            while rest and (rest[0] != '"' or rest[:2] == '""'):
                text = text + rest[0]
                rest = rest[2 if rest[0] == '"' else 1 :]
            if rest[:2] != '"' + separator:
                return None
            rest = rest[2:]
        else:
            text, rest = rest.split(separator, 1)
            if '"' in text:
                return None
        fields.append(text)
    return fields


def reference_parse_line(
    line: str, raw_values: list[str] | None, line_format: LineFormat
) -> str | tuple:
    if line == "":
        return "blank"
    if raw_values is None or len(raw_values) != len(line_format.fields):
        return "bad_shape"
    field_values = list(zip(line_format.fields, raw_values))
    if any(
        text and field.digits and not re.fullmatch(field.digits, text)
        for field, text in field_values
    ):
        return "bad_number"
    return tuple(
        TYPES[field.data_type](text) if text else None
        for field, text in field_values
        if field.name
    )


def corrupt_lines(lines: list[str], replacements: list[str]) -> list[str]:
    rng, results = random.Random(1), ["", *lines]
    for _ in range(4000):
        line = rng.choice(lines)
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(line))
            line = (
                line[:start]
                + rng.choice(replacements)
                + line[start + rng.choice([0, 0, 1, 3]) :]
            )
        results.append(line)
    return results


def assert_matches_reference(
    spark, line_format: LineFormat, lines: list[str], split_line
) -> None:
    lines_df = create_small_df(spark, enumerate(lines), "line_id int, line_text string")
    parse_errors = dict(
        lines_df.select("line_id", line_format.fault().alias("fault"))
        .dropna()
        .collect()
    )
    records = {row[0]: row[1:] for row in line_format.parse(lines_df).collect()}
    assert len(records) > 100 and not records.keys() & parse_errors.keys()
    assert parse_errors | records == {
        line_id: reference_parse_line(line, split_line(line), line_format)
        for line_id, line in enumerate(lines)
    }


@pytest.mark.parametrize("kind", DAT_FORMATS)
def test_dat_parser_matches_reference(spark, kind):
    samples = ['7::A: "B" (1999)::X|Y', "7::12::4.5::946684800", "7::12::4::5"]
    lines = corrupt_lines(samples, [":", "::", "", "9", ".", " ", '"', " "])
    assert_matches_reference(
        spark, DAT_FORMATS[kind], lines, lambda line: line.split("::")
    )


@pytest.mark.parametrize("separator", [",", "|", "\t", "\\"])
def test_csv_parser_matches_reference(spark, separator):
    samples = [
        '0,1,"A, ""B"" (1999)",X,7,4.5,946684800',
        '"0","1","A","","7","4","5"',
        "0,1,A \U0001f3ac,,7,4,5",
    ]
    samples = [line.replace(",", separator) for line in samples]
    lines = corrupt_lines(samples, [separator, '"', '""', "", "9", " ", "\\", "\x85"])
    assert_matches_reference(
        spark,
        CsvFormat(MERGED_FIELDS.values(), separator),
        lines,
        lambda line: split_csv(line, separator),
    )


@pytest.mark.parametrize("separator", ["", "::", '"', "4"])
def test_rejects_ambiguous_separators(separator):
    with pytest.raises(ValueError, match="separator"):
        CsvFormat(MERGED_FIELDS.values(), separator)
