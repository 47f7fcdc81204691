"""Tests for the line parsers, checked against Python's standard CSV and JSON readers."""

import csv
import json
import random
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from bilanlake.ingest.conversion import (
    ConvertedExport,
    convert_csv_source,
    convert_json_source,
)
from bilanlake.schemas import AMOUNTS, RATIOS, STATEMENTS_SCHEMA
from bilanlake.sources.lines import parse_csv_lines
from tests import awkward_data
from tests.rows import values


def real_date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(text)
    return date.fromisoformat(text)


def whole_number(number):
    if type(number) is not int or not -(2**63) <= number < 2**63:
        raise ValueError(number)
    return number


def any_number(number):
    if type(number) not in (int, float):
        raise ValueError(number)
    return float(number)


def read_csv_line(line):
    fields = [field or None for field in next(csv.reader([line]))]
    if len(fields) != 12 or not re.fullmatch(r"-?[0-9]+", fields[5] or "0"):
        raise ValueError(line)
    fields[5] = fields[5] and whole_number(int(fields[5]))
    fields[11] = fields[11] and real_date(fields[11])
    return fields


def read_json_line(line):
    record = json.loads(line)
    if not isinstance(record, dict):
        raise ValueError(line)
    parsers = {
        "date_cloture_exercice": real_date,
        **dict.fromkeys(AMOUNTS, whole_number),
        **dict.fromkeys(RATIOS, any_number),
    }
    return [
        None if record.get(name) is None else parsers.get(name, str)(record[name])
        for name in STATEMENTS_SCHEMA.names
    ]


def expected_outcomes(path, parse_line, skip_pattern, width):
    outcomes = []
    for row in pq.read_table(path).to_pylist():
        if not re.match(skip_pattern, row["raw_line"]):
            try:
                outcomes.append((row["line_id"], True, *parse_line(row["raw_line"])))
            except (ValueError, TypeError):
                outcomes.append((row["line_id"], False, *[None] * width))
    return sorted(outcomes)


def generate_corrupt_csv_lines(rng):
    """Yield synthetic CSV lines, many of them deliberately malformed."""
    texts = [
        "",
        '""',
        "007",
        " a ",
        '" a "',
        '"a,b"',
        '"a ""b"""',
        '""""',
        '""","""',
        "\\",
        '"\\"',
        "#x",
        "é😀",
        "null",
        " ",
        "\t",
        "'",
        "x" * 5000,
    ]
    numbers = ["", '""', "5710", '"-1"', "007", "9223372036854775807"] * 3 + [
        "9223372036854775808",
        "1.0",
        "1e3",
        "SAS",
        "12L",
        "٣",
        "-",
    ]
    dates = ["", "2024-02-29", '"0001-01-01"', "1582-10-10"] * 4 + [
        "2023-02-29",
        "01/02/2020",
        "2020",
        "2020-1-2",
        "0000-01-01",
        "2020-01-02T00",
    ]
    yield from ["", " ", "siren,nom", "siren", ",", "," * 11, "," * 12]
    for _ in range(3000):
        fields = [
            rng.choice({5: numbers, 11: dates}.get(position, texts))
            for position in range(14)
        ]
        yield ",".join(fields[: rng.choice([12] * 9 + [1, 11, 13, 14])])


def generate_corrupt_json_lines(rng):
    """Yield synthetic JSON lines, many of them deliberately malformed."""
    field_values = {
        "siren": ['"007"', '""', "null", r'"é\"\\\n😀"', '" }]} "'],
        "SIREN": ['"shouted"'],
        "date_cloture_exercice": ['"2024-02-29"', "null"] * 6
        + [
            '"2023-02-29"',
            '"2024"',
            '""',
            "20240229",
            "{}",
        ],
        "ebe": ["0", "-0", "null", "-9223372036854775808"] * 4
        + [
            "9223372036854775808",
            "1.0",
            "1e3",
            '"1"',
            '""',
            "true",
            "[1]",
        ],
        "marge_ebe": ["1", "-2.5e-3", "null", "123456789012345678901234567890"] * 4
        + [
            '"1.5"',
            '""',
            "false",
            '{"a":1}',
            "01",
            ".5",
        ],
        "other": ['{"siren":"nested","ebe":[1,{"a":null}]}', "[]"],
        "items": ["1"],
        "_seal": ['"x"', "{}"],
        "_corrupt_record": ['"x"'],
    }
    templates = ["{%s}"] * 12 + [
        " {%s}\t",
        "{%s",
        "{%s,}",
        "{%s} x",
        "{%s},",
        "{%s}{}",
        "{%s},{}",
        "[{%s}]",
        "{%s}]}",
        '{%s}],"x":[1',
    ]
    yield from [
        "",
        "  ",
        "\t",
        "null",
        "1",
        '"text"',
        "[]",
        "{}",
        "{'siren':'1'}",
        "{siren:1}",
        "<html>",
    ]
    for _ in range(3000):
        field_names = rng.sample(list(field_values), rng.randint(1, len(field_values)))
        yield rng.choice(templates) % ",".join(
            f'"{name}":{rng.choice(field_values[name])}' for name in field_names
        )


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory):
    rng = random.Random(5)
    lines_by_table = {
        "stock_csv_lines": generate_corrupt_csv_lines(rng),
        "ratios_json_lines": generate_corrupt_json_lines(rng),
    }
    tables = {
        name: [
            {"line_id": line_id, "raw_line": line} for line_id, line in enumerate(lines)
        ]
        for name, lines in lines_by_table.items()
    }
    return awkward_data.write_folder(tmp_path_factory.mktemp("damaged"), tables)


@pytest.fixture(params=["large_sample_dir", "damaged_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_csv_conversion_matches_reference_parser(spark, data_dir):
    expected = expected_outcomes(
        f"{data_dir}/stock_csv_lines.parquet", read_csv_line, "$|siren,", 12
    )
    assert {row[1] for row in expected} == {True, False}
    for actual_row, expected_row in zip(
        values(convert_csv_source(spark, data_dir)), expected, strict=True
    ):
        assert actual_row == expected_row


def test_json_conversion_matches_reference_parser(spark, data_dir):
    expected = expected_outcomes(
        f"{data_dir}/ratios_json_lines.parquet", read_json_line, " *$", 23
    )
    assert {row[1] for row in expected} == {True, False}
    for actual_row, expected_row in zip(
        values(convert_json_source(spark, data_dir)), expected, strict=True
    ):
        assert actual_row == expected_row


def test_rejected_lines_are_quarantined_with_raw_text(spark, sample_dir, folder):
    outcomes = convert_csv_source(spark, sample_dir, folder.uri)
    export = ConvertedExport(folder / "stock_csv")
    lines_df = spark.read.parquet(f"{sample_dir}/stock_csv_lines.parquet")
    assert values(export.quarantined()) == values(
        lines_df.join(outcomes.filter("NOT accepted"), "line_id", "semi")
    )
    assert values(export.accepted()) == values(
        outcomes.filter("accepted").drop("accepted")
    )


def test_rejects_only_lines_exceeding_max_columns(spark):
    # Synthetic lines that exceed the column limit of Spark's CSV parser.
    commas = "," * 21_000
    lines = [commas, f'"a,"b{commas}"', f'1,"{commas}"', "2,b"]
    lines_df = spark.createDataFrame(enumerate(lines), "line_id long, raw_line string")
    parsed_df = parse_csv_lines(
        lines_df, StructType.fromDDL("number bigint, text string")
    )
    assert values(parsed_df) == [
        (0, lines[0], False, None, None),
        (1, lines[1], False, None, None),
        (2, lines[2], True, 1, commas),
        (3, lines[3], True, 2, "b"),
    ]
