"""Tests for JSON page parsing, CSV reading and writing, and input table loading."""

import csv as plain_csv
import math
import random
import re

import pyarrow.csv
import pytest

from hazemill.columns import READING_COLUMNS
from hazemill.errors import MissingColumnsError, MissingInputError
from hazemill.queries import ingest
from hazemill.sources import csv, pages, schemas
from hazemill.sources.tables import read_table, compute_table_fingerprint
from tests.support import (
    START,
    get_data_dir,
    make_df,
    write_input_file,
    reading,
    to_records,
    read_shared_table,
)

# Synthetic inputs that are deliberately malformed or cover edge cases.
PAGE_REASONS = {
    '{"results":[{"value":1}]}': None,
    '{"body_length":1,"values":[]}': None,
    '{"results":[{"value":1}],"body_length":"12 kB"}': None,
    '{"results":[{"value":1}],"body_length":12.5}': None,
    '{"results":[{"value":1}],"body_length":3000000000}': None,
    '{},{}],"other":[1': "bad_json",
    '{"results":[{"value":1},{"val': "bad_json",
    '{"results":[{"value":1.2.3},{"value":2}]}': "bad_json",
    '{"results":[{"value":NaN}]}': "bad_json",
    '{"results":[],}': "bad_json",
    '{"other":tru,"results":[]}': "bad_json",
    '{"results":[]} // note': "bad_json",
    '{},{"body_length":2}]}': "bad_json",
    '""': "bad_json",
    "": "no_body",
}
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
    "NaN",
]
EDGE_CASE_STRINGS += ["null", "\\N", "\0", "﻿x", "￿", " 🌲 ", "x" * 70_000, "datetime"]


def test_page_is_valid_only_if_body_is_a_single_json_object(spark):
    rows = [(n, 1, 1, 1, START, 200, body) for n, body in enumerate(PAGE_REASONS)]
    parsed_df = pages.parse_measurement_pages(make_df(spark, "measurement_pages", rows))
    actual = parsed_df.orderBy("page_id").collect()
    assert [row.reason for row in actual] == list(PAGE_REASONS.values())
    assert [row.body for row in actual] == [
        reason and body for body, reason in PAGE_REASONS.items()
    ]
    assert all(row.payload is None for row in actual if row.reason)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(1)
    random_strings = [
        "".join(rng.choices('a ,"\\\n\r\t#', k=rng.randrange(6))) for _ in range(400)
    ]
    numbers = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        5e-324,
        0.1 + 0.2,
        1.7976931348623157e308,
    ]
    rows = [
        reading(
            pm25=rng.choice(numbers),
            datetime=text,
            location=text,
            sensor_id=2**63 - 1 - n,
        )
        for n, text in enumerate(EDGE_CASE_STRINGS + random_strings)
    ]
    source_df = make_df(spark, schemas.READINGS, rows)
    csv.write_csv(source_df.repartition(3), str(tmp_path / "export"))
    reloaded_df = csv.read_csv(spark, str(tmp_path / "export"), schemas.READINGS)
    assert sorted(map(repr, to_records(reloaded_df))) == sorted(
        map(repr, to_records(source_df))
    )


def parse_line_reference(line: str) -> tuple:
    """Parse seven typed fields with Python's CSV reader, returning all nulls if malformed."""

    def parse_id(text: str) -> int:
        if not (re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63):
            raise ValueError(text)
        return int(text)

    def parse_float(text: str) -> float | None:
        if text not in ("", "NaN") and not re.fullmatch(r"[0-9eE.+-]+", text):
            raise ValueError(text)
        return None if text in ("", "NaN") else float(text)

    def parse_string(text: str) -> str | None:
        return text or None

    parsers = (
        parse_string,
        parse_id,
        parse_string,
        parse_float,
        parse_float,
        parse_id,
        parse_float,
    )
    try:
        [fields] = plain_csv.reader([line], strict=True)
        return tuple(parse(field) for parse, field in zip(parsers, fields, strict=True))
    except (ValueError, plain_csv.Error):
        return (None,) * len(parsers)


def assert_matches_reference_parser(parsed_df, lines):
    expected = {
        (row["file_id"], row["line_no"]): parse_line_reference(row["line"])
        for row in lines
        if row["line"] not in ("", ",".join(READING_COLUMNS))
    }
    rows = to_records(parsed_df)
    assert len(rows) == len(expected)
    for row in rows:
        fields = expected[row["file_id"], row["line_no"]]
        assert tuple(row[name] for name in READING_COLUMNS) == fields, row
        assert row["is_valid"] is (fields[1] is not None)
    assert {row["is_valid"] for row in rows} == {True, False}


def test_input_csv_lines_match_reference_parser(spark):
    parsed_df = ingest.scan_readings_csv(spark, get_data_dir("sf0.01"))
    assert_matches_reference_parser(
        parsed_df, to_records(read_shared_table("export_lines", "sf0.01"))
    )


def test_edge_case_csv_lines_match_reference_parser(spark):
    # Synthetic field values, both valid and malformed.
    texts = [
        "",
        " a ",
        '"a,b"',
        '"a""b"',
        '""',
        '""""',
        'a"b',
        'a""b',
        ' "a"',
        "a\\",
        '"a\\"',
        "#",
    ]
    texts += [
        '"""a"',
        '"a"""',
        "NaN",
        "🌲",
        " ",
        '" "',
        "x" * 20_000,
        '"open',
        '"a"b',
        "a,b",
    ]
    ids = ["1", "-7", "+7", '"12"', "007", str(2**63 - 1)] * 4
    ids += [str(2**63), "", "1.0", " 1", "S-1"]
    numbers = ["", "NaN", '""', '"NaN"', "1", "-1.5", ".5", "5.", "1e-3", '"2.5"'] * 4
    numbers += ["nan", "Inf", "Infinity", "1d", "0x1p3", " 1", ".", "1e", "ERR"]
    rng = random.Random(2)
    values_by_column = (texts, ids, texts, numbers, numbers, ids, numbers)
    lines = [",".join(map(rng.choice, values_by_column)) for _ in range(3000)]
    lines += [
        "",
        " ",
        ",".join(READING_COLUMNS),
        "a;1;b;1;1;1;1",
        "a,1,b,1,1,1",
        "a,1,b,1,1,1,1,",
    ]
    rows = [
        {"file_id": 1, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines)
    ]
    assert_matches_reference_parser(
        csv.parse_reading_lines(make_df(spark, "export_lines", rows)), rows
    )


def test_error_message_names_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="'scenarios' is missing"):
        read_table(spark, str(tmp_path), "scenarios")
    write_input_file(
        tmp_path,
        "scenarios",
        read_shared_table("scenarios").drop(["note", "month", "humidity"]),
    )
    with pytest.raises(MissingColumnsError, match=": month, humidity$"):
        read_table(spark, str(tmp_path), "scenarios")


def test_empty_directory_reads_as_empty_table_and_new_file_changes_fingerprint(
    spark, tmp_path
):
    (tmp_path / "readings_raw.parquet").mkdir()
    assert read_table(spark, str(tmp_path), "readings_raw").count() == 0
    initial_fingerprint = compute_table_fingerprint(
        spark, str(tmp_path), "readings_raw"
    )
    write_input_file(tmp_path, "readings_raw", [reading()])
    assert (
        compute_table_fingerprint(spark, str(tmp_path), "readings_raw")
        != initial_fingerprint
    )
