"""Tests for the strict CSV and JSON parsers. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import collect_by_key
from tests.support.raw_data import parse_ts
from tillworks.sources.csv_lines import parse_csv_lines
from tillworks.sources.json_lines import parse_json_lines

CSV_SCHEMA = "id string, code string, is_open boolean"
JSON_SCHEMA = "id string, note string, cents bigint, sent_at timestamp_ntz"
SENT_AT_FIELD = '"sent_at": "2025-06-09T17:00:43"'

EDGE_CASE_TEXT = st.text(alphabet="\"',\\#{}[]: \t\r\n0aé😀", max_size=6)
HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def load(spark, parser, schema: str, lines) -> dict:
    """Map each line to its parsed record, or to its rejection reason if it is invalid."""
    df = spark.createDataFrame([(line,) for line in set(lines)], "line string")
    parsed = collect_by_key(parser(df, schema), "line", "reason", "record")
    return {line: reason or tuple(record) for line, (reason, record) in parsed.items()}


def test_csv_lines_are_parsed_exactly_or_rejected_with_reason(spark):
    expected = {
        "a,007,TRUE": ("a", "007", True),
        'a," x, ""y"" ",false': ("a", ' x, "y" ', False),
        '"a","",': ("a", None, None),
        ' a , \\ ,"True"': (" a ", " \\ ", True),
        "#a,null,": ("#a", "null", None),
        '\ufeffa\uffff,"x,""y",true': ("\ufeffa\uffff", 'x,"y', True),
        None: "empty line",
        "": "empty line",
        "a,1": "wrong number of fields",
        "a,1,true,": "wrong number of fields",
        'a,"1,true': "unsound quoting",
        'a,1"2,true': "unsound quoting",
        'a,"1"2,true': "unsound quoting",
        'a, "1",true': "unsound quoting",
        '"",1,true': "missing id",
        "a,1,yes": "invalid is_open",
        "a,1,true ": "invalid is_open",
        "ID,CODE,IS_OPEN": "invalid is_open",
    }
    assert (
        load(spark, parse_csv_lines, CSV_SCHEMA, [*expected, "id,code,is_open"])
        == expected
    )


def test_csv_fields_are_cast_to_schema_types(spark):
    schema = "id string, cents bigint, rate double, at timestamp_ntz"
    expected = {
        "a,-5,0.029,2025-03-09T02:30:00": (
            "a",
            -5,
            0.029,
            parse_ts("2025-03-09 02:30"),
        ),
        "a,1.5,,": "invalid cents",
        "a,,,2025-02-30T00:00:00": "invalid at",
    }
    assert load(spark, parse_csv_lines, schema, expected) == expected


def test_long_csv_field_is_not_truncated(spark):
    text = 'say "hi", ' * 20_000
    line = 'a,"{}",'.format(text.replace('"', '""'))
    assert load(spark, parse_csv_lines, CSV_SCHEMA, [line]) == {line: ("a", text, None)}


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT.filter(bool), EDGE_CASE_TEXT),
        min_size=100,
        unique=True,
    )
)
def test_csv_written_by_python_round_trips(spark, records):
    def to_csv_line(record: tuple) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    expected = {
        to_csv_line(record): (record[0], record[1] or None) for record in records
    }
    assert load(spark, parse_csv_lines, "id string, code string", expected) == expected


def test_json_lines_are_parsed_exactly_or_rejected_with_reason(spark):
    sent_at = parse_ts("2025-06-09 17:00:43")
    valid_line = f'{{"id": "a", {SENT_AT_FIELD}}}'
    expected = {
        valid_line: ("a", None, None, sent_at),
        f' {{{SENT_AT_FIELD}, "more": {{"x": [1]}}, "cents": null, "id": " "}} ': (
            " ",
            None,
            None,
            sent_at,
        ),
        f'{{"id": "a", "note": "}}", "cents": {-(2**63)}, {SENT_AT_FIELD}}}': (
            "a",
            "}",
            -(2**63),
            sent_at,
        ),
        None: "empty line",
        "": "empty line",
    }
    malformed_lines = (
        " ",
        "null",
        "timed out",
        valid_line[:-1],
        f"[{valid_line}]",
        valid_line.replace('"', "'"),
    )
    trailing_garbage_lines = (
        valid_line + suffix for suffix in (" x", valid_line, "}", "]", ",0]", ",")
    )
    expected |= dict.fromkeys(
        [*malformed_lines, *trailing_garbage_lines], "not a complete JSON object"
    )
    for cents in ('"5"', '""', "5.0", "5e0", "true", "[5]", 2**63):
        expected[f'{{"id": "a", "cents": {cents}, {SENT_AT_FIELD}}}'] = (
            "value of the wrong type"
        )
    for key in ('""', "5", "null", '["a"]'):
        expected[f'{{"id": {key}, {SENT_AT_FIELD}}}'] = "missing or invalid id"
    expected[f'{{"ID": "a", {SENT_AT_FIELD}}}'] = "missing or invalid id"
    for timestamp in (
        "2025-06-31T10:00:00",
        "2025-06-09T24:00:00",
        "2025-06-09 17:00:43",
        None,
        5,
    ):
        expected[json.dumps({"id": "a", "sent_at": timestamp})] = (
            "missing or invalid sent_at"
        )
    assert load(spark, parse_json_lines, JSON_SCHEMA, expected) == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT.filter(bool), EDGE_CASE_TEXT),
        min_size=100,
        unique=True,
    )
)
def test_json_written_by_python_round_trips(spark, records):
    expected = {
        json.dumps({"id": key, "note": note}): (key, note) for key, note in records
    }
    assert load(spark, parse_json_lines, "id string, note string", expected) == expected
