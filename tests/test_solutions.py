"""Tests for parsing solver output. All lines are synthetic, and most are deliberately malformed."""

import math

import pytest

from orbitloom.functions.solutions import extract_last_error
from orbitloom.operators.positions import parse_solutions, rejected_lines
from tests.samples import MIDNIGHT
from tests.support import assert_rows, create_df, table_to_rows


def _make_solution_line(date="2024/03/08", clock="00:00:01.999", number="1"):
    return f"{date} {clock} {number} 2 3 4 5 6 7 8 9 10 11 12 13"


def _make_lines_df(spark, lines):
    return create_df(
        spark, ((line, line) for line in lines), "original STRING, line STRING"
    )


NUMBERS = {
    ".5": 0.5,
    "5.": 5.0,
    "+1E3": 1e3,
    "-nan": math.nan,
    "NaN": math.nan,
    "-INF": -math.inf,
    "1e999": math.inf,
}
PARSE_ERROR_CASES = {
    "   ": "token_count",
    "  % indented": "token_count",
    _make_solution_line(number=""): "token_count",
    _make_solution_line() + _make_solution_line(): "token_count",
    _make_solution_line(number="1 1", date="never"): "token_count",
    _make_solution_line(date="2023/02/29"): "bad_time",
    _make_solution_line(date="2024-03-08"): "bad_time",
    _make_solution_line(clock="00:00:01"): "bad_time",
    _make_solution_line(clock="00:00:01.1234567"): "bad_time",
    _make_solution_line(clock="23:59:60.0", number="x"): "bad_time",
    **{
        _make_solution_line(number=text): "bad_number"
        for text in ("0.5d", "1,5", "****", "0x10", "1e", "1" * 50_000 + "x")
    },
}


def test_parses_columns_in_order_and_truncates_fractional_seconds(spark):
    whitespace_variants = [
        _make_solution_line(),
        f" \t{_make_solution_line()}\r",
        _make_solution_line().replace(" ", " \t\x0b\x0c "),
    ]
    expected = [
        (line, MIDNIGHT + 1, *map(float, range(1, 14))) for line in whitespace_variants
    ]
    assert_rows(parse_solutions(_make_lines_df(spark, whitespace_variants)), expected)


def test_parses_supported_numeric_formats(spark):
    parsed_df = parse_solutions(
        _make_lines_df(spark, (_make_solution_line(number=text) for text in NUMBERS))
    )
    assert_rows(
        parsed_df.select("original", "latitude"),
        [(_make_solution_line(number=text), value) for text, value in NUMBERS.items()],
    )


def test_rejects_malformed_lines_with_first_parse_error(spark):
    lines_df = _make_lines_df(
        spark, [*PARSE_ERROR_CASES, "", "x", "% comment", f"%{_make_solution_line()}"]
    )
    assert (
        dict(table_to_rows(rejected_lines(lines_df).select("line", "reason")))
        == PARSE_ERROR_CASES
    )
    assert parse_solutions(lines_df).isEmpty()


@pytest.mark.parametrize(
    ("console", "message"),
    [
        ("error: one\r\n  ERROR: Two \r\ndone", "ERROR: Two"),
        ("no error: here", None),
        ("a\rerror: b", None),
        (None, None),
    ],
)
def test_extracts_last_error_line(spark, console, message):
    assert table_to_rows(
        create_df(spark, [(console,)], "console STRING").select(
            extract_last_error("console")
        )
    ) == [(message,)]
