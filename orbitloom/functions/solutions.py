"""Parse solver output, which consists of `%` comments and data lines with a date, a time and 13 numbers.

Functions take column names as arguments and never raise on malformed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_extract_all,
    size,
    try_element_at,
    when,
)

from orbitloom.functions.records import DECIMAL
from orbitloom.functions.sql import all_finite
from orbitloom.functions.times import epoch_seconds_sql
from orbitloom.schemas import SOLUTION_COLUMNS

TOKENS_PER_LINE = 2 + len(SOLUTION_COLUMNS)

# Values of the quality flag `q`, ordered from best to worst: fixed, precise point, float, differential,
# augmented, single.
KINDS_BY_QUALITY = (1, 6, 2, 4, 3, 5)
PRECISE_KINDS = KINDS_BY_QUALITY[:2]

_DATETIME_PATTERN = (
    r"^\s*(?!0000)\d{4}/\d\d/\d\d\s+(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}"
)
_NUMBER_PATTERN = rf"(?:{DECIMAL}|[+-]?(?i:nan|infinity|inf))"
_SOLUTION_PATTERN = (
    rf"{_DATETIME_PATTERN}(?:\s+{_NUMBER_PATTERN}){{{len(SOLUTION_COLUMNS)}}}\s*\z"
)


def _parse_date_sql(text: str) -> str:
    return f"try_cast(replace({text}, '/', '-') AS DATE)"


def _matches_with_valid_date(line: str, pattern: str) -> Column:
    """Check whether a line matches the pattern and starts with a valid calendar date."""
    first_token = rf"regexp_extract({line}, r'\S+', 0)"
    return expr(
        f"if({line} RLIKE r'{pattern}', {_parse_date_sql(first_token)} IS NOT NULL, false)"
    )


def is_data_line(line: str) -> Column:
    """Check whether a line is longer than one character and is not a comment."""
    return expr(f"substr({line}, 2, 1) != '' AND NOT startswith({line}, '%')")


def is_solution_line(line: str) -> Column:
    """Check whether a line is a complete, well-formed solution."""
    return _matches_with_valid_date(line, _SOLUTION_PATTERN)


def split_tokens(line: str) -> Column:
    """Split a line into whitespace-separated tokens."""
    return regexp_extract_all(line, lit(r"\S+"), 0)


def classify_parse_error(line: str) -> Column:
    """Classify a malformed data line as `token_count`, `bad_time` or `bad_number`."""
    return (
        when(size(split_tokens(line)) != TOKENS_PER_LINE, "token_count")
        .when(_matches_with_valid_date(line, rf"{_DATETIME_PATTERN}\s"), "bad_number")
        .otherwise("bad_time")
    )


def parse_solution_columns(tokens: str) -> list[Column]:
    """`timestamp` (fraction dropped) and the 13 numbers from the tokens of a solution line, or nulls."""
    time_parts = (f"int(substr({tokens}[1], {start}, 2))" for start in (1, 4, 7))
    timestamp = expr(
        epoch_seconds_sql(_parse_date_sql(f"{tokens}[0]"), *time_parts)
    ).alias("timestamp")
    # Signed NaN, as printed by C libraries, is the only valid value that the cast can't parse.
    signed_nan = f"if({tokens} IS NULL, NULL, double('NaN'))"
    numeric_columns = [
        expr(f"coalesce(try_cast({tokens}[{index}] AS DOUBLE), {signed_nan}) AS {name}")
        for index, name in enumerate(SOLUTION_COLUMNS, start=2)
    ]
    return [timestamp, *numeric_columns]


def is_fix() -> Column:
    """Check whether all solution columns of a position row are finite."""
    return expr(all_finite(*SOLUTION_COLUMNS))


def is_precise() -> Column:
    """Check whether a position row is a fixed or precise point solution."""
    return expr(f"q IN {PRECISE_KINDS}")


def extract_last_error(console: str) -> Column:
    """Return the last console line starting with `error:` (case-insensitive), trimmed, or null if there is none."""
    errors = regexp_extract_all(console, lit(r"(?mdi)^[^\S\n]*+(error:(?:.*\S)?)"), 1)
    return try_element_at(errors, lit(-1))
