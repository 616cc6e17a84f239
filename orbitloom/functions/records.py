"""Parse timestamped records from RINEX, SP3 and IONEX text using regular expressions in the JVM.

Each file is one row, and its records are returned as an array in file order, so lines are never shuffled.
The patterns match only valid dates and times, so matches can be converted without further validation.
Functions take the name of the input column.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, regexp_substr, split

from orbitloom.functions.sql import let
from orbitloom.functions.times import WEEK, epoch_seconds_sql

# Start of GPS week 0 (1980-01-06) in seconds since 1970.
GPS_EPOCH = 315_964_800
# Two-digit years at or above this value are parsed as 19xx.
CENTURY_PIVOT = 80
# Maximum accepted GPS week or second of week in a broadcast record.
MAX_BROADCAST_FIELD = 999_999
# Sentinel in orbit lines: a value at or above this means the clock error is unknown.
UNKNOWN_CLOCK_US = 999_999

DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

_MONTH_AND_DAY = (
    r"(?:(?:0?[13578]|1[02]) +(?:3[01]|[12]\d|0?[1-9])"
    r"|(?:0?[469]|11) +(?:30|[12]\d|0?[1-9])"
    r"|0?2 +(?:2[0-8]|1\d|0?[1-9]))"
)
_MULTIPLE_OF_FOUR = r"(?:[02468][048]|[13579][26])"
_LEAP_YEAR = rf"(?:\d\d(?!00){_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_TIME_OF_DAY = r"(?:2[0-3]|[01]?\d) +[0-5]?\d +[0-5]?\d(?!\d)"
_TIMESTAMP_PATTERN = (
    rf"(?!0000)(?:\d{{4}} +{_MONTH_AND_DAY}|{_LEAP_YEAR} +0?2 +29) +{_TIME_OF_DAY}"
)
_SHORT_TIMESTAMP_PATTERN = (
    rf"(?:\d\d +{_MONTH_AND_DAY}|{_MULTIPLE_OF_FOUR} +0?2 +29) +{_TIME_OF_DAY}"
)

# Prefix of each record kind, through the integer seconds. Second alternatives match the RINEX 2 layouts.
_RECORD_PREFIX_PATTERNS = {
    "glonass": rf"R\d\d {_TIMESTAMP_PATTERN}",
    "sbas": rf"S\d\d {_TIMESTAMP_PATTERN}",
    "broadcast": rf"[GE]\d\d {_TIMESTAMP_PATTERN}|[ \d]\d {_SHORT_TIMESTAMP_PATTERN}(?=\.\d(?!\d))",
    "observation": rf"> {_TIMESTAMP_PATTERN}| {_SHORT_TIMESTAMP_PATTERN}(?=\.\d{{7}}(?!\d))",
    "map": rf" *+{_TIMESTAMP_PATTERN}(?=(?:\.\d*)? +EPOCH OF CURRENT MAP)",
    "clock": rf"AS ++.{{3}} ++{_TIMESTAMP_PATTERN}",
    "orbit": rf"\* ++{_TIMESTAMP_PATTERN}",
}

# Anchors a pattern at the start of any line, treating only LF as a line terminator.
_LINE_START = "(?md)^"
# Number of trailing lines to search for the last record before falling back to the full text.
_TAIL_LINES = 200


def _build_record_pattern(*kinds: str) -> str:
    return (
        f"{_LINE_START}(?:{'|'.join(_RECORD_PREFIX_PATTERNS[kind] for kind in kinds)})"
    )


def _record_prefixes_sql(content: str, kind: str) -> str:
    return f"regexp_extract_all({content}, r'{_build_record_pattern(kind)}', 0)"


def _last_record_prefix_sql(content: str, kind: str) -> str:
    """Build SQL for the last record's prefix. Searching the tail first nearly always avoids a full scan."""
    last_record_pattern = rf"\A(?s:.*)({_build_record_pattern(kind)})"
    texts = (rf"substring_index({content}, '\n', -{_TAIL_LINES})", content)
    searches = (
        let(
            "head",
            f"regexp_extract({text}, r'{last_record_pattern}', 1)",
            "nullif(head, '')",
        )
        for text in texts
    )
    return f"coalesce({', '.join(searches)})"


def _parse_decimal_sql(text: str) -> str:
    return f"try_cast(regexp_extract({text}, r'^ *{DECIMAL} *$', 0) AS DOUBLE)"


def _record_time_sql(prefix: str) -> str:
    """Build SQL that converts the last six fields of a record prefix to epoch seconds."""
    year, month, day, *time_fields = (
        f"int(element_at(fields, {index}))" for index in range(-6, 0)
    )
    century = f"if(len(element_at(fields, -6)) = 4, 0, if({year} < {CENTURY_PIVOT}, 2000, 1900))"
    seconds = epoch_seconds_sql(
        f"make_date({year} + {century}, {month}, {day})", *time_fields
    )
    return let("fields", f"array_remove(split({prefix}, ' '), '')", seconds)


def _broadcast_records_sql(content: str) -> str:
    """Build SQL for broadcast records as (satellite, time), deriving time from the GPS week and time of ephemeris."""

    def parse_field(line_offset: int, start: int) -> str:
        # The RINEX 2 layout has no system letter, which shifts every field one character to the left.
        text = f"substr(lines[{line_offset}], {start} - int(left(lines[0], 1) NOT IN ('G', 'E')), 19)"
        return _parse_decimal_sql(f"replace({text}, 'D', 'E')")

    # The lookahead leaves the next five lines unconsumed, so a record that follows a truncated one still matches.
    block_pattern = (
        rf"{_LINE_START}(?=((?:{_RECORD_PREFIX_PATTERNS['broadcast']}).*(?:\n.*){{5}}))"
    )
    fields = f"named_struct('satellite', left(lines[0], 3), 'toe', {parse_field(3, 5)}, 'week', {parse_field(5, 43)})"
    parsed = let("lines", r"split(block, '\n')", fields)
    candidates = f"transform(regexp_extract_all({content}, r'{block_pattern}', 1), block -> {parsed})"
    return f"""transform(
        filter({candidates}, r -> r.toe >= 0 AND r.week >= 0 AND greatest(r.toe, r.week) <= {MAX_BROADCAST_FIELD}),
        r -> named_struct('satellite', r.satellite, 'time', floor({GPS_EPOCH} + {WEEK} * r.week + r.toe)))"""


def _summarise_records(content: str, kind: str, fields: str) -> Column:
    """Return a struct of `fields` and the first and last record timestamps, or null if there are no records.

    The text is scanned once; `fields` can refer to the array of records as `found`.
    """
    first = "element_at(found, 1)"
    last = "element_at(found, -1)"
    if kind == "broadcast":
        records = _broadcast_records_sql(content)
        start = f"{first}.time"
        end = f"{last}.time"
    else:
        records = _record_prefixes_sql(content, kind)
        start = _record_time_sql(first)
        end = _record_time_sql(last)
    summary = f"named_struct({fields}, 'time_start', {start}, 'time_end', {end})"
    return expr(let("found", records, f"if(size(found) > 0, {summary}, NULL)"))


def may_contain_records(content: str, *kinds: str) -> Column:
    """Check in a single pass whether any line starts with the record prefix of one of `kinds`."""
    return col(content).rlike(_build_record_pattern(*kinds))


def extract_time_span(content: str, kind: str, label: str) -> Column:
    """Return (type, time_start, time_end) with `label` as the type, or null if there are no records of `kind`."""
    if kind == "broadcast":
        return _summarise_records(content, kind, f"'type', '{label}'")
    start = _record_time_sql("first_head")
    end = _record_time_sql(_last_record_prefix_sql(content, kind))
    span = f"if(first_head != '', named_struct('type', '{label}', 'time_start', {start}, 'time_end', {end}), NULL)"
    return expr(
        let(
            "first_head",
            f"regexp_extract({content}, r'{_build_record_pattern(kind)}', 0)",
            span,
        )
    )


def summarise_navigation_section(content: str, kind: str) -> Column:
    """Return (section, records, satellites, time_start, time_end) for a navigation section, or null if absent."""
    satellites = (
        "found.satellite"
        if kind == "broadcast"
        else "transform(found, head -> left(head, 3))"
    )
    counts = f"'records', bigint(size(found)), 'satellites', bigint(size(array_distinct({satellites})))"
    return _summarise_records(content, kind, f"'section', '{kind}', {counts}")


def extract_record_times(content: str, kind: str) -> Column:
    """Extract the timestamp from the prefix of every record of `kind`, in file order."""
    return expr(
        f"transform({_record_prefixes_sql(content, kind)}, head -> {_record_time_sql('head')})"
    )


def extract_header_field(content: str, label: str) -> Column:
    """Return the 60-character value of the first header line with `label`, or null if there is no such line."""
    return regexp_substr(content, lit(f"{_LINE_START}.{{60}}(?={label})"))


def extract_header_time(content: str, label: str) -> Column:
    """Return the timestamp from the header line with `label`, or null if it is missing or invalid."""
    return expr(
        _record_time_sql(
            f"regexp_substr({content}, r'{_LINE_START}(?=.{{60}}{label}) *+{_TIMESTAMP_PATTERN}')"
        )
    )


def _satellite_count_sql(line: str) -> str:
    field = f"substr({line}, if(startswith({line}, '>'), 33, 30), 3)"
    return rf"try_cast(regexp_extract({field}, r'^(?=[ \d]{{3}}) *\d+ *$', 0) AS INT)"


def extract_satellite_counts(content: str) -> Column:
    """Extract the satellite count declared by each observation record, skipping malformed values."""
    lines = (
        f"regexp_extract_all({content}, r'{_build_record_pattern('observation')}.*', 0)"
    )
    return expr(
        f"array_compact(transform({lines}, line -> {_satellite_count_sql('line')}))"
    )


def observation_records(content: str) -> Column:
    """Parse observation records into (timestamp, line_no, line, body), where `body` holds the satellite lines."""
    pattern = f"r'^(?:{_RECORD_PREFIX_PATTERNS['observation']})'"
    record = f"""named_struct(
        'timestamp', {_record_time_sql(f"regexp_extract(line, {pattern}, 0)")},
        'line_no', place + 1,
        'line', line,
        'body', slice(lines, place + 2, coalesce({_satellite_count_sql("line")}, 0)))"""
    records = (
        f"transform(lines, (line, place) -> if(line RLIKE {pattern}, {record}, NULL))"
    )
    return expr(let("lines", rf"split({content}, '\n')", f"array_compact({records})"))


def parse_observed_range(epoch_line: str, entry: str, entry_index: str) -> Column:
    """Parse (satellite, range_m) from the entry at zero-based `entry_index` in an observation record's body.

    The range is null if its field is truncated or not numeric.
    """
    is_rinex3 = f"startswith({epoch_line}, '>')"
    satellite = f"if({is_rinex3}, left({entry}, 3), substr({epoch_line}, 33 + 3 * {entry_index}, 3))"
    field = f"substr({entry}, if({is_rinex3}, 4, 1), 14)"
    range_m = rf"if(len({field}) = 14 AND NOT endswith({field}, '\r'), {_parse_decimal_sql(field)}, NULL)"
    return expr(f"named_struct('satellite', {satellite}, 'range_m', {range_m})")


def split_orbit_blocks(content: str) -> Column:
    """Split the text before every orbit record, so each block holds the orbit lines of one epoch."""
    return split(content, f"{_LINE_START}(?={_RECORD_PREFIX_PATTERNS['orbit']})")


def parse_orbit_states(block: str) -> Column:
    """Parse orbit lines into (satellite, x_km, y_km, z_km, clock_us). Unknown clock errors become null."""
    lines = rf"regexp_extract_all({block}, r'{_LINE_START}P.{{3}}(?: +{DECIMAL}){{4}}(?!\S)', 0)"
    x, y, z, clock = (f"double(numbers[{index}])" for index in range(4))
    state = f"""named_struct('satellite', substr(line, 2, 3), 'x_km', {x}, 'y_km', {y}, 'z_km', {z},
        'clock_us', if({clock} < {UNKNOWN_CLOCK_US}, {clock}, NULL))"""
    parsed = let("numbers", "array_remove(split(substr(line, 5), ' '), '')", state)
    return expr(f"transform({lines}, line -> {parsed})")
