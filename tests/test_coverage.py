"""Tests for detecting a file's type and time span from its content."""

import calendar
from datetime import datetime
from itertools import product

import pytest

from orbitloom.analytics.deliveries import (
    get_navigation_section_spans,
    compute_observation_file_quality,
)
from orbitloom.operators.coverage import detect_coverage
from orbitloom.schemas import INCOMING_FILES_SCHEMA
from tests import samples
from tests.samples import DAY, HOUR, MIDNIGHT
from tests.support import assert_rows, create_df, table_to_rows

SPAN = (MIDNIGHT, MIDNIGHT + DAY - 30)
OTHER_SPAN = (MIDNIGHT + HOUR, MIDNIGHT + 2 * HOUR)
NO_COVERAGE = (None, None, None)
ALL_PRODUCTS_TEXT = (
    samples.orbits(*SPAN) + samples.clocks(*OTHER_SPAN) + samples.maps(MIDNIGHT)
)

# Synthetic files: path, content and the expected (type, start, end).
CASES = {
    "observations": ("a.24o", samples.observations(*SPAN), ("obs", *SPAN)),
    "old observations": (
        "a.24o",
        samples.observations(*SPAN, old_layout=True),
        ("obs", *SPAN),
    ),
    "broadcast by week and toe": ("a.24n", samples.broadcast(*SPAN), ("rinex", *SPAN)),
    "old broadcast": (
        "a.24n",
        samples.broadcast(*SPAN, old_layout=True),
        ("rinex", *SPAN),
    ),
    "maps": ("a.24i", samples.maps(*SPAN), ("ionex", *SPAN)),
    "clocks": ("a.txt", samples.clocks(*SPAN), ("clk", *SPAN)),
    "orbits": ("a.txt", samples.orbits(*SPAN), ("sp3", *SPAN)),
    "file order, not time order": (
        "a",
        samples.observations(OTHER_SPAN[1], *SPAN, OTHER_SPAN[0]),
        ("obs", *OTHER_SPAN[::-1]),
    ),
    "glonass first": (
        "a",
        samples.navigation("S23", *OTHER_SPAN) + samples.navigation("R01", *SPAN),
        ("rinex", *SPAN),
    ),
    "sbas before broadcast": (
        "a",
        samples.broadcast(*OTHER_SPAN) + samples.navigation("S23", *SPAN),
        ("rinex", *SPAN),
    ),
    "broadcast before observations": (
        "a",
        samples.observations(*OTHER_SPAN) + samples.broadcast(*SPAN),
        ("rinex", *SPAN),
    ),
    "observations before products": (
        "a",
        ALL_PRODUCTS_TEXT + samples.observations(*SPAN),
        ("obs", *SPAN),
    ),
    "maps before clocks and orbits": (
        "a.Sp3",
        ALL_PRODUCTS_TEXT,
        ("ionex", MIDNIGHT, MIDNIGHT),
    ),
    "orbit mark in a folder": ("/x.clk/y.SP3/a.txt", ALL_PRODUCTS_TEXT, ("sp3", *SPAN)),
    "clock mark": ("a.clk_30s", ALL_PRODUCTS_TEXT, ("clk", *OTHER_SPAN)),
    "mark without its records": (
        "/with.sp3/a.24o",
        samples.observations(*SPAN),
        NO_COVERAGE,
    ),
    "crlf": ("a", samples.broadcast(*SPAN).replace("\n", "\r\n"), ("rinex", *SPAN)),
    "cr alone ends no line": ("a", "x\r" + samples.orbits(MIDNIGHT), NO_COVERAGE),
    "broadcast cut before its week": (
        "a",
        samples.broadcast(*SPAN, OTHER_SPAN[0])[:-130],
        ("rinex", *SPAN),
    ),
    "fraction dropped": (
        "a",
        "> 2024 03 08 00 00  0.9999999  0  0",
        ("obs", MIDNIGHT, MIDNIGHT),
    ),
    "last century": (
        "a",
        samples.observations(315_964_800, old_layout=True),
        ("obs", 315_964_800, 315_964_800),
    ),
    "beyond 32 bits": (
        "a",
        samples.observations(2**31, old_layout=True),
        ("obs", 2**31, 2**31),
    ),
    "header times don't count": (
        "a",
        samples.observation_header("A", "B", (0, 0, 0), MIDNIGHT),
        NO_COVERAGE,
    ),
    "foreign": ("a", "<html>not found</html>", NO_COVERAGE),
    "empty": ("a", "", NO_COVERAGE),
    "null": ("a", None, NO_COVERAGE),
    "far from the end": (
        "a",
        samples.observations(*SPAN) + "comment\n" * 5_000,
        ("obs", *SPAN),
    ),
    "after a huge line": (
        "a",
        " " * 500_000 + "1" * 500_000 + "\n" + samples.orbits(*SPAN),
        ("sp3", *SPAN),
    ),
}


def _files(spark, *texts):
    return create_df(
        spark,
        samples.deliveries(("a.24o", text) for text in texts),
        INCOMING_FILES_SCHEMA,
    )


@pytest.fixture(scope="module")
def detected(spark):
    files_df = create_df(
        spark,
        samples.deliveries((path, text) for path, text, _ in CASES.values()),
        INCOMING_FILES_SCHEMA,
    )
    return {
        case: row[1:]
        for case, row in zip(
            CASES, sorted(table_to_rows(detect_coverage(files_df))), strict=True
        )
    }


@pytest.mark.parametrize("case", CASES)
def test_detects_type_and_span(detected, case):
    assert detected[case] == CASES[case][2]


def test_accepts_valid_timestamps_and_rejects_invalid_ones(spark):
    dates = product(
        [0, 1, 1900, 1969, 2000, 2023, 2024, 2100, 9999],
        range(14),
        [0, 1, 9, 28, 29, 30, 31, 32],
    )
    times = product([0, 9, 23, 24], [0, 59, 60], [0, 59, 60, 100])
    timestamps = [
        *((*date, 0, 0, 0) for date in dates),
        *((2024, 3, 8, *time) for time in times),
    ]

    def to_unix_seconds(timestamp):
        try:
            return calendar.timegm(datetime(*timestamp).timetuple())
        except ValueError:
            return None

    files_df = _files(
        spark,
        *(
            "*  {:04} {} {:02} {:2} {} {}.0".format(*timestamp)
            for timestamp in timestamps
        ),
    )
    assert_rows(
        detect_coverage(files_df).select("delivery_id", "time_start"),
        enumerate(map(to_unix_seconds, timestamps), start=1),
    )


def test_each_navigation_section_has_its_own_span(spark):
    text = (
        samples.broadcast(*SPAN)
        + samples.broadcast(OTHER_SPAN[0], satellite="E11")
        + samples.navigation("S23", *OTHER_SPAN)
    )
    expected = [
        (1, "sbas", 2, 1, *OTHER_SPAN, True),
        (1, "broadcast", 3, 2, MIDNIGHT, OTHER_SPAN[0], False),
    ]
    assert_rows(
        get_navigation_section_spans(_files(spark, text, samples.observations(*SPAN))),
        expected,
    )


def test_observation_quality_uses_smallest_modal_interval(spark):
    out_of_order_text = samples.observations(
        *(MIDNIGHT + second for second in (0, 60, 30, 30, 120, 180, 190, 1000))
    )
    expected = [(1, 8, 7, 1, 30, 810, 3, 2.0), (2, 1, 1, 0, None, None, 0, None)]
    assert_rows(
        compute_observation_file_quality(
            _files(spark, out_of_order_text, "> 2024 03 08 00 00  0.0000000  0 1")
        ),
        expected,
    )
