"""Detect a file's type and time span from its text content, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, when

from orbitloom.functions import records

NAVIGATION_SECTIONS = ("glonass", "sbas", "broadcast")

# Catalog file type for each record kind, in order of precedence.
FILE_TYPE_BY_KIND = {
    **dict.fromkeys(NAVIGATION_SECTIONS, "rinex"),
    "observation": "obs",
    "map": "ionex",
    "clock": "clk",
    "orbit": "sp3",
}

# A match anywhere in the path restricts detection to one record kind. The first matching pattern applies.
PATH_PATTERNS = {"orbit": r"\.sp3|\.SP3", "clock": r"\.clk|\.CLK"}


def with_coverage(files: DataFrame, path: Column | None = None) -> DataFrame:
    """Add `type`, `time_start` and `time_end` parsed from the text `content`; null if it has no records.

    The times come from the first and last record in file order, so an unsorted file can end before it
    starts. `path` (default: the `source_path` column) may restrict the record kinds; a null path doesn't.
    """
    path = col("source_path") if path is None else path
    spans_by_kind = {
        kind: records.extract_time_span("content", kind, file_type)
        for kind, file_type in FILE_TYPE_BY_KIND.items()
    }
    # Observation files make up most of the data, and a single scan rules out all three sections for them.
    navigation = when(
        records.may_contain_records("content", *NAVIGATION_SECTIONS),
        coalesce(*(spans_by_kind[kind] for kind in NAVIGATION_SECTIONS)),
    )
    coverage = coalesce(
        navigation,
        *(
            span
            for kind, span in spans_by_kind.items()
            if kind not in NAVIGATION_SECTIONS
        )
    )
    for kind, pattern in reversed(PATH_PATTERNS.items()):
        coverage = when(path.rlike(pattern), spans_by_kind[kind]).otherwise(coverage)
    # A generator evaluates the search once per file, however often downstream steps use its three columns.
    return files.select("*", inline(array(coverage)))


def detect_coverage(files: DataFrame) -> DataFrame:
    """Return the type and time span of each delivery."""
    return with_coverage(files).select("delivery_id", "type", "time_start", "time_end")
