"""Naming rules for files, stations, results and a job's local copies."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    expr,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    substring,
    substring_index,
    when,
)

# Fixed parts of names, which existing catalogs, profiles and results rely on.
CATALOG_ROOT = "/tmp/gnss/"
JOB_FOLDER = "xx/"
ARCHIVE_SUFFIX = ".Z"
PROFILE_SUFFIX = ".conf"
OUTPUT_SUFFIX = ".pos"
EXTENSION_LENGTH = 4
STATION_CODE_LENGTH = 4


def _drop_last(text: Column | str, num_chars: Column | int) -> Column:
    return left(text, length(text) - num_chars)


def _after_last(text: Column | str, separator: str) -> Column:
    return substring_index(text, separator, -1)


def _before_last(text: Column | str, separator: str) -> Column:
    """Return the text before the last separator, or null if there is no separator."""
    suffix_length = length(_after_last(text, separator)) + len(separator)
    return when(contains(text, lit(separator)), _drop_last(text, suffix_length))


def base_name(path: Column | str) -> Column:
    """Return the path component after the last slash."""
    return _after_last(path, "/")


def unpacked_name(
    path: Column | str, suffixes: Sequence[str] = (ARCHIVE_SUFFIX,)
) -> Column:
    """Return the decompressed file name: the base name with one trailing archive suffix removed."""
    return regexp_replace(
        base_name(path), rf"(?:{'|'.join(map(re.escape, suffixes))})\z", ""
    )


def stem(name: Column | str) -> Column:
    """Strip the last four characters (e.g. `.24o`) from a file name. Shorter names become empty."""
    return _drop_last(name, EXTENSION_LENGTH)


def station_of(name: Column | str) -> Column:
    """Extract the leading station code from a file or result name, in lower case."""
    return lower(substring(name, 1, STATION_CODE_LENGTH))


def catalog_path(root: str = CATALOG_ROOT) -> Column:
    """Build a file's storage path from the `name`, `time_start` and `time_end` columns.

    The time span is inserted before the extension, so files with the same name but different spans don't collide.
    The path is null if the name has no dot or either timestamp is null.
    """
    span = expr("concat('_', time_start, '_', time_end, '.')")
    return concat(lit(root), _before_last("name", "."), span, _after_last("name", "."))


def local_name(path: Column | str) -> Column:
    """Return the relative path of a stored file in a job's working directory."""
    return concat(lit(JOB_FOLDER), base_name(path))


def result_name(name: Column | str, config: Column | str) -> Column:
    """Build the name under which the positions for an observation file and profile are stored."""
    return concat(stem(name), lit("_"), config)


def output_name(name: Column | str, config: Column | str) -> Column:
    """Build the path of the solver's position output file for a job."""
    output_stem = _drop_last(result_name(name, config), len(PROFILE_SUFFIX))
    return concat(lit(JOB_FOLDER), output_stem, lit(OUTPUT_SUFFIX))


def result_name_from_output(path: Column | str) -> Column:
    """Derive the result name from a path built by `output_name`."""
    return concat(_drop_last(base_name(path), len(OUTPUT_SUFFIX)), lit(PROFILE_SUFFIX))


def profile_of(result: Column | str) -> Column:
    """Return the profile part of a result name, or the whole name if it has no underscore."""
    return _after_last(result, "_")


def stem_of(result: Column | str) -> Column:
    """Return the observation file stem from a result name, or null if the name has no underscore."""
    return _before_last(result, "_")
