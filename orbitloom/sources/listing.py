"""List and read files as DataFrames. Both run on the executors, so the listing is never collected to the driver.

Spark's built-in file sources skip empty files and names that start with `_` or `.`, and fail on names with `:` or
unbalanced brackets. Delivered files can have arbitrary names, so this module uses Arrow file systems instead.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from orbitloom.operators.skew import repartition_across_cores
from orbitloom.schemas import BINARY, BOOLEAN, LONG, STRING, TIMESTAMP, build_schema
from orbitloom.sources.datasets import local_table
from orbitloom.sources.files import open_location
from orbitloom.sources.folders import Folder
from orbitloom.sources.scratch import Steps

log = logging.getLogger(__name__)

# `length` is null for entries known to be unreadable.
LISTED_FILES_SCHEMA = build_schema(path=STRING, modified_at=TIMESTAMP, length=LONG)

# Traversal state: `argument` is the original input path. Folders are yet to be listed, filtered by `pattern` if set.
_ENTRY_SCHEMA = build_schema(
    LISTED_FILES_SCHEMA, argument=STRING, is_folder=BOOLEAN, pattern=STRING
)
_ENTRY_ARROW_SCHEMA = to_arrow_schema(_ENTRY_SCHEMA)

_FIRST_GLOB_SEGMENT = re.compile(r"/(?=[^/]*[*?\[{])")
_BRACE_PATTERN = re.compile(r"\{([^{}]*,[^{}]*)\}")

_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 32 << 20
_BYTES_PER_TASK = 128 << 20
# Maximum size of a single binary value in Spark.
_MAX_FILE_BYTES = 2**31 - 1024


def _qualify_path(spark: SparkSession, path: str) -> str:
    if re.match(r"\w+:/", path):
        return path
    return f"{Folder(spark, '/' if path.startswith('/') else '.').uri.removesuffix('/')}/{path.removeprefix('/')}"


def _expand_braces(pattern: str) -> set[str]:
    """Expand the `{a,b}` alternatives in a glob into a set of patterns."""
    if not (match := _BRACE_PATTERN.search(pattern)):
        return {pattern}
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    return set().union(
        *(_expand_braces(prefix + option + suffix) for option in match[1].split(","))
    )


def _entry_to_dict(uri: str, file_info: fs.FileInfo) -> dict:
    is_folder = file_info.type == fs.FileType.Directory
    return {
        "path": uri,
        "modified_at": file_info.mtime,
        "length": file_info.size,
        "is_folder": is_folder,
    }


def _list_children(uri: str, pattern: str | None) -> Iterator[dict]:
    filesystem, path = open_location(uri)
    name_pattern, _, remaining_pattern = (pattern or "*").partition("/")
    for file_info in filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True)
    ):
        try:
            name = file_info.base_name
        except UnicodeDecodeError as error:
            name = error.object.decode(errors="replace")
        entry = _entry_to_dict(f"{uri.removesuffix('/')}/{name}", file_info)
        if (name == name_pattern or fnmatchcase(name, name_pattern)) and (
            entry["is_folder"] or not remaining_pattern
        ):
            yield entry | {"pattern": remaining_pattern}


def _resolve_path_or_glob(uri: str) -> Iterator[dict]:
    """Yield the entries for a URI, treating it as a literal path if it exists and as a glob otherwise."""
    filesystem, path = open_location(uri)
    file_info = filesystem.get_file_info(path)
    if file_info.type == fs.FileType.Directory:
        yield from _list_children(uri, None)
    elif file_info.type != fs.FileType.NotFound:
        yield _entry_to_dict(uri, file_info)
    elif glob_start := _FIRST_GLOB_SEGMENT.search(uri):
        for pattern in _expand_braces(uri[glob_start.end() :]):
            yield from _list_children(uri[: glob_start.end()], pattern)


def _list_entries(row: dict) -> Iterator[dict]:
    try:
        entries = list(
            _list_children(row["path"], row["pattern"])
            if row["is_folder"]
            else _resolve_path_or_glob(row["path"])
        )
    except (PermissionError, NotADirectoryError):
        entries = [{"path": row["path"], "is_folder": False}]
    return (entry | {"argument": row["argument"]} for entry in entries)


def _list_entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in _list_entries(row)
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _ENTRY_ARROW_SCHEMA)


def list_files(paths: Sequence[str], steps: Steps) -> DataFrame:
    """Recursively list the distinct files at `paths` as `LISTED_FILES_SCHEMA` rows.

    Folders at the same depth are listed in parallel. A path that doesn't exist is treated as a glob supporting
    `*`, `?`, `[...]` and `{a,b}`, and a warning is logged if it matches no files. A folder that can't be listed
    due to permissions is returned as an unreadable file.
    """
    spark = steps.spark
    roots = local_table(
        spark,
        ((_qualify_path(spark, path), None, None, path, False, None) for path in paths),
        _ENTRY_SCHEMA,
    )
    levels, pending = [], roots
    while not levels or not pending.isEmpty():
        levels.append(
            steps.materialise(
                repartition_across_cores(pending).mapInArrow(
                    _list_entry_batches, _ENTRY_SCHEMA
                )
            )
        )
        pending = levels[-1].where("is_folder")
    files = reduce(DataFrame.union, levels).where("NOT is_folder")
    for path in sorted(
        set(paths)
        - {row.argument for row in files.select("argument").distinct().collect()}
    ):
        log.warning("no file matches %s", path)
    return files.select(LISTED_FILES_SCHEMA.names).distinct()


def _read_content(uri: str, length: int | None) -> bytes | None:
    if length is None or length > _MAX_FILE_BYTES:
        return None
    filesystem, path = open_location(uri)
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except OSError:
        return None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, row in enumerate(
            batch.select(["path", "length"]).to_pylist(), start=1
        ):
            contents.append(_read_content(row["path"], row["length"]))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or rows_read == batch.num_rows:
                yield batch[rows_read - len(contents) : rows_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def read_files(listing: DataFrame) -> DataFrame:
    """Add a binary `content` column to a file listing. It is null for unreadable files and files of 2 GB or more."""
    total_bytes = listing.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        listing.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    repartitioned = listing.select(LISTED_FILES_SCHEMA.names).repartition(
        num_partitions, "path"
    )
    return repartitioned.mapInArrow(
        _read, build_schema(LISTED_FILES_SCHEMA, content=BINARY)
    )
