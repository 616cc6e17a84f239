"""Expected results that need more than SQL, computed independently of the library's implementation."""

import re
import subprocess
from collections.abc import Iterator
from pathlib import Path

from orbitloom.queries.ingest_sql import DETECT_COVERAGE, NEW_CATALOG_ROWS
from tests import samples
from tests.support import read_rows, table_to_rows, run_sql, write_dataset

# Inserted into extensions like `.sp3` in an archive's path, so the SQL for plain files does not match them.
_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"
_PRODUCT_EXTENSION_DOT = re.compile(r"\.(?=sp3|SP3|clk|CLK)")

ARCHIVE_ID_OFFSET = 10**9


def decompress_with_system_gzip(compressed: bytes | None) -> bytes | None:
    """Decompress an archive with the system `gzip`, returning None if it fails."""
    result = subprocess.run(
        ["gzip", "-dc"], input=compressed or b"", capture_output=True, check=False
    )
    return result.stdout if result.returncode == 0 else None


def build_decompressed_dataset(
    data_dir: str, scratch_dir: Path, with_plain_files: bool = True
) -> str:
    """Write a dataset with the readable archives added as plain files, their ids offset by `ARCHIVE_ID_OFFSET`."""
    files = read_rows(data_dir, "incoming_files") if with_plain_files else []
    for archive_id, path, arrived_at, compressed in read_rows(
        data_dir, "incoming_archives"
    ):
        if (data := decompress_with_system_gzip(compressed)) is not None:
            masked_path = _PRODUCT_EXTENSION_DOT.sub(
                f".{_ZERO_WIDTH_SPACE}", path.removesuffix(".Z")
            )
            files.append(
                (
                    ARCHIVE_ID_OFFSET + archive_id,
                    masked_path,
                    arrived_at,
                    data.decode(errors="replace"),
                )
            )
    return write_dataset(scratch_dir, incoming_files=files)


def rows_added_by_ingest(
    data_dir: str, scratch_dir: Path, with_plain_files: bool = True
) -> set[tuple]:
    """Return the new catalog rows expected from ingesting a dataset's archives and, by default, its plain files."""
    candidate_rows = table_to_rows(
        run_sql(
            NEW_CATALOG_ROWS,
            build_decompressed_dataset(data_dir, scratch_dir, with_plain_files),
        )
    )
    incoming_keys = {
        (name.replace(_ZERO_WIDTH_SPACE, ""), file_type, start, end)
        for name, file_type, _, start, end in candidate_rows
    }
    existing_keys = {
        (name, file_type, start, end)
        for name, file_type, _, start, end in read_rows(data_dir, "gnss_files")
    }
    return {samples.catalog_row(*key) for key in incoming_keys - existing_keys}


def receipts(data_dir: str, scratch_dir: Path) -> Iterator[tuple]:
    """Yield the expected ingest receipt for each delivery in a dataset, processing them sequentially."""
    coverage = {
        row[0]: row[1:]
        for row in table_to_rows(
            run_sql(DETECT_COVERAGE, build_decompressed_dataset(data_dir, scratch_dir))
        )
    }
    catalog_by_path_desc = sorted(
        read_rows(data_dir, "gnss_files"), key=lambda row: row[2], reverse=True
    )
    existing_paths = {
        (name, file_type, *span): path
        for name, file_type, path, *span in catalog_by_path_desc
    }
    registered_keys = set()
    for source, table, id_offset in (
        ("file", "incoming_files", 0),
        ("archive", "incoming_archives", ARCHIVE_ID_OFFSET),
    ):
        for delivery_id, source_path, *_ in sorted(read_rows(data_dir, table)):
            name = source_path.rpartition("/")[2].removesuffix(
                ".Z" if id_offset else ""
            )
            key = name, *coverage.get(delivery_id + id_offset, (None, None, None))
            rejections = {
                "unreadable": delivery_id + id_offset not in coverage,
                "unrecognised": key[1] is None,
                "out_of_range": not all(
                    -(2**31) <= (time or 0) < 2**31 for time in key[2:]
                ),
                "present": key in existing_paths,
                "no_extension": "." not in name,
                "repeat": key in registered_keys,
            }
            outcome = next(
                (reason for reason, applies in rejections.items() if applies),
                "registered",
            )
            path = existing_paths.get(key)
            if outcome in ("repeat", "registered"):
                registered_keys.add(key)
                path = samples.catalog_row(*key)[2]
            yield source, delivery_id, source_path, name, outcome, path
