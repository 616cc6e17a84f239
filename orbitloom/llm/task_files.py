"""Helpers for reading and writing files on shared storage directly from Spark tasks.

Each task attempt writes to unique file names and returns them as rows, which Spark stores as a manifest table.
Readers only open files listed in the manifest, so output from failed or duplicate attempts is never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import pyarrow as pa

from orbitloom.sources.files import open_location


@contextmanager
def new_file(
    folder_uri: str, suffix: str, prefix: str = ""
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield a unique file name and an output stream. Data goes to a temporary file that is renamed on success."""
    filesystem, folder = open_location(folder_uri)
    name = f"{prefix}{uuid.uuid4().hex}{suffix}"
    temp_path = f"{folder}/_{name}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield name, stream
    filesystem.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = open_location(uri)
    return filesystem.open_input_file(path)


def split_by_bytes(
    rows: Iterable[tuple[bytes, ...]], target_bytes: int
) -> Iterator[Iterator[tuple[bytes, ...]]]:
    """Lazily split rows into chunks that end on reaching `target_bytes`. Exhaust each chunk before the next."""
    rows = iter(rows)

    def iter_chunk(first_row: tuple[bytes, ...]) -> Iterator[tuple[bytes, ...]]:
        size = 0
        for row in chain([first_row], rows):
            yield row
            size += sum(map(len, row))
            if size >= target_bytes:
                return

    return map(iter_chunk, rows)
