"""Write rows as whole files to shared storage, and download them in tasks. File content stays on the executors."""

import errno
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from orbitloom.sources.folders import Folder

# Maximum file name length on HDFS and POSIX file systems.
MAX_NAME_BYTES = 255

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def is_valid_file_name(file_name: Column) -> Column:
    """Return a predicate that checks whether the value can be used as a file name."""
    return (
        (octet_length(file_name) <= MAX_NAME_BYTES)
        & ~file_name.contains("\0")
        & ~file_name.isin("", ".", "..")
    )


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    match = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL)
    if not match:
        raise ValueError(f"{uri!r} is no absolute location")
    scheme, host, path = match.groups(default="")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )


def download_file(uri: str, local_path: Path) -> None:
    """Copy a file from shared storage to the worker. Intended to run inside a task."""
    filesystem, path = open_location(uri)
    if not filesystem.get_file_info(path).is_file:
        raise FileNotFoundError(errno.ENOENT, "no such file", uri)
    with filesystem.open_input_stream(
        path, compression=None
    ) as source, local_path.open("wb") as destination:
        shutil.copyfileobj(source, destination)


def _write_batches(
    folder_uri: str, drafts_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = open_location(folder_uri)
    staging_path = f"{open_location(drafts_uri)[1]}/{uuid.uuid4().hex}"
    for batch in batches:
        for name, data in zip(
            batch["file_name"].to_pylist(), batch["data"], strict=True
        ):
            target_path = f"{folder}/{name}"
            if filesystem.get_file_info(target_path).is_file:
                continue
            if not data.is_valid:
                raise ValueError(
                    f"there is no content for {name}; was its source removed during the run?"
                )
            if "/" in name:
                filesystem.create_dir(posixpath.dirname(target_path))
            with filesystem.open_output_stream(
                staging_path, compression=None
            ) as stream:
                stream.write(data.as_buffer())
            filesystem.move(staging_path, target_path)
        yield batch.select(["file_name"])


def write_files(files: DataFrame, folder: Folder) -> None:
    """Write each row's `data` to `folder` under its `file_name`, skipping existing files.

    Each file is staged in a sibling folder and then renamed, so writes are atomic. Task retries
    are idempotent because they skip files that were already written.
    """
    staging = Folder(folder.spark, f"{folder.uri}.drafts")
    write_batches = partial(_write_batches, folder.create().uri, staging.create().uri)
    written = files.select("file_name", "data").mapInArrow(
        write_batches, "file_name STRING"
    )
    written.write.format("noop").mode("append").save()
