"""Folder operations on shared storage, using the same Hadoop file systems as Spark."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """Driver-side handle to list, populate and publish a folder. Row data is only read and written by Spark."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.location.rstrip('/')}/{name}")

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def _system(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and host, which resolves identically on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this location."""
        return self._system.exists(self._path)

    def contents(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def create(self) -> "Folder":
        """Create the folder and its parents if they don't exist."""
        self._system.mkdirs(self._path)
        return self

    def numbered(self, key: str) -> list[int]:
        """Return the integer values of partition-style subfolders such as `key=7`, in ascending order."""
        entries = self._system.listStatus(self._path) if self.exists() else ()
        name_parts = (entry.getPath().getName().partition("=") for entry in entries)
        return sorted(
            int(value) for entry_key, _, value in name_parts if entry_key == key
        )

    def move_to(self, target: "Folder") -> None:
        """Rename the folder. Raise OSError if the target already exists or the rename fails."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not publish {self.location} as {target.location}")

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging folder, and rename it to `name` if the block succeeds.

        Spark ignores names that start with an underscore, so the new folder becomes visible atomically.
        """
        staging = self / f"_draft-{uuid.uuid4().hex}"
        yield staging
        staging.move_to(self / name)

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON sidecar file to this folder."""
        with closing(self._system.create((self / name)._path, False)) as stream:
            stream.write(json.dumps(value).encode())

    def read_json(self, name: str) -> Any:
        """Read a JSON sidecar file written by `write_json`."""
        with closing(self._system.open((self / name)._path)) as stream:
            return json.loads(stream.readAllBytes())
