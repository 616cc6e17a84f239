"""Append-only and versioned tables on plain Parquet or ORC folders, with idempotent writes for safe job restarts.

Both write to a hidden staging folder, commit it with a single rename, and skip batch IDs that are already
committed. They require a single writer at a time and storage with atomic folder renames.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from orbitloom.schemas import LONG, build_schema
from orbitloom.sources.datasets import empty_table, table_writer
from orbitloom.sources.folders import Folder

_VERSION_MANIFEST = "_version.json"


class BatchTable:
    """An append-only table with one `batch=N` subfolder per write. Any Spark reader can read its folder."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.file_format = file_format
        self.partition_by = partition_by

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches."""
        return self.folder.numbered("batch")

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append `df` as the given batch, unless it is already committed. Defaults to the next batch ID."""
        if batch is None:
            batch = max(self.batches(), default=-1) + 1
        if not (self.folder / f"batch={batch}").exists():
            with self.folder.publishing(f"batch={batch}") as staging:
                writer = table_writer(df.select(self.schema.names))
                writer.save(
                    staging.location, self.file_format, partitionBy=self.partition_by
                )

    def read_with_batch(self) -> DataFrame:
        """Read all rows, including their batch ID in the `batch` column."""
        schema = build_schema(self.schema, batch=LONG)
        if not self.folder.exists():
            return empty_table(self.folder.spark, schema)
        return self.folder.spark.read.load(
            self.folder.location, self.file_format, schema
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than `before`."""
        df = self.read_with_batch()
        return (df if before is None else df.filter(f"batch < {before}")).select(
            self.schema.names
        )


def _build_glob_patterns(
    included: set[str], excluded: set[str], prefix: str = ""
) -> Iterator[str]:
    """Yield a compact set of globs matching `prefix` plus every `included` suffix, but no `excluded` suffix."""
    if not excluded:
        yield f"{prefix}*"
        return
    if "" in included:
        yield prefix
    for char in sorted({suffix[0] for suffix in included if suffix}):
        tails = (
            {suffix[1:] for suffix in suffixes if suffix[:1] == char}
            for suffixes in (included, excluded)
        )
        yield from _build_glob_patterns(*tails, prefix + char)


class VersionedTable:
    """A partitioned copy-on-write table.

    Each write stores only the changed partitions in a new `version=N` subfolder, along with a manifest
    that maps each current partition to its version. Existing files are never modified, so readers keep
    a consistent snapshot and a failed write leaves the table unchanged.

    `partition` is an integer column expression, such as a day or week, whose cardinality is low enough
    to list its values. If omitted, the table has a single partition.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition: Column | None = None,
        file_format: str = "parquet",
    ):
        self.folder = folder
        self.schema = schema
        self.partition = lit(0) if partition is None else partition
        self.file_format = file_format
        self._is_partitioned = partition is not None
        self._seen = max(folder.numbered("version"), default=-1)

    def version(self) -> int:
        """Return the latest version number, or -1 before the first write."""
        while (self.folder / f"version={self._seen + 1}").exists():
            self._seen += 1
        return self._seen

    def _note(self, version: int) -> dict:
        """Read a version's manifest: `batch` (last streaming batch ID) and `holders` (partition-version pairs)."""
        if version < 0:
            return {"batch": -1, "holders": []}
        return (self.folder / f"version={version}").read_json(_VERSION_MANIFEST)

    def _holders(self) -> dict[int, int]:
        return dict(self._note(self.version())["holders"])

    def partitions(self) -> dict[int, str]:
        """Return the location of each current partition."""
        return {
            part: f"{self.folder.uri}/version={version}/part={part}"
            for part, version in self._holders().items()
        }

    def changed_partitions(self) -> set[int]:
        """Return the partitions written more recently than the oldest current partition."""
        part_versions = self._holders()
        oldest_version = min(part_versions.values(), default=0)
        return {
            part for part, version in part_versions.items() if version > oldest_version
        }

    def pattern(self) -> str | None:
        """Return a single glob matching all current partition folders, or None if there are none."""
        part_versions, patterns = self._holders(), []
        for version in sorted(set(part_versions.values())):
            current = {
                str(part)
                for part, part_version in part_versions.items()
                if part_version == version
            }
            replaced = (
                set(map(str, (self.folder / f"version={version}").numbered("part")))
                - current
            )
            patterns.append(
                f"{version}/part={{{','.join(_build_glob_patterns(current, replaced))}}}"
            )
        return (
            f"{self.folder.uri}/version={{{','.join(patterns)}}}" if patterns else None
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in `df`."""
        return df.agg(collect_set(self.partition)).first()[0]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to the given partitions."""
        locations = self.partitions()
        selected = (
            locations.keys()
            if partitions is None
            else locations.keys() & set(partitions)
        )
        if not selected:
            return empty_table(self.folder.spark, self.schema)
        return self.folder.spark.read.load(
            [locations[part] for part in selected], self.file_format, self.schema
        )

    def write(
        self,
        df: DataFrame,
        partitions: Iterable[int] | None = None,
        batch: int | None = None,
    ) -> None:
        """Atomically overwrite the given partitions, or by default the whole table, with `df`.

        This is a no-op if `batch` is a streaming batch ID that the table has already committed.
        """
        version = self.version() + 1
        manifest = self._note(version - 1)
        if batch is not None and batch <= manifest["batch"]:
            return
        replaced = set(dict(manifest["holders"]) if partitions is None else partitions)
        retained = {
            part: part_version
            for part, part_version in manifest["holders"]
            if part not in replaced
        }
        partitioned_df = df.select(self.schema.names).withColumn("part", self.partition)
        if self._is_partitioned:
            # Rebalance to write few files per partition and split large partitions across tasks.
            partitioned_df = partitioned_df.hint("rebalance", "part")
        with self.folder.publishing(f"version={version}") as staging:
            partitioned_df.write.save(
                staging.location, self.file_format, partitionBy="part"
            )
            written = dict.fromkeys(staging.numbered("part"), version)
            if conflicts := written.keys() & retained.keys():
                raise ValueError(
                    f"rows fall into partitions that are not being replaced: {sorted(conflicts)}"
                )
            last_batch = manifest["batch"] if batch is None else batch
            staging.write_json(
                _VERSION_MANIFEST,
                {"batch": last_batch, "holders": sorted((retained | written).items())},
            )
