"""Files pending ingestion, read from tables or directly from storage."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, timestamp_seconds, unix_seconds

from orbitloom.functions.names import ARCHIVE_SUFFIX
from orbitloom.functions.times import DAY, to_period_index
from orbitloom.schemas import INCOMING_ARCHIVES_SCHEMA, INCOMING_FILES_SCHEMA
from orbitloom.sources.archives import unpack
from orbitloom.sources.listing import list_files, read_files
from orbitloom.sources.scratch import Steps


@dataclass(frozen=True)
class Deliveries:
    """Uncompressed `files`, compressed `archives`, and the `suffixes` stripped from archive names on decompression."""

    files: DataFrame
    archives: DataFrame | None = None
    suffixes: Sequence[str] = (ARCHIVE_SUFFIX,)

    @classmethod
    def from_listing(cls, listing: DataFrame) -> "Deliveries":
        """Load a `list_files` result. `.Z` and `.gz` files are archives; other files get a `readable` flag."""
        suffixes = (ARCHIVE_SUFFIX, ".gz")
        is_archive = reduce(or_, map(col("path").endswith, suffixes))
        metadata = ("xxhash64(path)", "path", "modified_at")
        files = read_files(listing.filter(~is_archive)).selectExpr(
            *metadata, "string(content)", "content IS NOT NULL"
        )
        archives = read_files(listing.filter(is_archive)).selectExpr(
            *metadata, "content"
        )
        return cls(
            files.toDF(*INCOMING_FILES_SCHEMA.names, "readable"),
            archives.toDF(*INCOMING_ARCHIVES_SCHEMA.names),
            suffixes,
        )

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: Sequence[str]) -> "Deliveries":
        """Load deliveries from file paths, glob patterns or folders."""
        return cls.from_listing(list_files(paths, Steps(spark)))

    def unpacked(self) -> DataFrame | None:
        """Decompress the archives with `archives.unpack`. Return None if there is no archives DataFrame."""
        return None if self.archives is None else unpack(self.archives, self.suffixes)


def split_by_arrival_day(files: DataFrame) -> Iterator[tuple[int, Deliveries]]:
    """Split uncompressed files by arrival day, yielding (days since 1970-01-01, deliveries), oldest first."""
    days = files.agg(
        collect_set(to_period_index(unix_seconds("arrived_at"), DAY))
    ).first()[0]
    for day in sorted(days):
        # Unlike a filter on the derived day, a range predicate is pushed down and skips other days' row groups.
        start, end = (
            timestamp_seconds(lit(epoch_day * DAY)) for epoch_day in (day, day + 1)
        )
        yield day, Deliveries(
            files.filter((files.arrived_at >= start) & (files.arrived_at < end))
        )
