"""Replay a dataset's stored tables through a streaming job in multiple micro-batches, regardless of file count."""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from orbitloom.sources.datasets import (
    DEFAULT_BATCH_BYTES,
    read_table,
    table_location,
    read_table_stream,
)
from orbitloom.sources.folders import Folder
from orbitloom.sources.scratch import Steps
from orbitloom.streaming.job import StreamJob


class Inbox:
    """Stages a partitioned copy of a table and moves one partition at a time into a streaming source folder.

    Rows are hash-partitioned on all columns, so each partition mixes early and late event times.
    """

    def __init__(self, table: DataFrame, num_partitions: int, root: Folder):
        self._schema = table.schema
        self._held = root / "held"
        self._watched = (root / "watched").create()
        partitioned_df = table.withColumn(
            "part", pmod(xxhash64(*table.columns), num_partitions)
        )
        partitioned_df.write.parquet(self._held.location, partitionBy="part")

    def stream(self) -> DataFrame:
        """Read the released partitions as a stream."""
        reader = self._watched.spark.readStream.schema(self._schema)
        return reader.parquet(self._watched.location, recursiveFileLookup=True)

    def release(self, part: int) -> None:
        """Move all files of one partition into the source folder at once."""
        staged_folder = self._held / f"part={part}"
        if staged_folder.exists():
            staged_folder.move_to(self._watched / str(part))


def _replay_in_batches(
    job: StreamJob, inboxes: Sequence[Inbox], batches_per_start: Sequence[int]
) -> None:
    for start, end in pairwise(accumulate(batches_per_start, initial=0)):
        query = job.start(*(inbox.stream() for inbox in inboxes))
        try:
            for part in range(start, end):
                for inbox in inboxes:
                    inbox.release(part)
                query.processAllAvailable()
        finally:
            query.stop()


def replay(
    job: StreamJob, data_dir: str, batches_per_start: Sequence[int] = (2, 1)
) -> DataFrame:
    """Stream all rows of a job's input tables through it and return its result.

    If every table has more files than the total batch count, the tables are streamed in place. Otherwise
    they are copied into partitions, since a single file would yield only one batch. The job then runs once
    per entry in `batches_per_start`, processing that many batches before stopping. Each restart resumes
    from the previous checkpoint.
    """
    spark = job.folder.spark
    num_batches = sum(batches_per_start)
    table_stats = {
        table: Folder(spark, table_location(data_dir, table)).contents()
        for table in job.streamed
    }
    if all(num_files > num_batches for num_files, _ in table_stats.values()):
        byte_limits = {
            table: min(size // num_batches + 1, DEFAULT_BATCH_BYTES)
            for table, (_, size) in table_stats.items()
        }
        streams = (
            read_table_stream(spark, data_dir, table, limit)
            for table, limit in byte_limits.items()
        )
        job.start(*streams, availableNow=True).awaitTermination()
    else:
        with Steps(spark) as steps:
            inboxes = [
                Inbox(read_table(spark, data_dir, table), num_batches, steps / table)
                for table in job.streamed
            ]
            _replay_in_batches(job, inboxes, batches_per_start)
    return job.result()
