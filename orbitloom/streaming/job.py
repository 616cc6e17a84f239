"""Base classes for streaming jobs with a storage folder, checkpointing and idempotent micro-batch commits."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orbitloom.sources.folders import Folder
from orbitloom.sources.scratch import Steps
from orbitloom.sources.tables import VersionedTable


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint in `folder`.

    On restart, Spark replays the last micro-batch with the same batch ID, so `commit` must be idempotent
    wherever it was interrupted.

    Attributes:
        streamed: Names of the tables passed to `start` as streams.
        static: Names of the static tables passed to the constructor after the folder.
        output_mode: The streaming output mode, which determines the rows `prepare` emits in each batch.
    """

    streamed: tuple[str, ...] = ()
    static: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, folder: Folder):
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to `commit`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's main table as of the last committed batch."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.commit)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=(self.folder / "checkpoint").location)


class SummaryJob(StreamJob):
    """A job that incrementally merges each micro-batch's aggregates into a summary table."""

    table: VersionedTable

    @abstractmethod
    def combine(self, summaries: DataFrame) -> DataFrame:
        """Merge partial aggregates into rows of the summary table. `prepare` emits one partial per input row."""

    def affected(self, summary: DataFrame) -> list[int]:
        """Return the table partitions that a batch's summary can change."""
        return self.table.partitions_of(summary)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with Steps(self.folder.spark) as steps:
            summary = steps.materialise(self.combine(batch_df))
            partitions = self.affected(summary)
            self.table.write(
                self.combine(self.table.read(partitions).unionByName(summary)),
                partitions,
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.table.read()
