"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from orbitloom.sources.datasets import table_writer
from orbitloom.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _checkpoint_root(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    if location := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return Folder(spark, location)
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orbitloom-"))
    return Folder(spark, sc.getCheckpointDir())


class Steps(Folder):
    """A new temporary folder for intermediate tables.

    It is deleted by `release`, on leaving a `with` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, (_checkpoint_root(spark) / f"steps-{uuid.uuid4().hex}").location
        )
        self.create()
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def materialise(self, df: DataFrame) -> DataFrame:
        """Write `df` to this folder as Parquet and read it back, so that it is computed only once.

        Besides truncating the lineage, this gives Spark accurate size statistics, so a later join
        broadcasts the result only if it is actually below `spark.sql.autoBroadcastJoinThreshold`.
        """
        location = (self / uuid.uuid4().hex).location
        table_writer(df).parquet(location)
        return df.sparkSession.read.schema(df.schema).parquet(location)

    def release(self) -> None:
        """Delete this folder. Call only when its tables will no longer be read."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)


def scratch_folder(spark: SparkSession, name: str) -> Folder:
    """A shared folder that doesn't exist yet, and that is removed when the application ends."""
    return Steps(spark) / name


class IterationCheckpoint:
    """Checkpoint for the state of an iterative job. Only the latest state is retained, until the application exits."""

    def __init__(self) -> None:
        self._latest: Steps | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint `df`, and only then delete the previous checkpoint, which `df` may depend on."""
        previous, self._latest = self._latest, Steps(df.sparkSession)
        checkpointed = self._latest.materialise(df)
        if previous:
            previous.release()
        return checkpointed


def materialise(df: DataFrame) -> DataFrame:
    """Materialise `df` to a table that is retained until the application exits. See `Steps.materialise`."""
    return Steps(df.sparkSession).materialise(df)
