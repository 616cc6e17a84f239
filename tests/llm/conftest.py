import pytest
from pyspark.sql import SparkSession

from orbitloom.llm.frames import MAX_BROADCAST_BYTES_KEY


@pytest.fixture(scope="session")
def shuffling(spark: SparkSession) -> SparkSession:
    """Return a session that forces the large-data code paths: no broadcast joins, multiple partitions, small batches."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return session
