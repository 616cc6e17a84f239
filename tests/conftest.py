"""Shared fixtures for Spark sessions, datasets and warehouses."""

import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from orbitloom.functions.names import CATALOG_ROOT
from orbitloom.operators.skew import GROUP_LIMIT_SETTING, CHUNK_SIZE_SETTING
from orbitloom.session import build_session
from orbitloom.sources.folders import Folder
from orbitloom.sources.warehouse import Warehouse
from tests import awkward
from tests.support import get_generated_dataset_dir, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny jobs, which finish before full JIT optimisation would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces the skew and shuffle code paths on small inputs, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "20")
    session.conf.set(CHUNK_SIZE_SETTING, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the generated, edge-case and empty datasets, keyed by name."""
    return {
        "generated": get_generated_dataset_dir("sf0.01"),
        "awkward": write_dataset(
            tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def folder(spark: SparkSession, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "shared folder"))


@pytest.fixture
def warehouse(folder: Folder) -> Warehouse:
    return Warehouse(
        folder.spark, folder.location, f"test_{uuid.uuid4().hex}", CATALOG_ROOT
    )
