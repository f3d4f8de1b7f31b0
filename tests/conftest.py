"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tagloom.scaling.bounded import create_local_df
from tagloom.session import build_session
from tagloom.sources.dataset import Dataset
from tagloom.sources.store import Store
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[4]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        # Thousands of tiny jobs run faster without the optimizing JIT compiler and slow local file system renames.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        # Use a DST zone that is neither UTC nor the business time zone to expose session time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tagloom tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def session(spark: SparkSession) -> SparkSession:
    """Return a session without partition coalescing or automatic broadcast joins, to simulate large tables."""
    session = spark.newSession()
    for name, value in {
        "shuffle.partitions": 12,
        "autoBroadcastJoinThreshold": -1,
        "adaptive.enabled": False,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Dataset:
    return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium(spark: SparkSession) -> Dataset:
    return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> Dataset:
    return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return Dataset(spark, awkward_tables.write(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return Dataset(
        spark,
        awkward_tables.write(
            tmp_path_factory.mktemp("empty"), emptied=awkward_tables.TABLES
        ),
    )


@pytest.fixture(scope="session")
def without_groups(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Dataset:
    return Dataset(
        spark,
        awkward_tables.write(
            tmp_path_factory.mktemp("no-groups"), emptied=["marketing_groups"]
        ),
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
