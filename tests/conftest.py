"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from beatbook.session import get_spark_session
from beatbook.sources.landing import LandingFolder
from beatbook.storage.warehouse import Warehouse
from tests.awkward import write_edge_case_inputs
from tests.support import write_inputs

# The tests run thousands of tiny jobs, so compilation, task startup and file creation dominate the runtime.
FAST_STARTUP_CONF = {
    "spark.default.parallelism": "2",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xmn512m"
        " -Djdk.lang.Process.launchMechanism=vfork"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Incident timestamps are timezone-naive, so a zone far from UTC with DST must not affect results.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = get_spark_session("local[*]", conf | FAST_STARTUP_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(sample_data: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest sample tables with edge-case rows appended to each."""
    return write_edge_case_inputs(
        sample_data / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingFolder:
    return LandingFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def on_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Run a query on the given rows of each named table."""
    return lambda query, **tables: query(
        spark, write_inputs(tmp_path_factory.mktemp("tables"), **tables)
    )


@pytest.fixture
def on_rows(on_tables: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a query on raw rows, assigning sequential ids from 0 so that each is a distinct incident."""

    def run_query(
        query: Callable, rows: Sequence[dict] = (), **tables: Sequence[dict]
    ) -> DataFrame:
        return on_tables(
            query,
            incident_raw=[row | {"id": str(index)} for index, row in enumerate(rows)],
            **tables
        )

    return run_query
