"""The session and the source folders that the tests share."""

import os

import pytest
from pyspark.sql import SparkSession

from firmwatch.session import build_session
from firmwatch.storage.warehouse import Warehouse
from tests.sample_sources import generate_messy_tables, write_source


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A local session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the sample sources")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small source dataset consisting mostly of edge cases."""
    return write_source(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
