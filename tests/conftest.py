"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import LARGE_DATA_CONF, override_spark_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a Spark session in a time zone with DST to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.warehouse.dir", str(base_dir / "default"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the input tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        Path(small_dir),
        generate_edge_case_tables(seed=1),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), Path(small_dir), {})


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.sandbox(spark)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with override_spark_conf(spark, LARGE_DATA_CONF):
        yield
