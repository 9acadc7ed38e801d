"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables, write_empty_tables

# Tests run thousands of tiny jobs, so code generation and compilation dominate the runtime.
SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    """Create a local Spark session in a non-UTC time zone to expose time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "6g")
        .config(map=SMALL_DATA_SPARK_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of the sample dataset, which has about 10,000 transactions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which all tables except sources and saved_models are empty."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the three data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path):
    """Return an output path whose directories do not exist yet."""
    return str(tmp_path / "published" / "here")
