"""Shared fixtures for the Spark session and test datasets."""

import pytest

from faretrail import build_session
from faretrail.sources.catalog import Database
from faretrail.warehouse import Warehouse
from tests import builders

pytest.register_assert_rewrite("tests.support")

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Write a small edge-case dataset with ties, nulls, boundary values, unusual strings and hot keys."""
    folder = tmp_path_factory.mktemp("awkward")
    return builders.write_dataset(
        folder,
        builders.generate_edge_case_hits(),
        builders.generate_edge_case_sessions(),
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Write a dataset with no hits or sessions."""
    return builders.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, str(tmp_path / "tables"))
