"""Shared pytest fixtures, including a single local Spark session for all tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.support import LOW_MEMORY_CONF, data_dir, settings
from ticklab.session import build_session, local_settings

TEST_SPARK_CONF = {
    # Results must not depend on the session time zone, so test in one with daylight saving time.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.driver.memory": "6g",
    # The JVM's optimising JIT compiler is not worth its overhead on tiny inputs.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale", default="sf0.001", help="folder of tables in TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create the Spark session, using a temporary checkpoint directory if none is configured."""
    session = build_session(local_settings(8) | TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def generated_tables(request: pytest.FixtureRequest) -> str:
    """Return the directory of generated tables for the selected scale factor."""
    return data_dir(request.config.getoption("--scale", "sf0.001"))


@pytest.fixture(scope="session")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the small handcrafted edge-case tables and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["generated", "awkward"])
def tables(request: pytest.FixtureRequest) -> str:
    """Run a test against both the generated and the edge-case tables."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test once with broadcast joins and once with salted shuffle joins."""
    with settings(spark, LOW_MEMORY_CONF if request.param == "large" else {}):
        yield
