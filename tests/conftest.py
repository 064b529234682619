"""Shared fixtures for the Spark session and input tables."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lakewright.runtime.sizes import ROWS_PER_TASK_SETTING
from lakewright.runtime.workspace import create_scratch_database
from lakewright.session import build_session
from lakewright.session import setting
from tests.awkward_tables import write_tables
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    root = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(root / "checkpoints"),
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        "spark.driver.memory": "4g",
        # Tests run many tiny queries, so the overhead of the JVM's optimising JIT compiler outweighs its benefit.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates, ties and malformed files."""
    return write_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), seed=None)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the sample data directory for the smallest scale factor."""
    return get_sample_data_dir("sf0.001")


@pytest.fixture
def database(spark: SparkSession) -> str:
    """Create an empty catalog database and return its name."""
    return create_scratch_database(spark, "test")


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the rows-per-task limit so that small inputs exercise the code paths for large data."""
    with setting(spark, ROWS_PER_TASK_SETTING, "5"):
        yield


@pytest.fixture(params=["fits_a_task", "exceeds_a_task"])
def any_task_size(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default task size and once with ``tiny_tasks``."""
    if request.param == "exceeds_a_task":
        request.getfixturevalue("tiny_tasks")
