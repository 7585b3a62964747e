"""Shared fixtures for the Spark session and input directories."""

import pytest

from hazemill.session import start_session
from hazemill.sources.schemas import TABLES
from tests import awkward
from tests.support import write_input_file


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Start a session in a time zone with daylight saving, which must not affect any result."""
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small input tables that cover edge cases."""
    input_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward.tables().items():
        write_input_file(input_dir, table_name, rows)
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory in which every input table exists but is empty."""
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLES:
        write_input_file(input_dir, table_name, [])
    return str(input_dir)
