"""Shared fixtures for the Spark session and the input datasets."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from signtally.schemas import INPUT_TABLES
from signtally.session import build_session
from tests import awkward
from tests.support import add_file, sample_dir


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session that retries failed tasks, as a cluster does.

    The session time zone observes daylight saving time, to expose time zone dependencies.
    """
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write each edge-case table as two files and return the directory."""
    directory = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.generate_tables().items():
        add_file(directory, name, rows[::2])
        add_file(directory, name, rows[1::2])
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write every input table with no rows and return the directory."""
    directory = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        add_file(directory, name, [])
    return str(directory)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty dataset directories."""
    if request.param == "sample":
        return sample_dir("sf0.001")
    return request.getfixturevalue(f"{request.param}_dir")
