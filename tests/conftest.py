"""Shared pytest fixtures for the Spark session and test exports."""

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import SKEW_STRESS_CONF, settings, write_export
from tillwork import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tillwork tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to catch jobs that apply the session time zone to store-local timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def strained(spark):
    """Configure the session to treat every table as too large to broadcast and uneven keys as skewed."""
    with settings(spark, SKEW_STRESS_CONF):
        yield


@pytest.fixture(params=["relaxed", "strained"])
def either_way(request):
    """Run a test twice: on the code paths for small data, and on those for large, skewed data."""
    if request.param == "strained":
        request.getfixturevalue("strained")


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def dataset(tmp_path):
    return str(tmp_path / "dataset")
