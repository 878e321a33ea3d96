"""Shared fixtures: a local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from stargauge.session import build_session
from tests import samples
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Skip the optimizing JIT compiler; it does not pay off for thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_input_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory) -> str:
    return samples.write_input_tables(
        tmp_path_factory.mktemp("skewed"), samples.make_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins for the duration of the test."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
