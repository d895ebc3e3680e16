"""Shared fixtures for the Spark session and source directories."""

import os

import pytest

from funnelhouse.operators.sequences import MIN_SLICE_ROWS_SETTING
from funnelhouse.session import build_session, session_settings
from tests.builders import write_sources
from tests.tangled import NEXT_MASTERS, generate_random_sources


def sample_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with its own DST transitions; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("tangled"), generate_random_sources(), NEXT_MASTERS
    )


@pytest.fixture
def sources(tmp_path_factory):
    """Return a factory that writes row lists to a new source directory; omitted sources are empty."""
    return lambda **tables: write_sources(tmp_path_factory.mktemp("sources"), tables)


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold so that small inputs exercise the slicing code path."""
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "4"}):
        yield
