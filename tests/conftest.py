import os
from pathlib import Path

import pytest

from quotewright.session import build_session
from tests import awkward_data
from tests.support import LOW_THRESHOLD_CONF, configured


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder of sample tables under TEST_DATA_DIR",
    )
    parser.addoption(
        "--seed", type=int, default=7, help="the seed of the awkward tables"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir(pytestconfig) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("sample", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, pytestconfig) -> str:
    return awkward_data.write_all(
        tmp_path_factory.mktemp("awkward"), pytestconfig.getoption("seed", 7)
    )


@pytest.fixture
def tiny_limits(spark):
    """Lower thresholds so small inputs exercise the large-scale paths: series splitting, salted joins, rule paging."""
    with configured(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample tables with default thresholds, then the edge-case tables with low thresholds."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_limits")
    return request.getfixturevalue(f"{request.param}_dir")
