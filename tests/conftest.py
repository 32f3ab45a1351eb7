import os
from pathlib import Path

import pytest

from plugtrace.operators.ordered import LARGE_GROUP_SETTING
from plugtrace.runtime import build_session
from plugtrace.sources.warehouse import Warehouse
from tests.brute_force import ExpectedReports
from tests.traffic import write_random_snapshot


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset with DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def setting(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_blocks(setting):
    """Lower the large-group threshold to 12 rows so that small groups are split across tasks."""
    setting(LARGE_GROUP_SETTING, 12)


@pytest.fixture(scope="session")
def sample_data():
    """Return the sample snapshot directory, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_snapshot(sample_data):
    """Return a snapshot of typical traffic from a small fleet, with its expected results."""
    return ExpectedReports(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def unruly_snapshot(tmp_path_factory):
    """Return a snapshot of random, non-conforming traffic, with its expected results."""
    return ExpectedReports(
        write_random_snapshot(tmp_path_factory.mktemp("unruly"), seed=1)
    )
