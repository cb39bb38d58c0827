import os

import pytest

from filingwake.operators.joins import BROADCAST_LIMIT_SETTING
from filingwake.operators.skew import ROWS_PER_SALT_SETTING
from filingwake.session import build_session
from tests.support import open_duckdb, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(tables_dir):
    return os.path.join(tables_dir, "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(tables_dir):
    return os.path.join(tables_dir, "sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir):
    return open_duckdb(data_dir)


@pytest.fixture
def nothing_fits(spark):
    """Simulate large tables by disabling broadcast joins and shuffle partition coalescing."""
    overrides = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def keys_are_hot(spark, nothing_fits):
    """Extend `nothing_fits` to simulate data skew, so that a few rows per key trigger salting."""
    with settings(spark, {ROWS_PER_SALT_SETTING: "5"}):
        yield
