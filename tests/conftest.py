import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import write_tables
from wearlens.runtime import SESSION_SETTINGS


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="subfolder of TEST_DATA_DIR to compare results on",
    )


@pytest.fixture(scope="session")
def spark():
    # These settings expose jobs that depend on the session time zone or use an implicit cross join.
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables())


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs span all shuffle partitions, as large inputs would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root):
    """Parametrize a test over the sample tables and the synthetic edge-case tables."""
    if request.param == "sample":
        return str(data_root / request.config.getoption("--scale", "sf0.001"))
    request.getfixturevalue("many_partitions")
    return request.getfixturevalue("odd_dir")
