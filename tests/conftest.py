import os

import pytest

from cabcast.session import build_session
from tests.awkward import make_edge_case_tables
from tests.records import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession that retries failed tasks once and uses a DST time zone to expose time zone bugs."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.driver.memory": "3g",
        # Test tables are small, so memory allocation and JIT compilation would otherwise dominate the run time.
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms1g -Xmn400m -XX:TieredStopAtLevel=1 "
        "-XX:MetaspaceSize=300m -XX:ReservedCodeCacheSize=400m",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def full_shuffles(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
