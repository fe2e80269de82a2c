"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from basketwise.session import build_session
from tests.shops import generate_edge_case_tables, write_shop


@pytest.fixture(scope="session")
def spark():
    # Query planning dominates test time, so using only the JVM's C1 compiler is faster.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options)
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.liveUpdate.period": "0",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def session_with(spark):
    """Return a factory that creates Spark sessions with the given config overrides."""

    def make_session(conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return session

    return make_session


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_shop():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that runs an action and measures its shuffle write in bytes."""
    sc = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure(action):
        bytes_before = get_shuffle_write_bytes()
        action()
        return get_shuffle_write_bytes() - bytes_before

    return measure
