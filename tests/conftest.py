"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from clickmart.session import local_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = local_session(partitions=4, attempts=2)
    session.sparkContext.setLogLevel("ERROR")
    # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), seed=1, events=1500)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), seed=1, events=0)


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark config values; restore them after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
