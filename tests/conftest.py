import os
from contextlib import ExitStack

import pytest

from featureloom.session import build_session
from tests import awkward_tables
from tests.support import CLUSTER_LIKE_SETTINGS, settings_changed, write_warehouse


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    session = build_session("featureloom-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_warehouse():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_warehouse():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_warehouse(spark, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("awkward"), **awkward_tables.TABLES)


@pytest.fixture(scope="session")
def empty_warehouse(spark, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(settings_changed(spark, settings))


@pytest.fixture
def like_a_cluster(configure):
    configure(CLUSTER_LIKE_SETTINGS)
