import os

import pytest

from logrove import build_session
from logrove.sources.location import Location
from logrove.sources.workspace import Workspace
from tests.awkward_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def folder(spark, tmp_path):
    """An empty directory created outside the library, like a user-supplied path."""
    return Location(spark, str(tmp_path))


@pytest.fixture
def workspace(folder):
    return Workspace(folder, "test")
