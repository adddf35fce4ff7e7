import os

import pytest

from tests import awkward_feed
from tests.support import write_data_folder
from wiredesk.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone has a half-hour offset and DST. Results must not depend on the time zone."""
    spark_conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(8, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward_feed.tables()
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
