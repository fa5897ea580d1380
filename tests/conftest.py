import os

import pytest

from kedai.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="kedai-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding the sf0.001, sf0.01 and sf0.1 data sets."""
    return os.environ["TEST_DATA_DIR"]
