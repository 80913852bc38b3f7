import os

import pytest

from marketlens.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", app_name="marketlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    # The folder holding sf0.001, sf0.01 and sf0.1; deliberately no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
