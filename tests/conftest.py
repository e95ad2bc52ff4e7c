import os

import pytest

from cellframe.session import get_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", app="cellframe-tests", shuffle_partitions=8,
                          spark__driver__memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
