import os
import tempfile

import pytest

from emporium.session import checkpoint_dir, local_session


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="emporium-test-warehouse-")
    session = local_session("*", shuffle_partitions=8, spark__sql__warehouse__dir=warehouse)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]
