import os
import tempfile

import pytest

from swapgrid.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="swapgrid-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="swapgrid-tests-")
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")
