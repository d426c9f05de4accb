import os
import tempfile

import pytest

from larkspur.session import local_session


@pytest.fixture(scope="session")
def spark():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    session = local_session(cores=8, shuffle_partitions=8, app="larkspur-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="larkspur-ckpt-"))
    yield session
    session.stop()
