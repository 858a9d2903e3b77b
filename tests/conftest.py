import os

import pytest

from niaga.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="niaga-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    # Uses the configured checkpoint folder, or a fresh one when none is set.
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
