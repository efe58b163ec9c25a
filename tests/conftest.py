import os

import pytest

from orderstar.session import ensure_checkpoint_dir, local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session("orderstar-tests", cores="*", shuffle_partitions=8)
    ensure_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")
