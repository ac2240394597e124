import os

import pytest

from tidepool.session import checkpoint_root, local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # The checkpoint folder comes from the session's settings; a local session
    # without one gets a temporary folder from checkpoint_root.
    s = local_session("local[4]", shuffle_partitions=8)
    checkpoint_root(s)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
