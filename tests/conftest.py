import os

import pytest

from gridstrain.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="gridstrain-tests", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
