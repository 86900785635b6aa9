import os
import tempfile

import pytest

from inboxlens.session import ensure_checkpoint_dir, local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="inboxlens-wh-")
    session = local_session("inboxlens-tests", cores="*", shuffle_partitions=8, warehouse_dir=warehouse)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="inboxlens-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
