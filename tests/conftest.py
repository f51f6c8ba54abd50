import os
import sys
import tempfile

import pytest

from citylake.session import local_session

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding the landed tables at each scale (sf0.001, sf0.01, sf0.1, odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = local_session(
        cores=8,
        shuffle_partitions=8,
        warehouse_dir=f"{scratch}/warehouse",
        checkpoint_dir=f"{scratch}/checkpoints",
    )
    yield session
    session.stop()
