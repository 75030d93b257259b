import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from ledgerlens import build_session

    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("local[4]", app_name="ledgerlens-tests", shuffle_partitions=8, checkpoint_dir=ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
