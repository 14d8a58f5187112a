import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from loglens.session import build_session
    s = build_session("local[4]", shuffle_partitions=4)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def base(request):
    if request.param == "odd":
        parent = os.path.dirname(DATA_DIR.rstrip("/"))
        path = os.path.join(DATA_DIR, "odd")
        if not os.path.isdir(path):
            path = os.path.join(parent, "odd")
        return path
    return os.path.join(DATA_DIR, request.param)


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(DATA_DIR, "sf0.01")

