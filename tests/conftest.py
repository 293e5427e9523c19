import os
import tempfile

import pytest

from weftgraph.session import STORE_CONF, build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="weftgraph-tests-")
    session = build_session(
        master="local[4]", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": scratch + "/ckpt", STORE_CONF: scratch + "/store"})
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return lambda folder: os.path.join(data_root(), folder)


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
