import os
import tempfile

import pytest

from markbook.session import OUTPUT_DIR_CONF, build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="markbook-tests-")
    session = build_session(
        "markbook-tests", master="local[4]", shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                    OUTPUT_DIR_CONF: f"{scratch}/output",
                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    odd = os.path.join(data_root(), "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root(), "sf0.01")
