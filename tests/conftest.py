"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from spindle.session import make_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="spindle-tests-")
    session = make_session("local[4]", "spindle-tests", shuffle_partitions=4,
                           extra={"spark.checkpoint.dir": f"{scratch}/ckpt",
                                  "spark.driver.memory": "8g"})
    session.sparkContext.setCheckpointDir(f"{scratch}/ckpt")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
