from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from feedlens.session import build_session
    work = tempfile.mkdtemp(prefix="feedlens-test-")
    s = build_session(master="local[4]", app_name="feedlens-tests", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": f"{work}/checkpoints",
        "spark.sql.warehouse.dir": f"{work}/warehouse",
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(Path(data_root()) / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(Path(data_root()) / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(Path(data_root()) / "odd")
