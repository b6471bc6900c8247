"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy of the tables with nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerflow.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "ledgerflow-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g",
              "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="ledgerflow-test-catalog-")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


@pytest.fixture()
def out_dir() -> str:
    return tempfile.mkdtemp(prefix="ledgerflow-test-out-")
