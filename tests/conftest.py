"""Shared Spark session and table folders for the tests.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from encore.session import build_session

    session = build_session(
        "encore-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="encore-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd") \
        if not os.path.isdir(data_dir("odd")) else data_dir("odd")


@pytest.fixture()
def tmp_out(tmp_path):
    return str(tmp_path)
