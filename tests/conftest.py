"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from crewlens.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="crewlens-test-")
    session = build_session("local[4]", "crewlens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch + "/checkpoints",
                                   "spark.sql.warehouse.dir": scratch + "/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
