"""Shared fixtures: one local Spark session and the source-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from larder.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the source tables at ``scale`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="larder-tests-")
    session = build_session(
        "local[8]", "larder-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": work,
           "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
