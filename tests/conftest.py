"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from timberline.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, app="timberline-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from ``TEST_DATA_DIR``)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")
