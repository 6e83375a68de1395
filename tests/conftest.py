"""Shared fixtures: one local Spark session and the test deliveries."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """The smallest delivery."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """A small delivery with NULLs, repeated rows and repeated keys."""
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def spark():
    from feedsync.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]", app_name="feedsync-tests", checkpoint_dir=f"{scratch}/work", shuffle_partitions=4
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
