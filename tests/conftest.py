"""Shared fixtures: one local session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from leadlens.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy next to the scale folders")
    return path


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="leadlens-tests-")
    session = build_session("local[4]", app_name="leadlens-tests", shuffle_partitions=4, checkpoint_dir=folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
