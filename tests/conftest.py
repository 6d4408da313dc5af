"""Shared fixtures: one local Spark session and fresh copies of the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable. Tables are copied into a fresh temporary
folder per test session, so tables the jobs store for them start empty.
"""

from __future__ import annotations

import os
import shutil

import pytest

from fareindex.session import local_session
from tests.compare import TABLES


@pytest.fixture(scope="session")
def spark():
    s = local_session(app_name="fareindex-tests", cores=4, shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _copy_tables(src: str, dst: str) -> str:
    os.makedirs(dst, exist_ok=True)
    for t in TABLES:
        path = os.path.join(src, f"{t}.parquet")
        if os.path.exists(path):
            shutil.copy(path, dst)
    return dst


@pytest.fixture(scope="session")
def tables_small(data_root, tmp_path_factory) -> str:
    """A fresh copy of the sf0.001 fare tables."""
    return _copy_tables(os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("sf0.001")))


@pytest.fixture(scope="session")
def tables_odd(data_root, tmp_path_factory) -> str:
    """A fresh copy of the small tables with nulls, repeated rows and repeated keys."""
    return _copy_tables(os.path.join(data_root, "odd"), str(tmp_path_factory.mktemp("odd")))
