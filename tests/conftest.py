"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with nulls and repeated rows).
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime

import pytest

from countylens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="countylens-test-")
    session = build_session("local[4]", "countylens-tests", shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_root(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def norm(v):
    """Comparable form of a value: floats to 10 significant digits, NaN as None."""
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in rows)
