"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1
table sets (and the ``odd`` set with NULLs and repeated rows).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tallyline.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tallyline-tests-")
    session = build_session(
        "local[4]",
        app_name="tallyline-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
