"""Shared fixtures: one local Spark session and the test tables.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from ledgerline.session import build_session

    scratch = tempfile.mkdtemp(prefix="ledgerline-tests-")
    conf = {"spark.driver.memory": "6g", "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.checkpoint.dir": scratch}
    s = build_session(master="local[8]", app_name="ledgerline-tests", shuffle_partitions=8,
                      extra_conf=conf)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def test_data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(test_data_root) -> str:
    return os.path.join(test_data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(test_data_root) -> str:
    return os.path.join(test_data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(test_data_root) -> str:
    return os.path.join(test_data_root, "odd")
