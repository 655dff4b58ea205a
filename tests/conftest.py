"""Shared fixtures: a local Spark session and the churn dataset directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from scorewright import runtime


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.appStateStore.asyncTracking.enable", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test, unsetting the keys on teardown."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def any_scale(request, setting):
    """Run a test with defaults, then force the code paths for data too big to sort or broadcast."""
    if request.param == "large":
        setting(runtime.SLICE_ROWS_CONF, 8)
        setting(runtime.BROADCAST_BYTES_CONF, 0)
