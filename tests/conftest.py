import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(sf: str = "0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("docketry-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="docketry-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", root)
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="docketry-test-")


@pytest.fixture(scope="session")
def tables():
    return data_dir("0.01")


@pytest.fixture(scope="session")
def big_tables():
    return data_dir("0.1")


@pytest.fixture(scope="session")
def small_tables():
    return data_dir("0.001")


@pytest.fixture(scope="session")
def odd_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
