import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "stock_file", "till_sales", "daily_sales", "stock_snapshots", "shelf_counts", "period_counts",
    "purchase_orders", "stock_returns", "variance_causes", "staff_activity", "sale_events",
]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfwise-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shelfwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="shelfwise-run-")
