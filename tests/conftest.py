import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tickloom.session import session_options


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=session_options())
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "100")
        # Use a half-hour UTC offset so that tests fail if a result depends on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_market() -> str:
    """Return the sample market data directory (about 50,000 trades)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> str:
    """Create a small market data directory of edge cases: ties, boundary values and malformed records."""
    data_dir = tmp_path_factory.mktemp("odd-market")
    made_up.write_market(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample_market", "odd_market"])
def market(request) -> str:
    return request.getfixturevalue(request.param)
