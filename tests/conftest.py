import os
from pathlib import Path

import pytest

from ledgerstar.session import build_session
from ledgerstar.sources.warehouse import Warehouse
from tests.helpers import setting, write_extracts
from tests.odd_bank import generate_edge_case_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create the shared SparkSession, using a time zone with DST to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_bank(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def extracts(tmp_path_factory):
    """Return a factory that writes the given tables to a new directory. Omitted tables are written empty."""
    return lambda **tables: write_extracts(
        tmp_path_factory.mktemp("extracts"), **tables
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins so jobs take the same code paths as on a cluster with large tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
