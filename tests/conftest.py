import os
from pathlib import Path

import pytest

from rinkside.session import build_session
from rinkside.sources.warehouse import Warehouse
from tests.league import write_input_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run a lot of generated code only once, so the optimizing JIT just adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/Toronto",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Create an empty directory for input tables."""
    (tmp_path / "data").mkdir()
    return str(tmp_path / "data")


@pytest.fixture
def warehouse_with(spark, data_dir, tmp_path):
    """Provide a factory that appends input rows and returns a warehouse over all rows written."""

    def build_warehouse(**tables: list[dict]) -> Warehouse:
        write_input_tables(data_dir, **tables)
        return Warehouse(spark, data_dir, str(tmp_path / "output"))

    return build_warehouse


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and auto-broadcast so small inputs run like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
