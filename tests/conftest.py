import os
import uuid
from pathlib import Path

import pytest

from skytally import schemas
from skytally.session import get_spark_session
from skytally.sources.store import Store
from tests.building import write_landing_file
from tests.messy_data import messy_changes, messy_flights


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with a half-hour offset and DST to catch results that depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    return get_spark_session("skytally-tests", "local[*]", spark_conf)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), f"test_{uuid.uuid4().hex}")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Data directory with the `messy_data` observations and change records, split across files."""
    data_dir = tmp_path_factory.mktemp("messy")
    for part in range(3):
        write_landing_file(
            data_dir / "flights.parquet", messy_flights()[part::3], schemas.FLIGHTS
        )
        write_landing_file(
            data_dir / "flight_changes.parquet",
            messy_changes()[part::3],
            schemas.CHANGES,
        )
    return str(data_dir)
