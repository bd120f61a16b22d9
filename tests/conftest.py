"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pedalcast.learning import recipes
from pedalcast.session import start_session
from pedalcast.sources.folders import SHARED_FOLDER_SETTING
from tests import odd_rows, rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        # The inputs are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a zone with daylight saving time to catch results that depend on the time zone.
        "spark.sql.session.timeZone": "Europe/Lisbon",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def small_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> Path:
    """Return the path to a dataset with enough accidents to train a model."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> Path:
    """Copy the small tables with edge-case rows appended and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, edge_case_rows in odd_rows.TABLES.items():
        table = pq.read_table(small_data / f"{name}.parquet")
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
        )
        pq.write_table(combined, data_dir / f"{name}.parquet")
    return data_dir


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def short_boosting(monkeypatch):
    """Limit boosting to a few shallow trees for tests that don't depend on model quality."""
    monkeypatch.setitem(recipes.SEARCH_RANGES, "max_depth", (1, 2))
    monkeypatch.setitem(recipes.SEARCH_RANGES, "max_iter", (2, 3))
    monkeypatch.setitem(recipes.DEFAULT_HYPERPARAMETERS, "max_depth", 2)
    monkeypatch.setitem(recipes.DEFAULT_HYPERPARAMETERS, "max_iter", 3)


@pytest.fixture
def no_broadcast(monkeypatch):
    """Force shuffle joins and lower the salting threshold to exercise large-input code paths."""
    monkeypatch.setattr("pedalcast.operators.sizing.BROADCAST_BYTES", -1)
    monkeypatch.setattr("pedalcast.operators.joins.ROWS_PER_SALT", 3)
