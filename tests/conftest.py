"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tillcast.operators import skew
from tillcast.session import build_session
from tillcast.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Write the small tables with edge-case rows added, shuffled and split across files."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(small_dir), output_dir)
    return str(output_dir)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture
def large_data(monkeypatch):
    """Lower the size thresholds so small inputs exercise the large-table and skew code paths."""
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 40)
