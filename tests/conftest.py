"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from broadsheet.session import build_session
from broadsheet.sources.inputs import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import InputTables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # This zone has a DST transition within the data, to verify that no result depends on it.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data():
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(test_data, tmp_path_factory):
    """Return the sample tables with edge-case rows appended."""
    inputs = InputTables(tmp_path_factory.mktemp("inputs"))
    for name in SCHEMAS:
        inputs.deliver(
            name, pq.read_table(test_data / "sf0.01" / f"{name}.parquet").to_pylist()
        )
        inputs.deliver(name, EDGE_CASE_ROWS[name])
    return inputs


@pytest.fixture
def inputs(tmp_path):
    """Return an `InputTables` backed by an empty directory."""
    return InputTables(tmp_path / "inputs")


@pytest.fixture
def out(tmp_path):
    """Return a job output directory. Its name contains a space to exercise path handling."""
    return str(tmp_path / "job output")
