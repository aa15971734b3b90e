"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from rollbook.session import SHARED_FOLDER_SETTING, build_session
from rollbook.sources.inputs import SCHEMAS
from tests.building import land
from tests.odd_rows import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    """Path to a dataset with enough states and counties to measure model accuracy."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy(data_dir, tmp_path_factory) -> str:
    """Path to a copy of the smallest sample dataset, with an extra file of edge-case rows in each table."""
    folder = tmp_path_factory.mktemp("messy")
    land(folder, **make_edge_case_tables())
    for name in SCHEMAS:
        shutil.copyfile(
            data_dir / "sf0.001" / f"{name}.parquet",
            folder / f"{name}.parquet" / "sample.parquet",
        )
    return str(folder)
