"""Shared test fixtures. TEST_DATA_DIR must point to the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os

import pytest

from rankfold.session import start_session
from rankfold.settings import TASK_ROWS_SETTING
from rankfold.storage import Workspace
from tests.awkward_tables import write_edge_case_tables
from tests.planted_panel import SyntheticPanel
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Disable the C2 JIT compiler: most generated code runs once on a few rows, so it is not worth optimizing.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path / "out")


@pytest.fixture(params=[250_000, 8], ids=["whole groups", "split groups"])
def any_group_size(spark, request):
    """Run a test twice: with groups that fit in one task, and with groups that must be split across tasks."""
    with session_settings(spark, {TASK_ROWS_SETTING: request.param}):
        yield


@pytest.fixture(scope="session")
def planted(spark) -> SyntheticPanel:
    return SyntheticPanel(spark)


@pytest.fixture(scope="session")
def training(planted):
    with planted.training_set() as training_set:
        yield training_set
