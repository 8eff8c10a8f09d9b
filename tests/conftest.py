"""Shared fixtures."""

import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from millrace.scratch import SHARED_FOLDER_SETTING
from millrace.session import build_session, session_settings
from millrace.sinks.warehouse import Warehouse
from tests.support.odd_rows import copy_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("default_schema")),
        # A half-hour offset with daylight saving exposes any result that depends on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def scales_dir() -> str:
    """Return the root directory of the input tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(scales_dir) -> str:
    """Return the directory of the input tables at the smallest scale factor."""
    return os.path.join(scales_dir, "sf0.001")


@pytest.fixture(scope="session")
def data_dir(scales_dir, tmp_path_factory) -> str:
    """Return a directory containing the sf0.01 input tables with edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_case_rows(os.path.join(scales_dir, "sf0.01"), str(tables_dir))
    return str(tables_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / f"depot_{uuid.uuid4().hex}"))


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so small inputs behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
