"""Shared pytest fixtures for the Spark session and sample data."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfrank.session import build_session, session_settings
from tests.helpers import NO_BROADCAST


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and retry a failed task once.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasting so that every job uses its plan for large tables."""
    with session_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test once with broadcast plans and once with shuffle plans."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def task_functions(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[Callable]:
    """Capture the functions passed to ``mapInArrow`` so that a test can call them directly."""
    df_class, functions = type(spark.range(0)), []
    original = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, fn, schema: functions.append(fn) or original(df, fn, schema),
    )
    return functions
