"""Shared fixtures for Spark sessions and source data."""

import os
from collections.abc import Callable, Iterator
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from deskmeter import api, cli
from deskmeter.dates import run_dates
from deskmeter.operators.hot_keys import HOT_KEY_ROWS_SETTING
from deskmeter.session import build_session
from tests.made_up import (
    EXTRACT_TIME,
    FIRST_SYNC,
    generate_edge_case_helpdesk,
    write_source,
)
from tests.overlap import ConcurrentTestRunner
from tests.stops import CommitFailureInjector
from tests.task_metrics import event_log_settings

# Test inputs are tiny and query planning dominates the runtime, so favor fast JIT compilation over optimized code.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session", autouse=True)
def sample_dates() -> None:
    """Pin the run dates to those assumed by the SQL definitions."""
    run_dates.pin(
        as_of=EXTRACT_TIME,
        views_as_of=datetime(2024, 3, 1),
        state_at=datetime(2023, 10, 4),
        forecast_from=datetime(2024, 1, 17),
        first_sync=FIRST_SYNC,
        training_end=datetime(2023, 11, 1),
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a time zone with DST. Results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            **event_log_settings(tmp_path_factory.mktemp("events")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Provide a session that forces large-scale code paths on small inputs: hot-key splitting and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample helpdesk datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the `generate_edge_case_helpdesk` dataset and return its source directory."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_helpdesk()
    )


@pytest.fixture(scope="session")
def awkward_store(
    spark: SparkSession, awkward: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Load the ticket store 'awkward_store' with fewer buckets than shuffle partitions and return its directory."""
    store_dir = str(tmp_path_factory.mktemp("store"))
    api.ticket_store_load(spark, awkward, "awkward_store", store_dir, buckets=3)
    return store_dir


@pytest.fixture(scope="session")
def stops() -> Iterator[CommitFailureInjector]:
    """Provide a failure injector for interrupting a job mid-run."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        yield CommitFailureInjector(monkeypatch)


@pytest.fixture(scope="session")
def command_line(spark: SparkSession) -> Iterator[Callable[[list[str]], None]]:
    """Provide the CLI entry point, patched to use the test session."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(cli, "build_session", lambda: spark)
        yield cli.main


@pytest.fixture(scope="session", autouse=True)
def overlapped(request: pytest.FixtureRequest) -> Iterator[ConcurrentTestRunner]:
    """Run tests marked `overlap` concurrently."""
    runner = ConcurrentTestRunner(request)
    yield runner
    runner.close()


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """For tests marked `overlap`, wait for the background run and use its result."""
    if not pyfuncitem.get_closest_marker("overlap"):
        return None
    pyfuncitem.funcargs["overlapped"].wait_for(pyfuncitem)
    return True
