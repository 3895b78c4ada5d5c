"""Shared pytest fixtures."""

from __future__ import annotations

import gc
import os
from pathlib import Path

import pytest

from hearthwatt.session import build_session, create_small_dataframe
from tests import neighbourhood
from tests.support import CachedQueryRunner


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder of TEST_DATA_DIR (say sf0.01) instead of the made-up tables",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -Xmn800m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Results must not depend on the session time zone, so use one other than UTC or Paris, with its own DST rules.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(spark, request, tmp_path_factory) -> CachedQueryRunner:
    """Return a query runner over the input tables used for end-to-end query tests."""
    if dataset := request.config.getoption("--tables"):
        return CachedQueryRunner(spark, request.getfixturevalue("data_root") / dataset)
    return CachedQueryRunner(
        spark, neighbourhood.write_tables(tmp_path_factory.mktemp("neighbourhood"))
    )


@pytest.fixture(scope="module", autouse=True)
def queries_run_ahead(request):
    """Precompute the queries listed in a test module's `RUN_AHEAD`, unless tests are filtered with -k."""
    if hasattr(request.module, "RUN_AHEAD") and not request.config.getoption("-k"):
        request.getfixturevalue("tables").run_ahead(request.module.RUN_AHEAD)


@pytest.fixture(scope="module", autouse=True)
def fitted_models_are_released():
    """Run garbage collection after each module: reference cycles in MLlib wrappers keep JVM forest models alive."""
    yield
    gc.collect()
