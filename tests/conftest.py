from __future__ import annotations

import os
from pathlib import Path

import pytest

from matinee import session
from matinee.plans.workspace import Workspace
from matinee.schemas import LOG_ID_COLUMNS
from matinee.sources.files import Location
from matinee.sources.tables import Tables
from tests.odd_tables import odd_tables
from tests.support import configured, table


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = session.create_session("matinee-tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("odd_tables")
    for name, rows in odd_tables().items():
        table(spark, name, rows).coalesce(2).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return data_dir


@pytest.fixture
def out(spark, tmp_path) -> Workspace:
    return Workspace(Location(spark, tmp_path / "out"))


@pytest.fixture
def tight_limits(spark):
    """Lower the thresholds so that small tables exercise the hot-key and large-table code paths."""
    limits = {
        session.HOT_KEY_ROWS_CONF: 20,
        session.MAX_BROADCAST_BYTES_CONF: 1024,
        session.SEARCH_BLOCK_BYTES_CONF: 2048,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, limits):
        yield


@pytest.fixture
def no_broadcast(spark):
    limits = {
        session.MAX_BROADCAST_BYTES_CONF: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, limits):
        yield


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request):
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def inbox(spark, tmp_path):
    for name in (*LOG_ID_COLUMNS, "user_snapshots", "ingest_requests"):
        (tmp_path / "in" / f"{name}.parquet").mkdir(parents=True)
    return Tables(spark, tmp_path / "in")


@pytest.fixture
def whole(spark, odd_dir):
    return Tables(spark, odd_dir)
