from __future__ import annotations

import os

import pytest

from tests.odd_rows import write_empty_tables, write_edge_case_tables
from tillhouse.lake import scratch, table
from tillhouse.lake.lakehouse import Lakehouse
from tillhouse.operators import lookup, skew
from tillhouse.session import build_session


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession that retries a failed task once.

    The session time zone is deliberately far from UTC because results must not depend on it.
    """
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillhouse tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark):
    return Lakehouse.temporary(spark)


@pytest.fixture(scope="session")
def data_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A directory containing the sf0.001 tables plus hand-written edge-case rows."""
    return write_edge_case_tables(
        get_test_data_dir("sf0.001"), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(
        get_test_data_dir("sf0.001"), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def session_conf(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_conf = {}

    def set_option(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(monkeypatch, session_conf):
    """Force small inputs through the large-input code paths: no broadcast joins, many hot keys, clustered writes."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "HOT_SHARE", 0.06)
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 6)
    monkeypatch.setattr(scratch, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(table, "MAX_UNCLUSTERED_TASKS", 0)
    session_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
