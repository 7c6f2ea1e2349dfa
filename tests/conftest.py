"""Shared Spark session and ledger fixtures."""

from __future__ import annotations

import os

import pytest

from tallyline import Store, build_session
from tests.support.ledgers import write_ledger_tables
from tests.support.odd_ledger import write_edge_case_ledger

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one with DST and a half-hour offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_ledger() -> str:
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_ledger() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_ledger() -> str:
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_ledger(tmp_path_factory) -> str:
    return write_edge_case_ledger(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_ledger(tmp_path_factory) -> str:
    return write_ledger_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
