"""Check that intermediate tables use the shared directory and cleanup removes only owned tables."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyline.scratch import (
    IterationState,
    materialize,
    reserve_scratch_folder,
    temporary_tables,
)
from tallyline.session import run_concurrently


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert get_table_dir(materialize(spark.range(3))).parent == checkpoint_dir


def test_cluster_requires_checkpoint_dir():
    # Mock a session running on a cluster.
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        reserve_scratch_folder(session, "table")


def test_temporary_tables_removes_only_tables_created_in_scope(spark):
    existing_df = materialize(spark.range(3))
    with temporary_tables():
        (thread_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
    assert not get_table_dir(thread_df).exists()
    assert existing_df.count() == 3


def test_iteration_state_keeps_only_latest_table(spark):
    state = IterationState()
    first_df, _ = state.advance(spark.range(3), F.sum("id"))
    second_df, total = state.advance(first_df.selectExpr("id * 2 AS id"), F.sum("id"))
    assert total == 6
    assert get_table_dir(second_df).exists() and not get_table_dir(first_df).exists()
