"""Tests for syncing source tables, indexing the copy and publishing to a target."""

from contextlib import nullcontext
from unittest.mock import Mock

import pytest

from tallyline import Ledger, Store
from tallyline.cli import main
from tallyline.jobs.source_copy import sync_source_tables
from tallyline.sinks import database, tables
from tests.support.compare import assert_results_equal, rows_with_floats
from tests.support.ledgers import append_input_file
from tests.support.worked_example import (
    EXPECTED_ECONOMICS,
    START,
    TRANSACTIONS,
    write_worked_example,
)


def test_index_reads_synced_copy_and_publish_is_idempotent(spark, tmp_path, store):
    source_dir = write_worked_example(tmp_path / "source")
    lookup_dir = write_worked_example(
        tmp_path / "lists", ledger_txns=[], ledger_accounts=[]
    )
    copy_dir = str(tmp_path / "copy")
    target = Store(spark, str(tmp_path / "target"))
    main(["sync", "--input", source_dir, "--output", copy_dir])
    main(
        [
            "index",
            "--input",
            lookup_dir,
            "--copy",
            copy_dir,
            "--start",
            str(START),
            "--output",
            store.root,
        ]
    )
    for _ in range(2):
        main(["publish", "--store", store.root, "--to", target.root])

    assert rows_with_floats(target.read(tables.ECONOMICS)) == EXPECTED_ECONOMICS
    for table in tables.INDEX_TABLES:
        assert_results_equal(target.read(table), store.read(table))
        assert len(target.folders(table)) == 1


def test_failed_sync_commits_nothing_and_retry_includes_late_rows(
    spark, tmp_path, store
):
    source_dir = write_worked_example(
        tmp_path / "source", ledger_txns=TRANSACTIONS[2:5]
    )
    sync_source_tables(Ledger(spark, source_dir).table, store)
    append_input_file(source_dir, "ledger_txns", [*TRANSACTIONS[:2], TRANSACTIONS[5]])

    with pytest.raises(KeyError):
        sync_source_tables(
            {"ledger_txns": Ledger(spark, source_dir).txns}.__getitem__, store
        )
    assert store.read(tables.SOURCE_COPIES["ledger_txns"]).count() == 3
    assert sync_source_tables(Ledger(spark, source_dir).table, store) == [
        ("ledger_txns", 3, 2, 6, 6),
        ("ledger_accounts", 0, 0, 6, 6),
        ("ledger_blocks", 0, 0, 2, 2),
    ]


@pytest.mark.parametrize("fails", [False, True])
def test_database_merges_run_in_single_transaction(spark, monkeypatch, fails):
    # Mock the connections that create and merge the staging tables.
    staging_conn = Mock()
    merge_conn = Mock()
    mock_to_jdbc = Mock()
    execute = merge_conn.createStatement.return_value.execute
    execute.side_effect = [None, OSError if fails else None]
    monkeypatch.setattr(
        database.Database, "_connect", Mock(side_effect=[staging_conn, merge_conn])
    )
    monkeypatch.setattr(database, "to_jdbc", mock_to_jdbc)
    insert_table = tables.ASSET_METRICS
    upsert_table = tables.MISC_METRICS
    source_dfs = {
        table: spark.createDataFrame([], table.schema)
        for table in (insert_table, upsert_table)
    }

    with pytest.raises(OSError) if fails else nullcontext():
        database.Database(spark, "jdbc:none").merge(
            source_dfs, overwrite=[upsert_table]
        )
    assert (merge_conn.commit.called, merge_conn.rollback.called) == (not fails, fails)
    staging_tables = [call.args[2] for call in mock_to_jdbc.call_args_list]
    assert staging_tables == ["asset_metrics_staging", "misc_metrics_staging"]
    insert_sql, upsert_sql = (call.args[0] for call in execute.call_args_list)
    assert (
        'offered."asset_id" AND held."ts"' in insert_sql and "UPDATE" not in insert_sql
    )
    assert upsert_sql == (
        "MERGE INTO misc_metrics held USING (SELECT DISTINCT * FROM misc_metrics_staging) offered "
        'ON held."ts" = offered."ts" WHEN MATCHED THEN UPDATE SET "tph" = offered."tph" '
        'WHEN NOT MATCHED THEN INSERT ("ts", "tph") VALUES (offered."ts", offered."tph")'
    )
