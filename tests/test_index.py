"""Tests for the hourly index: hand-calculated results, incremental runs and failure recovery."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyline import Ledger, Store
from tallyline.jobs.index import advance_index, restate_index
from tallyline.operators import economics as economics_operators
from tallyline.operators import replies
from tallyline.plans import balances, economics
from tallyline.sinks import tables
from tests.support.compare import assert_results_equal, rows_with_floats, rows
from tests.support.ledgers import UNITS_PER_COIN, append_input_file, page, payment
from tests.support.worked_example import (
    EXPECTED_ECONOMICS,
    SETTINGS,
    START,
    A,
    B,
    D,
    write_worked_example,
)


@pytest.fixture
def example(tmp_path):
    return write_worked_example(tmp_path / "input")


def advance_index_until(spark, data_dir, store, now):
    return advance_index(Ledger(spark, data_dir, replace(SETTINGS, now=now)), store)


def test_batch_economics_matches_expected_values(spark, example):
    assert (
        rows_with_floats(economics.hourly_economics(spark, example, SETTINGS))
        == EXPECTED_ECONOMICS
    )


def test_incremental_runs_match_batch_and_ignore_late_rows(spark, example, store):
    advance_index_until(spark, example, store, START + 3600)
    advance_index_until(spark, example, store, START + 10800)
    expected_balances = balances.current_balances(spark, example, SETTINGS)
    append_input_file(example, "ledger_txns", [payment(7, START + 5, A, B, 1, (1, 1))])
    assert len(advance_index_until(spark, example, store, None)) == 1

    assert rows_with_floats(store.read(tables.ECONOMICS)) == EXPECTED_ECONOMICS
    assert rows(store.read(tables.ECONOMICS_BY_RUN), "run_no") == [
        (1,),
        (2,),
        (2,),
        (3,),
    ]
    assert [tph for _, tph in rows(store.read(tables.MISC_METRICS))] == [2, 2, 0, 1]
    assert rows_with_floats(store.read(tables.BALANCE_METRICS)) == [
        (START + 3600, 4, 4, 4, 4, 4, 2, 6, 50_000_250.25),
        (START + 7200, 4, 4, 4, 4, 4, 2, 7, 50_000_150.25),
        (START + 10800, 4, 4, 4, 4, 4, 2, 7, 50_000_150.25),
        (START + 14400, 5, 5, 5, 5, 5, 2, 8, 44_000_120.20),
    ]
    assert_results_equal(store.read(tables.BALANCES), expected_balances)

    folders = store.folders(tables.BALANCES)
    assert not advance_index_until(spark, example, store, None)
    assert store.folders(tables.BALANCES) == folders


def test_parses_only_new_pages_and_only_when_an_hour_is_due(
    spark, example, store, monkeypatch
):
    parsed_page_ids = []
    original_parse = replies.parse_pages

    def parse_spy(pages_df):
        parsed_page_ids.append(rows(pages_df, "page_id"))
        return original_parse(pages_df)

    monkeypatch.setattr(replies, "parse_pages", parse_spy)
    advance_index_until(spark, example, store, START + 3600)
    append_input_file(example, "candle_pages", [page(2, {START + 10800: 0.25})])
    advance_index_until(spark, example, store, START + 3600)
    assert parsed_page_ids == [[(1,)]]
    advance_index_until(spark, example, store, None)
    assert parsed_page_ids == [[(1,)], [(2,)]]
    assert rows_with_floats(store.read(tables.ECONOMICS)) == EXPECTED_ECONOMICS


def test_restated_and_resumed_index_matches_full_rebuild(spark, example, store):
    advance_index_until(spark, example, store, START + 10800)
    append_input_file(
        example,
        "ledger_txns",
        [payment(7, START + 3800, A, D, 5000, (799_994_399, 5600))],
    )
    ledger = Ledger(spark, example, SETTINGS)
    report = rows(
        restate_index(ledger, store), "ts", "late_count", "old_tph", "new_tph"
    )
    assert report == [(START + 7200, 1, 2, 3), (START + 10800, 0, 0, 0)]
    folders = store.folders(tables.ECONOMICS)
    assert (
        restate_index(ledger, store).isEmpty()
        and store.folders(tables.ECONOMICS) == folders
    )

    rebuilt_store = Store(spark)
    for target_store in (store, rebuilt_store):
        advance_index_until(spark, example, target_store, None)
    for table in tables.INDEX_TABLES:
        assert_results_equal(store.read(table), rebuilt_store.read(table))
    assert rows(store.read(tables.ECONOMICS_BY_RUN), "run_no") == [
        (1,),
        (2,),
        (2,),
        (3,),
    ]
    with pytest.raises(ValueError, match="no longer holds"):
        restate_index(
            ledger.with_tables(ledger_txns=ledger.txns.filter("tx_index > 1")), store
        )


def test_superseded_payment_txids_are_never_written(spark, example, store, monkeypatch):
    # Each synthetic transaction ID is larger than all the tables combined.
    rng, txid_size = random.Random(5), 500_000
    write_sizes = []
    original_write = DataFrameWriter.parquet

    def make_superseded_payment(tx_index, ts):
        return payment(
            tx_index, ts, A, B, 1, (tx_index, 1), txid=rng.randbytes(txid_size).hex()
        )

    def write_spy(writer, path, **options):
        original_write(writer, path, **options)
        files = Path(path.removeprefix("file:")).rglob("*.parquet")
        write_sizes.append(sum(file.stat().st_size for file in files))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    latest_payment = payment(103, START + 7300, A, B, 1, (3, 4))
    append_input_file(
        example,
        "ledger_txns",
        [make_superseded_payment(101, START + 5), latest_payment],
    )
    advance_index_until(spark, example, store, START + 10800)
    append_input_file(example, "ledger_txns", [make_superseded_payment(102, START + 6)])
    report_df = restate_index(Ledger(spark, example, SETTINGS), store)

    assert [late_count for _, late_count in rows(report_df, "ts", "late_count")] == [
        1,
        0,
        0,
    ]
    updated_df = store.read(tables.BALANCES).filter("tx_index > 100")
    assert rows(updated_df, "txid", "balance") == [
        ("TX103", 3 * UNITS_PER_COIN),
        ("TX103", 4 * UNITS_PER_COIN),
    ]
    assert all(write_sizes) and sum(write_sizes) < txid_size


@pytest.mark.parametrize(
    "other_job", [balances.current_balances, economics.hourly_economics]
)
def test_rejects_tables_advanced_by_another_job(spark, example, store, other_job):
    initialized_store = Store(spark)
    advance_index_until(spark, example, initialized_store, START)
    for target_store, expected_error in (
        (store, "from after the start"),
        (initialized_store, "another job"),
    ):
        other_job(spark, example, SETTINGS, target_store.root)
        with pytest.raises(ValueError, match=expected_error):
            advance_index_until(spark, example, target_store, None)


def test_failure_between_table_writes_rolls_back_run(
    spark, example, store, monkeypatch
):
    def fail(_):
        raise OSError("disk full")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(economics_operators, "balance_metrics", fail)
        advance_index_until(spark, example, store, None)
    assert not any(
        map(store.exists, (tables.BALANCES, tables.ASSET_METRICS, tables.ECONOMICS))
    )

    advance_index_until(spark, example, store, None)
    assert rows_with_floats(store.read(tables.ECONOMICS)) == EXPECTED_ECONOMICS


def test_indexing_stops_at_first_missing_price(spark, tmp_path, store):
    data_dir = write_worked_example(
        tmp_path / "input", candle_pages=[page(1, {START + 7200: 0.25})]
    )
    assert not advance_index_until(spark, data_dir, store, None)
    assert store.read(tables.BALANCES).count() == 5
    assert store.read(tables.ECONOMICS).isEmpty()
