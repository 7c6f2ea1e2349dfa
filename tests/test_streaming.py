"""Test each stream's stored output after each input batch. The query restarts for every batch."""

from collections import Counter
from dataclasses import replace
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest

from tallyline import Ledger
from tallyline.functions.times import HOUR
from tallyline.operators import activity as activity_operators
from tallyline.sinks import tables
from tallyline.sources.files import read_stream
from tallyline.streaming import activity, alerts, balances, index, prices
from tallyline.streaming.drops import get_dropped_counts
from tests.support.compare import rows_with_floats, rows
from tests.support.ledgers import (
    UNITS_PER_COIN,
    append_input_file,
    moment,
    page,
    payment,
)
from tests.support.worked_example import (
    EXPECTED_ECONOMICS,
    EXCHANGE,
    FUND,
    SETTINGS,
    START,
    TRANSACTIONS,
    A,
    B,
    C,
    D,
    write_worked_example,
)


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(spark, write_worked_example(tmp_path / "input"), SETTINGS)


@pytest.fixture
def deliver(spark, tmp_path, ledger, store):
    """Return a helper that appends rows to input tables and runs a job on all available data."""

    def run_job(job, ledger_txns, **other_inputs):
        streams = []
        for table_name, input_rows in {
            "ledger_txns": ledger_txns,
            **other_inputs,
        }.items():
            append_input_file(tmp_path, table_name, input_rows)
            streams.append(
                read_stream(spark, str(tmp_path / f"{table_name}.parquet"), table_name)
            )
        query = job(*streams, ledger, store).trigger(availableNow=True).start()
        query.awaitTermination()
        return query.recentProgress

    return run_job


def test_hourly_index_buffers_open_hour(deliver, store):
    for batch, closed_hours in (
        (TRANSACTIONS[:1], 0),
        (TRANSACTIONS[1:3], 1),
        (TRANSACTIONS[3:], 4),
    ):
        deliver(index.hourly_index, batch)
        assert (
            rows_with_floats(store.read(tables.ECONOMICS))
            == EXPECTED_ECONOMICS[:closed_hours]
        )
    deliver(
        index.hourly_index, [payment(7, START, A, B, 1), payment(8, START - 1, A, B, 1)]
    )
    assert rows(store.read(tables.PENDING_TRANSACTIONS), "tx_index") == [(6,)]
    assert rows(store.read(tables.LATE_TRANSACTIONS), "tx_index") == [(7,)]


def test_batch_replay_is_idempotent(deliver, store):
    deliver(balances.latest_balances, [payment(5, START, A, B, 1, (7, 8))])
    # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
    for commit_file in Path(store.root, "_checkpoint", "commits").iterdir():
        commit_file.unlink()
    deliver(balances.latest_balances, [payment(2, START, A, None, 1, (99,))])
    stored = rows(store.read(tables.LATEST_BALANCES), "address", "balance", "legs")
    assert stored == [("A", 7 * UNITS_PER_COIN, 2), ("B", 8 * UNITS_PER_COIN, 1)]


@pytest.mark.parametrize(
    "cuts", [[], [1], [2], [3], [4], [5], [6], range(1, 7)], ids=str
)
def test_metrics_and_late_rows_are_independent_of_batch_boundaries(
    deliver, ledger, store, cuts
):
    # (event time, ingestion time) offsets. Rows 2 and 6 arrive exactly when their hour closes.
    time_offsets = [(0, 10), (HOUR, 4000), (5, 4000), (6, 4001)]
    time_offsets += [(2 * HOUR, 8000), (7, 8000), (HOUR, 8000)]
    transactions = [
        payment(
            tx_index,
            START + event_offset,
            A,
            B,
            1,
            loaded_at=moment(START + load_offset),
        )
        for tx_index, (event_offset, load_offset) in enumerate(time_offsets)
    ]
    for start, stop in pairwise([0, *cuts, len(transactions)]):
        deliver(activity.closing_metrics, transactions[start:stop])
    expected = [(-1, START + hours * HOUR, 2, 2 * UNITS_PER_COIN) for hours in (1, 2)]
    assert rows(store.read(tables.ASSET_METRICS)) == expected[:1]

    activity.flush_closed_metrics(ledger, store)
    assert rows(store.read(tables.ASSET_METRICS)) == expected
    assert rows(store.read(tables.LATE_TRANSACTIONS), "tx_index") == [(3,), (5,)]


@pytest.mark.parametrize("patience, count, late", [(0, 2, 1), (600, 3, 0)])
def test_watermark_respects_configured_delay_and_ignores_future_dated_rows(
    deliver, ledger, store, patience, count, late
):
    ledger.settings = replace(SETTINGS, patience=patience)
    progress = deliver(
        activity.watermarked_metrics, [payment(8, 2**35, A, B, 1), TRANSACTIONS[0]]
    )
    progress += deliver(activity.watermarked_metrics, TRANSACTIONS[1:3])
    progress += deliver(
        activity.watermarked_metrics, [payment(9, START, A, B, 1), TRANSACTIONS[4]]
    )
    emitted = rows(store.read(tables.ASSET_METRICS), "ts", "count")
    assert emitted == [(START + HOUR, count), (START + 2 * HOUR, 1)]
    dropped_counts = sum(
        (Counter(get_dropped_counts(batch)) for batch in progress), Counter()
    )
    assert dropped_counts == Counter(late=late, future_dated=1)


def test_late_row_recomputes_only_affected_windows(spark, deliver, store, monkeypatch):
    hours = [0, 24, 25, 60, 61]
    deliver(
        activity.trailing_activity,
        [payment(h, START + h * HOUR, A, B, 1) for h in hours],
    )
    input_counts = []
    original_trailing_activity = activity_operators.trailing_activity

    def trailing_activity_spy(hourly_df, *args, **kwargs):
        input_counts.append(hourly_df.count())
        return original_trailing_activity(hourly_df, *args, **kwargs)

    monkeypatch.setattr(activity_operators, "trailing_activity", trailing_activity_spy)
    (progress,) = deliver(activity.trailing_activity, [payment(99, START, A, B, 1)])
    assert input_counts == [2] and not progress.stateOperators
    windows = rows(store.read(tables.TRAILING_ACTIVITY), "ts", "window_count")
    assert [count for _, count in windows] == [2, 3, 2, 1]
    assert spark.read.parquet(store.folders(tables.TRAILING_ACTIVITY)[-1]).count() == 2


def test_new_or_retracted_candles_reprice_payments(deliver, store):
    run_pricing = partial(deliver, prices.priced_payments)

    def read_usd_values():
        return [
            value
            for _, value in rows(store.read(tables.PRICED_PAYMENTS), "ts", "usd_value")
        ]

    cutoff_ts = 600 + SETTINGS.price_lookback
    run_pricing(
        [payment(ts, ts, A, B, 10) for ts in (700, cutoff_ts, cutoff_ts + 1)],
        candle_pages=[],
    )
    assert read_usd_values() == [None, None, None]
    run_pricing([], candle_pages=[page(1, {300: 0.1, 600: 0.2})])
    assert read_usd_values() == [2.0, 2.0, None]
    run_pricing([], candle_pages=[page(2, {600: None})])
    assert read_usd_values() == [1.0, None, None]


def test_deposit_alerts_deduplicate_by_txid_keeping_earliest_arrival(deliver, store):
    def make_deposit(tx_index, txid, load_ts):
        return payment(
            tx_index,
            START,
            A,
            EXCHANGE,
            2_000_000,
            txid=txid,
            loaded_at=moment(load_ts),
        )

    deliver(
        alerts.deposit_alerts,
        [make_deposit(5, "same", 20), make_deposit(6, "same", 10)],
    )
    deliver(
        alerts.deposit_alerts,
        [make_deposit(1, "same", 30), make_deposit(2, "other", 30)],
    )
    alert_rows = rows(store.read(tables.DEPOSIT_ALERTS), "txid", "tx_index")
    assert alert_rows == [("other", 2), ("same", 6)]


def test_payments_are_evaluated_against_point_in_time_watchlist(deliver, store):
    large_amount = SETTINGS.large_outflow_coins + 1
    deliver(
        alerts.watchlist_alerts, [payment(1, START, FUND, A, large_amount, close=A)]
    )
    second_batch = [
        payment(2, START, B, D, large_amount),
        payment(3, START, A, FUND, large_amount, close=B),
        payment(4, START, B, None, large_amount, close=C),
    ]
    deliver(alerts.watchlist_alerts, second_batch)
    assert rows(store.read(tables.WATCHLIST_ALERTS), "tx_index", "kind", "address") == [
        (1, "listed", "A"),
        (1, "outflow", "A"),
        (3, "listed", "B"),
        (4, "listed", "C"),
        (4, "outflow", None),
    ]
    watched = rows(store.read(tables.WATCHED_ADDRESSES), "depth", "address", "root")
    assert watched[-1] == (3, "C", "F")
