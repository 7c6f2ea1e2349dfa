"""Edge-case tests for each metric definition, using minimal inputs."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tallyline.functions.times import DAY, HOUR
from tallyline.operators.economics import add_market_cap_stddev
from tallyline.plans import activity, balances, exchanges, prices, valuation
from tallyline.settings import DEFAULTS
from tests.support.compare import rows_with_floats, rows
from tests.support.ledgers import (
    UNITS_PER_COIN,
    make_df,
    page,
    payment,
    write_ledger_tables,
)

START = DEFAULTS.start
ACCOUNTS = [(1, "A"), (2, "B"), (3, "FEE_SINK")]


@pytest.fixture
def ledger(tmp_path):
    return lambda txns, **other_tables: write_ledger_tables(
        tmp_path, ledger_txns=txns, ledger_accounts=ACCOUNTS, **other_tables
    )


@pytest.mark.parametrize(
    ("null_as_zero", "lone_volume"), [(False, None), (True, 5 * UNITS_PER_COIN)]
)
def test_volume_adds_amount_and_close_amount_sums(
    spark, ledger, null_as_zero, lone_volume
):
    amounts = [(0, 5, None), (0, 7, 1), (1, 5, None), (2, 0, 0)]
    txns = [
        payment(i, START + h * HOUR, 1, 2, a, swept=c)
        for i, (h, a, c) in enumerate(amounts)
    ]
    settings = replace(DEFAULTS, null_as_zero=null_as_zero)
    metrics = activity.hourly_asset_metrics(spark, ledger(txns), settings)
    assert [volume for _, volume in rows(metrics, "ts", "volume")] == [
        13 * UNITS_PER_COIN,
        lone_volume,
    ]


@pytest.mark.parametrize(("lookback", "hours"), [(DAY, 25), (DAY - HOUR, 24)])
def test_trailing_window_bounds_are_inclusive(spark, ledger, lookback, hours):
    txns = [payment(hour, START + hour * HOUR, 1, 2, 1) for hour in range(27)]
    settings = replace(DEFAULTS, volume_lookback=lookback)
    assert (
        rows(activity.trailing_volume(spark, ledger(txns), settings))[-1][-1]
        == hours * UNITS_PER_COIN
    )


def test_stddev_requires_three_prior_hours_with_nonzero_variance(spark):
    market_caps = make_df(
        spark, "ts bigint, market_cap decimal(24,2)", enumerate([7, 7, 7, 9, 1])
    )
    stddevs = [
        value
        for _, value in rows(add_market_cap_stddev(market_caps), "ts", "deviation")
    ]
    assert stddevs == [0, 0, 0, 0, 1]


def test_prices_switch_source_at_cutover_and_expire_after_lookback(spark, ledger):
    cutover = DEFAULTS.price_cutover
    data_dir = ledger(
        [payment(1, cutover + HOUR, 1, 2, 1)],
        daily_prices=[("9/17/2019", Decimal("0.3")), ("9/18/2019", Decimal("0.4"))],
        candle_pages=[
            page(1, {cutover - 12 * HOUR: 0.5, cutover: None, cutover + HOUR + 1: 0.6})
        ],
    )
    assert rows_with_floats(prices.hourly_price(spark, data_dir))[-3:] == [
        (cutover - HOUR, "daily", 0.3, cutover - DAY),
        (cutover, "candle", 0.5, cutover - 12 * HOUR),
        (cutover + HOUR, "candle", None, None),
    ]


def test_latest_balances_prefer_later_role_and_skip_payments_from_unknown_senders(
    spark, ledger
):
    txns = [
        payment(1, START, 1, 1, 5, (10, 15)),
        payment(2, START, 2, 99, 5, (20, 25, None), close=2),
        payment(3, START, 99, 1, 5, (30, 35)),
    ]
    latest = rows(balances.latest_balances(spark, ledger(txns)), "address", "balance")
    assert latest == [("A", 15 * UNITS_PER_COIN), ("B", 20 * UNITS_PER_COIN)]


def test_blocks_update_but_never_insert_system_addresses(spark, ledger):
    txns = [
        payment(7, START + HOUR, 1, 3, 5, (None, 5)),
        payment(8, START + 3 * HOUR, 1, 2, 0),
    ]
    history = balances.balance_history(
        spark, ledger(txns, ledger_blocks=[(1, START, 100, 200)])
    )
    assert rows(history) == [
        (
            "FEE_SINK",
            START + 2 * HOUR,
            START + 3 * HOUR,
            7,
            START,
            "special_address",
            200,
        ),
        ("FEE_SINK", START + 3 * HOUR, None, 7, START, "special_address", 200),
    ]


def test_deposits_match_on_receiver_and_apply_threshold_per_amount(spark, ledger):
    threshold = DEFAULTS.large_payment_coins
    txns = [
        payment(1, START, 1, 2, threshold, close=2, swept=threshold),
        payment(2, START, 1, 1, 0, close=2, swept=threshold + 1),
        payment(3, START, 1, 2, 0, close=1, swept=threshold + 1),
    ]
    deposits = exchanges.exchange_deposits(
        spark, ledger(txns, exchange_addresses=[("B",)])
    )
    assert rows(deposits, "tx_index") == [(3,)]


def test_address_can_be_in_both_cohorts(spark, ledger):
    report_time = DEFAULTS.cohort_report_time
    txns = [
        payment(1, report_time - 31 * DAY, 2, None, 0, (30,)),
        payment(2, report_time - 30 * DAY, 1, None, 0, (10,)),
        payment(3, report_time, 1, None, 0, (20,)),
    ]
    price_rows = [
        ("11/14/2019", Decimal(1)),
        ("11/15/2019", Decimal(2)),
        ("12/15/2019", Decimal(3)),
    ]
    assert rows(
        valuation.cohort_mvrv(spark, ledger(txns, daily_prices=price_rows))
    ) == [
        (30, "old", 2, 40 * UNITS_PER_COIN, 1.6),
        (30, "young", 1, 20 * UNITS_PER_COIN, 1.0),
        (60, "old", 0, 0, None),
        (60, "young", 2, 50 * UNITS_PER_COIN, 1.666667),
    ]
