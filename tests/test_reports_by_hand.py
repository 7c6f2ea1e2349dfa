"""Check reports against hand-calculated values, independently of the reference SQL."""

from datetime import date
from decimal import Decimal

import pytest

from tallyline.functions.times import DAY, HOUR, WEEK
from tallyline.plans import accounts, activity, holders, quality, valuation
from tallyline.settings import DEFAULTS
from tests.support.compare import rows_with_floats, rows
from tests.support.ledgers import (
    UNITS_PER_COIN,
    make_genesis_row,
    payment,
    write_ledger_tables,
)

START = DEFAULTS.start
SATURDAY, SUNDAY, MONDAY = (date(2019, 6, day) for day in (15, 16, 17))


@pytest.fixture(scope="module")
def weekend(tmp_path_factory):
    """Write a ledger in which A, B and C start with 60, 20 and 20 coins.

    Early on Sunday, at a price of 0.4, A pays 10 coins to a new account, D.
    """
    genesis = [
        ("T", 900, "0"),
        ("A", 60, "0.1"),
        ("B", 20, "0.3"),
        ("C", 20, "0.5"),
        ("Z", 0, "0"),
    ]
    return write_ledger_tables(
        tmp_path_factory.mktemp("weekend"),
        genesis_balances=[
            make_genesis_row(address, coins * UNITS_PER_COIN, price)
            for address, coins, price in genesis
        ],
        excluded_addresses=[("T",)],
        ledger_accounts=[(1, "A"), (4, "D")],
        ledger_txns=[
            payment(1, START + DAY + 5, 1, 4, 10, (50, 10)),
            payment(2, START + 2 * DAY, 1, 4, 50, (0, 60)),
        ],
        daily_prices=[
            (f"6/{day}/2019", Decimal(price))
            for day, price in enumerate(["0.2", "0.4", "0.3"], 15)
        ],
    )


def test_rich_list_breaks_ties_by_address(spark, weekend):
    assert rows(
        holders.daily_rich_list(spark, weekend), "day", "place", "address", "share"
    ) == [
        (SATURDAY, 1, "A", 0.6),
        (SATURDAY, 2, "B", 0.2),
        (SATURDAY, 3, "C", 0.2),
        (SUNDAY, 1, "A", 0.5),
        (SUNDAY, 2, "B", 0.2),
        (SUNDAY, 3, "C", 0.2),
        (SUNDAY, 4, "D", 0.1),
    ]


def test_majority_requires_more_than_half_of_supply(spark, weekend):
    gini = 2 * (1 * 10 + 2 * 20 + 3 * 20 + 4 * 50) / (4 * 100) - 5 / 4
    assert rows(holders.holder_concentration(spark, weekend)) == [
        (
            START + 2 * DAY,
            4,
            100 * UNITS_PER_COIN,
            pytest.approx(gini),
            20 * UNITS_PER_COIN,
            0.5,
            2,
        )
    ]


def test_payment_resets_holding_age_of_sender_and_receiver(spark, weekend):
    assert rows(holders.holding_age_bands(spark, weekend)) == [
        (SATURDAY, 1, 3, 100 * UNITS_PER_COIN, 1.0),
        (SUNDAY, 0, 2, 60 * UNITS_PER_COIN, 0.6),
        (SUNDAY, 1, 2, 40 * UNITS_PER_COIN, 0.4),
    ]


def test_break_even_holder_is_neither_in_profit_nor_in_loss(spark, weekend):
    assert rows_with_floats(valuation.supply_in_profit(spark, weekend)) == [
        (
            SATURDAY,
            0.4,
            3,
            2,
            1,
            100 * UNITS_PER_COIN,
            80 * UNITS_PER_COIN,
            20 * UNITS_PER_COIN,
            0.8,
        ),
        (SUNDAY, 0.3, 4, 0, 3, 100 * UNITS_PER_COIN, 0, 80 * UNITS_PER_COIN, 0.0),
    ]


def test_realized_profit_counts_only_spent_coins(spark, weekend):
    ((day, *metrics),) = rows_with_floats(
        valuation.daily_realized_profit(spark, weekend)
    )
    assert (day, metrics) == (SUNDAY, pytest.approx([1, 10, 3, 0, 10 * 25 / 24, 4]))


def test_account_stays_in_cohort_after_inactive_week(spark, tmp_path):
    transfers = [(START, 1, 2), (START + 2 * DAY, 1, 3), (START + 2 * DAY + WEEK, 2, 3)]
    txns = [payment(i, *transfer, 1) for i, transfer in enumerate(transfers)]
    assert rows(
        accounts.account_retention(
            spark, write_ledger_tables(tmp_path, ledger_txns=txns)
        )
    ) == [
        (date(2019, 6, 10), 0, 2, 2, 1.0),
        (date(2019, 6, 10), 1, 1, 2, 0.5),
        (date(2019, 6, 10), 2, 1, 2, 0.5),
        (MONDAY, 0, 1, 1, 1.0),
        (MONDAY, 1, 1, 1, 1.0),
    ]


def test_leaderboard_tracks_rank_changes_and_rollup_picks_earliest_peak(
    spark, tmp_path
):
    transfers = [(0, 7), (HOUR, 7), (HOUR, 8), (DAY - 1, 8), (DAY, 8), (DAY + HOUR, 9)]
    txns = [
        payment(i, START + offset, 1, 2, 1, asset_id=asset)
        for i, (offset, asset) in enumerate(transfers)
    ]
    data_dir = write_ledger_tables(tmp_path, ledger_txns=txns)
    assert rows(activity.asset_leaderboard(spark, data_dir)) == [
        (SATURDAY, 1, 7, 2, 1, 0.5, None),
        (SATURDAY, 2, 8, 2, 1, 0.5, None),
        (SUNDAY, 1, 8, 1, 1, 0.5, 2),
        (SUNDAY, 2, 9, 1, 1, 0.5, None),
    ]
    assert rows(
        activity.asset_metrics_rollup(spark, data_dir).filter("asset_id >= 8")
    ) == [
        (8, "2019-06", "month", 3, 3 * UNITS_PER_COIN, 3, 0, START + 2 * HOUR, 1),
        (8, "2019-06-15", "day", 2, 2 * UNITS_PER_COIN, 2, 0, START + 2 * HOUR, 1),
        (8, "2019-06-16", "day", 1, UNITS_PER_COIN, 1, 0, START + 25 * HOUR, 1),
        (8, "all", "all", 3, 3 * UNITS_PER_COIN, 3, 0, START + 2 * HOUR, 1),
    ]


def test_dangling_account_rank_is_redistributed_to_all_accounts(spark, tmp_path):
    txns = [payment(1, 0, 1, 2, 5), payment(2, 0, 1, 2, 9), payment(3, 0, 2, 1, 0)]
    ranks = rows(
        accounts.account_rank(spark, write_ledger_tables(tmp_path, ledger_txns=txns))
    )
    sender_rank = 0.5 / 1.425
    assert ranks == [
        (1, 0, 1, pytest.approx(sender_rank)),
        (2, 1, 0, pytest.approx(1 - sender_rank)),
    ]


def test_balance_audit_flags_only_gaps_larger_than_one_coin(spark, tmp_path):
    txns = [payment(1, 0, 1, 2, 5, (50, 5)), payment(2, 0, 1, 2, 5, (44, 12))]
    gaps = rows(
        quality.balance_continuity_audit(
            spark, write_ledger_tables(tmp_path, ledger_txns=txns)
        )
    )
    assert gaps == [
        (
            2,
            2,
            5 * UNITS_PER_COIN,
            12 * UNITS_PER_COIN,
            5 * UNITS_PER_COIN,
            2 * UNITS_PER_COIN,
        )
    ]


def test_transfer_is_classified_by_first_matching_ownership_rule(spark, tmp_path):
    transfers = [(1, 1, 1), (1, 2, 2), (3, 4, 4), (5, 6, 8), (77, 88, 16), (1, 3, 32)]
    txns = [payment(i, START, *transfer) for i, transfer in enumerate(transfers)]
    data_dir = write_ledger_tables(
        tmp_path,
        ledger_txns=[*txns, payment(9, START + WEEK, 88, None, None, close=77)],
        ledger_accounts=list(enumerate("ABCDEF", 1)),
        excluded_addresses=[("A",), ("B",)],
        exchange_addresses=[
            ("C", "x"),
            ("D", "x"),
            ("D", "y"),
            ("E", None),
            ("F", "unknown"),
        ],
    )
    assert rows(
        accounts.owner_adjusted_volume(spark, data_dir), "kind", "moves", "volume"
    ) == [
        ("cluster", 1, 16 * UNITS_PER_COIN),
        ("exchange", 1, 4 * UNITS_PER_COIN),
        ("self", 1, UNITS_PER_COIN),
        ("transfer", 2, 40 * UNITS_PER_COIN),
        ("treasury", 1, 2 * UNITS_PER_COIN),
    ]
