"""Check that approximate queries stay within their stated error bounds."""

import math
from fractions import Fraction

import pytest

from tallyline.plans import estimates
from tallyline.plans.accounts_sql import ACCOUNT_APPEARANCES
from tallyline.plans.activity_sql import UTC_DATE
from tallyline.plans.balances_sql import DAILY_STATES
from tests.support.compare import rows, run_sql
from tests.support.ledgers import UNITS_PER_COIN, payment, write_ledger_tables

MONTH_SQL = f"date_trunc('month', {UTC_DATE})::DATE"


@pytest.fixture(params=["odd_ledger", "large_ledger"])
def ledger(request):
    return request.getfixturevalue(request.param)


def get_quantile_bounds(sorted_values, percentile):
    """Return the exact quantiles half a percentage point below and above ``percentile``."""
    ranks = (
        Fraction(2 * percentile + offset, 200) * len(sorted_values)
        for offset in (-1, 1)
    )
    return [sorted_values[math.ceil(rank) - 1] for rank in ranks]


def test_active_accounts(spark, ledger):
    exact = run_sql(
        ledger,
        f"""
        WITH seen AS ({ACCOUNT_APPEARANCES}), days AS (
            SELECT asset_id, day, count(*) FILTER (sends) AS tx_count FROM seen GROUP BY ALL
        )
        SELECT days.*, count(DISTINCT account_id) FILTER (seen.day = days.day) AS active_1d,
               count(DISTINCT account_id) AS active_30d
        FROM days JOIN seen
          ON seen.asset_id = days.asset_id AND seen.day BETWEEN days.day - 29 AND days.day
        GROUP BY ALL
        """,
    )
    estimated = rows(estimates.approx_active_accounts(spark, ledger))
    for actual, expected in zip(estimated, rows(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert all(abs(actual[i] - expected[i]) <= 0.05 * expected[i] for i in (3, 4))


def test_amount_quantiles(spark, ledger):
    exact = run_sql(
        ledger,
        f"""
        SELECT asset_id, {MONTH_SQL} AS month, list(amount::DOUBLE ORDER BY amount) FROM ledger_txns
        WHERE tx_type IN ('pay', 'axfer') AND amount > 0 GROUP BY ALL
        """,
    )
    estimated = rows(estimates.approx_amount_quantiles(spark, ledger))
    for actual, (*key, amounts) in zip(estimated, rows(exact), strict=True):
        assert actual[:3] == (*key, len(amounts))
        for percentile, value in zip((50, 90, 99), actual[3:]):
            low, high = get_quantile_bounds(amounts, percentile)
            assert low * (1 - 1e-9) <= value <= high * (1 + 1e-9)


def test_balance_quantiles(spark, ledger):
    exact = run_sql(
        ledger,
        f"""
        SELECT day, list(balance / {UNITS_PER_COIN} ORDER BY balance) FROM ({DAILY_STATES})
        WHERE balance > 0 GROUP BY day
        """,
    )
    estimated = rows(estimates.approx_balance_quantiles(spark, ledger))
    for actual, (day, balances) in zip(estimated, rows(exact), strict=True):
        assert actual[:2] == (day, len(balances))
        for percentile, value in zip((10, 50, 90, 99), actual[2:]):
            expected = balances[
                math.ceil(Fraction(percentile, 100) * len(balances)) - 1
            ]
            assert math.isclose(value, expected, rel_tol=0.015)


def test_heavy_senders_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = {2**60: 13_000, 2**60 + 1: 400, 3: 199}
    senders = [sender for sender, count in counts.items() for _ in range(count)]
    senders += range(100, 100 + 40_000 - len(senders))
    txns = [
        payment(index, index, sender, None, None)
        for index, sender in enumerate(senders)
    ]

    heavy_senders = estimates.approx_heavy_senders(
        spark, write_ledger_tables(tmp_path, ledger_txns=txns)
    )
    actual = rows(heavy_senders, "sender_id", "tx_count", "month_total")
    assert [sender for sender, *_ in actual] == [2**60, 2**60 + 1]
    assert all(
        abs(n - counts[sender]) <= 40 and total == 40_000 for sender, n, total in actual
    )
