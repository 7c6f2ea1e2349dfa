"""Tests for column expressions on rounding, parsing and time zone edge cases."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, struct

from tallyline.functions import money, times, valuation
from tallyline.operators.periods import Periods, get_elapsed_hours
from tests.support.ledgers import make_df


def evaluate_expression(spark, schema, values, expression):
    return [
        row[0] for row in make_df(spark, schema, values).select(expression).collect()
    ]


def decimal_amounts(min_cents, max_cents):
    return st.integers(min_cents, max_cents).map(lambda cents: Decimal(cents) / 100)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(decimal_amounts(-(10**13), 10**13), decimal_amounts(1, 10**13)),
        min_size=30,
    )
)
def test_ratios_round_once_with_ties_away_from_zero(spark, pairs):
    pairs = [*pairs, (Decimal("24.45"), Decimal(100)), (Decimal("-0.01"), Decimal(20))]
    ratios = [Fraction(a) / Fraction(b) for a, b in pairs]
    expected = [int(r * 1000 + Fraction(1 if r > 0 else -1, 2)) / 1000 for r in ratios]
    ratio = money.rounded_ratio("a", "b", 3)
    actual = evaluate_expression(
        spark, "a decimal(24,2), b decimal(24,2)", pairs, ratio
    )
    assert actual == pytest.approx(expected, rel=1e-15)


def test_sum_just_below_half_cent_is_not_double_rounded(spark):
    in_dollars = money.coins(money.round_to_cents("x"), money.MONEY_TYPE)
    values = [(Decimal("4999.6"),), (Decimal(5000),), (Decimal(-5000),)]
    assert evaluate_expression(spark, "x decimal(38,4)", values, in_dollars * 100) == [
        0,
        1,
        -1,
    ]


def test_realized_cap_uses_unrounded_price(spark):
    price_and_value = struct(
        money.to_stored_price("p"), valuation.realized_value("b", "p")
    )
    values = [(1_000_000, Decimal("0.123456"))]
    assert evaluate_expression(
        spark, "b decimal(24,0), p decimal(12,8)", values, price_and_value
    ) == [(Decimal("0.1235"), Decimal("123456.0000"))]


def test_indicators_handle_division_by_zero(spark):
    indicators = array(
        valuation.mvrv_ratio("cap", "zero"),
        valuation.mvrv_zscore("cap", "zero", "zero"),
        valuation.realized_price("cap", "zero"),
        valuation.token_velocity("cap", "zero"),
        valuation.nvt("cap", "zero"),
    )
    schema = "cap decimal(24,2), zero decimal(24,2)"
    assert evaluate_expression(spark, schema, [(5, 0)], indicators) == [
        [None, None, None, None, 0.0]
    ]


def test_hour_bucket_includes_start_and_excludes_end(spark):
    timestamps = [(-1,), (0,), (3599,), (3600,)]
    assert evaluate_expression(
        spark, "ts bigint", timestamps, times.hour_end("ts")
    ) == [0, 3600, 3600, 7200]


def test_datetime_in_session_time_zone_dst_gap_round_trips(spark):
    text = times.datetime_text("ts")
    round_trip = struct(text, times.parse_datetime(text))
    assert evaluate_expression(
        spark, "ts bigint", [(1552185000,), (-1,)], round_trip
    ) == [
        ("2019-03-10 02:30:00", 1552185000),
        ("1969-12-31 23:59:59", -1),
    ]


def test_parse_mdy_accepts_only_valid_dates(spark):
    invalid = [
        "9/31/2019",
        "2/29/2019",
        "2019-06-05",
        "6/5/19",
        "6/5/2019\n",
        " 6/5/2019",
        "٦/5/2019",
    ]
    texts = [(text,) for text in ("6/5/2019", "06/05/2019", *invalid, None)]
    expected = [date(2019, 6, 5)] * 2 + [None] * (len(invalid) + 1)
    assert (
        evaluate_expression(spark, "text string", texts, times.parse_mdy("text"))
        == expected
    )


@pytest.mark.parametrize(
    ("reached", "now", "hours"),
    [
        (None, 10**6, 0),
        (0, 10**6, 0),
        (7199, 10**6, 0),
        (7200, 10**6, 1),
        (10**6, 10801, 2),
    ],
)
def test_hour_is_complete_once_ledger_and_clock_reach_its_end(reached, now, hours):
    assert len(get_elapsed_hours(3600, reached, now)) == hours


def test_periods_exceeding_broadcast_limit_are_rejected():
    with pytest.raises(ValueError):
        Periods(0, 3600 * 10**7)
