"""MVRV at daily prices, for all holdings and for cohorts by time since the last transfer."""

from __future__ import annotations

import datetime
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tallyline.functions.money import COIN_SUM_TYPE, UNIT_SUM_TYPE, coins, rounded_ratio
from tallyline.functions.times import DAY, ceil_to, utc_date
from tallyline.operators.intervals import sum_active_versions_by_group
from tallyline.operators.periods import Periods
from tallyline.operators.skew import skew_aware_join

_SIDES = ("old", "young")
_COHORT_KEYS = ("horizon_days", "side")
_DECIMAL_PLACES = 6


def value_at_last_move(latest_legs: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Value each balance at the price of the day it last moved, dropping days with no price."""
    balances = latest_legs.withColumns(
        {"day": utc_date("ts"), "balance": coins("balance")}
    )
    value = (col("balance") * col("price")).cast("double")
    return skew_aware_join(balances, daily_prices, "day", spread_by="address").select(
        "address", "ts", "day", "balance", "price", value.alias("realized_value")
    )


def snapshot_mvrv(valued_balances: DataFrame) -> DataFrame:
    """Compute one MVRV over all ``value_at_last_move`` rows, using the latest row's price."""
    per_day = valued_balances.groupBy("day", "price").agg(
        count("*").alias("addresses"),
        F.sum("balance").cast(COIN_SUM_TYPE).alias("balance"),
    )
    totals = per_day.agg(
        zeroifnull(F.sum("addresses")).alias("addresses"),
        F.sum("balance").cast(COIN_SUM_TYPE).alias("supply"),
        max_by("price", "day").alias("price"),
        F.sum(col("balance").cast("double") * col("price")).alias("realized_cap"),
    )
    market_cap = col("supply").cast("double") * col("price")
    mvrv = F.round(try_divide(market_cap, "realized_cap"), _DECIMAL_PLACES)
    return totals.select(
        "addresses",
        "supply",
        "price",
        market_cap.alias("market_cap"),
        "realized_cap",
        mvrv.alias("mvrv"),
    )


def compute_cohort_mvrv(
    legs: DataFrame,
    accounts: DataFrame,
    daily_prices: DataFrame,
    until: int,
    horizons: Collection[int],
) -> DataFrame:
    """Compute MVRV at ``until`` for legs older and younger than each horizon, given in days.

    Cohorts split legs rather than addresses, so an address can appear in both cohorts.
    """
    cohorts = []
    for horizon in horizons:
        is_old = col("ts") <= until - horizon * DAY
        for side, in_cohort in zip(_SIDES, (is_old, ~is_old)):
            latest_leg = F.max(when(in_cohort, _leg_struct())).alias("leg")
            cohorts.append(struct(*_cohort_columns(horizon, side), latest_leg))
    by_day = (
        legs.filter(col("ts") <= until)
        .groupBy("account_id")
        .agg(array(*cohorts).alias("cohorts"))
        .join(accounts, "account_id")
        .select("address", inline("cohorts"))
        .filter("leg IS NOT NULL")
        .groupBy("address", *_COHORT_KEYS)
        .agg(F.max("leg").alias("leg"))
        .groupBy(*_COHORT_KEYS, utc_date("leg.ts").alias("day"))
        .agg(count("*").alias("members"), F.sum("leg.balance").alias("balance"))
        .withColumn("ts", lit(until))
    )
    report_period = Periods(until - 1, until, step=1)
    return _aggregate_mvrv(by_day, daily_prices, report_period, horizons).drop("ts")


def compute_daily_cohort_mvrv(
    legs: DataFrame,
    accounts: DataFrame,
    daily_prices: DataFrame,
    days: Periods,
    horizons: Mapping[int, str],
) -> DataFrame:
    """Compute the equivalent of ``compute_cohort_mvrv`` at every midnight.

    ``horizons`` maps each horizon to the last date of its warm-up period, during which MVRV is null.

    To avoid regrouping the legs for every date, each leg gets a validity interval per cohort. It
    enters the young cohort at the next midnight and the old cohort one horizon later. It is
    superseded when a leg of the same address with a higher index enters the same cohort.
    """
    midnight = col("midnight")
    earlier = col("earlier_rival")
    later = col("later_rival")
    intervals = []
    for horizon in horizons:
        duration = horizon * DAY
        old = (when(earlier.isNull(), midnight + duration), later + duration)
        young = (
            greatest(midnight, earlier + duration),
            least(midnight + duration, later),
        )
        for side, (valid_from, valid_to) in zip(_SIDES, (old, young)):
            validity = valid_from.alias("valid_from"), valid_to.alias("valid_to")
            intervals.append(struct(*_cohort_columns(horizon, side), *validity))
    versions = (
        _get_daily_legs_with_bounds(legs.filter(col("ts") <= days.until), accounts)
        .select(utc_date("ts").alias("day"), "balance", inline(array(*intervals)))
        .filter("valid_from IS NOT NULL")
    )
    by_day = sum_active_versions_by_group(
        versions, days, [*_COHORT_KEYS, "day"], {"balance": col("balance")}
    )

    until_day = utc_date("ts")
    should_report_mvrv = lit(False)
    for horizon, warmup_end in horizons.items():
        is_after_warmup = until_day > datetime.date.fromisoformat(warmup_end)
        should_report_mvrv |= (col("horizon_days") == horizon) & is_after_warmup
    return _aggregate_mvrv(by_day, daily_prices, days, horizons).select(
        until_day.alias("until_day"),
        *_COHORT_KEYS,
        "addresses",
        "balance",
        when(should_report_mvrv, col("mvrv")).alias("mvrv"),
    )


def _get_daily_legs_with_bounds(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each address's latest leg per ``midnight``, with the bounds of its validity.

    ``earlier_rival`` and ``later_rival`` are the nearest midnights on either side whose leg has a
    higher index. When timestamps increase with the index, the former is null and the latter is the
    next entry, so only addresses with out-of-order legs need an array scan. Each address's array
    has at most one entry per day.
    """
    legs_by_address = (
        legs.groupBy("account_id", ceil_to("ts", DAY).alias("midnight"))
        .agg(F.max(_leg_struct()).alias("leg"))
        .join(accounts, "account_id")
        .groupBy("address")
        .agg(sort_array(collect_list(struct("midnight", "leg"))).alias("days"))
        .withColumn("in_order", sort_array("days.leg") == col("days.leg"))
    )

    def add_bounds(day: Column, index: Column) -> Column:
        def find_superseding_midnights(predicate) -> Column:
            return F.filter(
                "days", lambda other: predicate(other.midnight) & (other.leg > day.leg)
            ).midnight

        in_order = col("in_order")
        earlier = when(
            ~in_order,
            array_max(find_superseding_midnights(lambda ts: ts < day.midnight)),
        )
        later = when(in_order, get("days", index + 1).midnight).otherwise(
            array_min(find_superseding_midnights(lambda ts: ts >= day.midnight))
        )
        return struct(
            day.midnight.alias("midnight"),
            day.leg.ts.alias("ts"),
            day.leg.balance.alias("balance"),
            earlier.alias("earlier_rival"),
            later.alias("later_rival"),
        )

    return legs_by_address.select(inline(transform("days", add_bounds)))


def _aggregate_mvrv(
    by_day: DataFrame,
    daily_prices: DataFrame,
    periods: Periods,
    horizons: Collection[int],
) -> DataFrame:
    """Roll up totals by ``day`` of last transfer to one MVRV row per period and cohort."""
    all_cohorts = array(
        *(struct(*_cohort_columns(h, side)) for h in horizons for side in _SIDES)
    )
    cohort_spine = periods.ends(by_day.sparkSession).select("ts", inline(all_cohorts))
    # A price in cents has scale 6, which is preserved when multiplied by a precision-38 sum.
    cents = (col("price") * 100).cast("decimal(12,6)")
    market_value = F.sum("balance") * max_by(cents, "day")
    return (
        by_day.join(daily_prices, "day")
        .unionByName(cohort_spine, allowMissingColumns=True)
        .groupBy("ts", *_COHORT_KEYS)
        .agg(
            zeroifnull(F.sum("members")).alias("addresses"),
            zeroifnull(F.sum("balance")).cast(UNIT_SUM_TYPE).alias("balance"),
            rounded_ratio(
                market_value, F.sum(col("balance") * cents), _DECIMAL_PLACES
            ).alias("mvrv"),
        )
    )


def _leg_struct() -> Column:
    """Return a leg as a struct that sorts in ledger order."""
    return struct("tx_index", "step", "ts", "balance")


def _cohort_columns(horizon: int, side: str) -> tuple[Column, Column]:
    return lit(horizon).alias("horizon_days"), lit(side).alias("side")
