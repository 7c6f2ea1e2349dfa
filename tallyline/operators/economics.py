"""Hourly economic metrics: balance distribution, supply and valuation.

Each metric is a sum over addresses, so all hours are computed in one pass over the balance
history by calling ``sum_active_versions`` with the measures defined here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, lit, stddev_samp, when

from tallyline.functions import valuation
from tallyline.functions.columns import ColumnOrName, alias_columns
from tallyline.functions.money import (
    COIN_SUM_TYPE,
    MONEY_TYPE,
    coins,
    mean_in_coins,
    round_to_cents,
    to_stored_price,
    units,
)
from tallyline.settings import WEALTH_TIERS, Settings

# Minimum number of earlier hourly market caps required to compute a z-score.
MIN_HOURS_FOR_DEVIATION = 3

_TIER_COLUMNS = {
    f"addresses_over_{tier}": threshold for tier, threshold in WEALTH_TIERS.items()
}


def flag_excluded(history: DataFrame, excluded: DataFrame) -> DataFrame:
    """Add ``is_excluded`` for ``supply_measures``: true for treasury addresses, otherwise null."""
    exclusion_flags = excluded.select("address", lit(True).alias("is_excluded"))
    return history.join(exclusion_flags, "address", "left")


def distribution_measures(settings: Settings) -> dict[str, Column]:
    """Return the per-balance expressions to sum for ``balance_metrics``."""
    balance = col("balance")
    in_band = balance.between(*map(units, settings.average_band))
    return {
        **{
            name: (balance > units(limit)).cast("bigint")
            for name, limit in _TIER_COLUMNS.items()
        },
        "addresses_count": lit(1).cast("bigint"),
        "band_addresses": in_band.cast("bigint"),
        "band_balance": when(in_band, balance),
    }


def supply_measures() -> dict[str, Column]:
    """Return the expressions to sum over valued balances for ``supply``."""
    is_excluded = col("is_excluded")
    return {
        "all_balance": col("balance"),
        "all_realized": col("realized_cap"),
        "excluded_balance": when(is_excluded, col("balance")),
        "excluded_realized": when(is_excluded, col("realized_cap")),
    }


def balance_metrics(totals: DataFrame) -> DataFrame:
    """Return address counts, overall and above each wealth threshold, and the in-band mean balance."""
    average = mean_in_coins("band_balance", "band_addresses")
    return totals.select(
        "ts", *_TIER_COLUMNS, "addresses_count", average.alias("average_balance")
    )


def tradeable_supply(treasury_units: ColumnOrName, settings: Settings) -> Column:
    """Return the total supply minus treasury holdings, in coins."""
    return (settings.total_supply - coins(treasury_units, MONEY_TYPE)).cast(MONEY_TYPE)


def supply(totals: DataFrame, settings: Settings) -> DataFrame:
    """Compute circulating supply, tradeable supply and the realized cap excluding the treasury.

    The realized cap is rounded both before and after subtracting the treasury's share.
    """
    realized_cap = round_to_cents(
        round_to_cents("all_realized") - col("excluded_realized")
    )
    return totals.select(
        "ts",
        coins("all_balance", COIN_SUM_TYPE).alias("circulating_supply"),
        tradeable_supply("excluded_balance", settings).alias("tradeable_supply"),
        coins(realized_cap, MONEY_TYPE).alias("realized_cap"),
    )


def add_market_cap_stddev(market_caps: DataFrame) -> DataFrame:
    """Add ``deviation``, the sample standard deviation of market cap over all earlier hours."""
    prior_window = Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    has_min_hours = count("market_cap").over(prior_window) >= MIN_HOURS_FOR_DEVIATION
    stddev = when(
        has_min_hours, stddev_samp("market_cap").over(prior_window)
    ).otherwise(0.0)
    return market_caps.withColumn("deviation", stddev)


def economics(
    supplies: DataFrame,
    prices: DataFrame,
    volumes: DataFrame,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Build the valuation table from three tables with one row per hour.

    Args:
        supplies: The result of ``supply``.
        prices: The result of ``prices.hourly_prices``.
        volumes: The result of ``activity.trailing_volume``.
        earlier: The stored valuation rows of all previous hours, for incremental runs.
    """
    market_caps = (
        supplies.join(broadcast(prices.select("ts", "price")), "ts")
        .join(broadcast(volumes), "ts")
        .withColumn("market_cap", valuation.market_cap("tradeable_supply", "price"))
    )
    if earlier is not None:
        market_caps = market_caps.unionByName(
            earlier.select("ts", "market_cap"), allowMissingColumns=True
        )
    volume = coins("window_volume", "decimal(38,6)")
    indicators = {
        "mvrv_ratio": valuation.mvrv_ratio("market_cap", "realized_cap"),
        "mvrv_zscore": valuation.mvrv_zscore("market_cap", "realized_cap", "deviation"),
        "realized_price": valuation.realized_price("realized_cap", "tradeable_supply"),
        "token_velocity": valuation.token_velocity(volume, "tradeable_supply"),
        "nvt": valuation.nvt("market_cap", volume),
        "price": to_stored_price("price"),
    }
    return (
        add_market_cap_stddev(market_caps)
        .filter("tradeable_supply IS NOT NULL")
        .select(
            "ts",
            "tradeable_supply",
            "realized_cap",
            "market_cap",
            *alias_columns(indicators),
        )
    )
