"""Valuation metrics derived from supply, price, realized cap and volume."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from tallyline.functions.columns import ColumnOrName, as_column
from tallyline.functions.money import MONEY_TYPE, rounded_ratio

_DECIMAL_PLACES = 3


def realized_value(balance: ColumnOrName, price: ColumnOrName) -> Column:
    """Return an address's realized cap in microdollars: base units times the unrounded price."""
    return (as_column(balance) * as_column(price)).cast("decimal(28,4)")


def market_cap(supply: ColumnOrName, price: ColumnOrName) -> Column:
    """Return the value of the supply at the current price, in dollars."""
    return (as_column(supply) * as_column(price)).cast(MONEY_TYPE)


def realized_price(realized_cap: ColumnOrName, supply: ColumnOrName) -> Column:
    """Return the average price at which the supply last moved."""
    return rounded_ratio(realized_cap, supply, _DECIMAL_PLACES)


def mvrv_ratio(market_value: ColumnOrName, realized_cap: ColumnOrName) -> Column:
    """Divide market value by realized value; null unless the realized value is positive."""
    return when(
        as_column(realized_cap) > 0,
        rounded_ratio(market_value, realized_cap, _DECIMAL_PLACES),
    )


def mvrv_zscore(
    market_value: ColumnOrName, realized_cap: ColumnOrName, stddev: ColumnOrName
) -> Column:
    """Return market value minus realized value, in standard deviations."""
    excess = (as_column(market_value) - as_column(realized_cap)).cast("double")
    return F.round(try_divide(excess, stddev), _DECIMAL_PLACES)


def token_velocity(volume: ColumnOrName, supply: ColumnOrName) -> Column:
    """Return transfer volume as a fraction of supply. ``volume`` is in coins."""
    return rounded_ratio(volume, supply, _DECIMAL_PLACES)


def nvt(market_value: ColumnOrName, volume: ColumnOrName) -> Column:
    """Return the NVT ratio (network value per coin transferred); 0 if there is no volume."""
    return when(
        as_column(volume) > 0, rounded_ratio(market_value, volume, _DECIMAL_PLACES)
    ).otherwise(0.0)
