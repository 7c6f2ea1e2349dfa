"""Exact arithmetic on monetary amounts. Rounding is always half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, try_mod, zeroifnull

from tallyline.functions.columns import ColumnOrName, as_column

UNITS_PER_COIN = 1_000_000

UNIT_SUM_TYPE = "decimal(38,0)"
COIN_SUM_TYPE = "decimal(30,6)"
MONEY_TYPE = "decimal(24,2)"


def coins(base_units: ColumnOrName, data_type: str = "decimal(24,6)") -> Column:
    """Convert base units to coins. Multiplies because decimal division would lose precision."""
    return (as_column(base_units) * lit(Decimal(1) / UNITS_PER_COIN)).cast(data_type)


def units(whole_coins: int) -> Column:
    """Convert a number of coins to a literal in base units."""
    return lit(Decimal(whole_coins * UNITS_PER_COIN))


def round_to_cents(micros: ColumnOrName) -> Column:
    """Round a value in micros (millionths) to the nearest cent, keeping the result in micros.

    Round before scaling to avoid double rounding: Spark would otherwise reduce the scaled value to
    six decimal places first.
    """
    return F.round(micros, -4)


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the truncated decimal quotient, which may exceed 64 bits; null on division by zero."""
    return try_divide(as_column(dividend) - try_mod(dividend, divisor), divisor)


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, decimal_places: int
) -> Column:
    """Divide two decimals of scale at most 6, rounding exactly once; null on division by zero."""
    scale_factor = 10 ** (decimal_places + 1)
    scaled_quotient = integer_divide(as_column(dividend) * scale_factor, divisor)
    return F.round(scaled_quotient, -1).cast("double") / scale_factor


def mean_in_coins(unit_sum: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean in coins to two decimal places; null if ``count`` is 0."""
    return coins(integer_divide(unit_sum, count), MONEY_TYPE)


def to_stored_price(price: ColumnOrName) -> Column:
    """Cast a quoted price to the four decimal places used in stored tables."""
    return as_column(price).cast("decimal(8,4)")


def total_debit_units() -> Column:
    """Return the total debited from a transaction's sender, treating null amounts as 0."""
    return zeroifnull("amount") + zeroifnull("close_amount")
