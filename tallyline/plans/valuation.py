"""Valuation queries comparing cost basis with market value: MVRV, profit and loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.ledger import Ledger
from tallyline.operators import balances, cohorts, profit
from tallyline.operators.holders import filter_holdings
from tallyline.settings import DEFAULTS, Settings


def value_at_last_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each address's latest balance at the daily price on the date it last moved."""
    ledger = Ledger(spark, data_dir)
    latest_balances = balances.latest_balances(ledger.legs(), ledger.accounts)
    return cohorts.value_at_last_move(latest_balances, ledger.daily_prices())


def snapshot_mvrv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single MVRV ratio over all latest balances."""
    return cohorts.snapshot_mvrv(value_at_last_move(spark, data_dir))


def cohort_mvrv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute MVRV for each horizon's old and young cohorts as of the report time."""
    ledger = Ledger(spark, data_dir, settings)
    return cohorts.compute_cohort_mvrv(
        ledger.legs(),
        ledger.accounts,
        ledger.daily_prices(),
        settings.cohort_report_time,
        settings.cohort_horizons,
    )


def daily_cohort_mvrv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute MVRV for each horizon's old and young cohorts as of each midnight."""
    ledger = Ledger(spark, data_dir, settings)
    return cohorts.compute_daily_cohort_mvrv(
        ledger.legs(),
        ledger.accounts,
        ledger.daily_prices(),
        ledger.hours.days(),
        settings.cohort_horizons,
    )


def supply_in_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily holder counts and supply in profit and in loss, excluding the treasury."""
    ledger = Ledger(spark, data_dir, settings)
    hours, prices = ledger.priced(ledger.hours)
    holdings = filter_holdings(
        balances.with_valuation(ledger.history(hours), prices), ledger.excluded
    )
    return profit.compute_supply_in_profit(holdings, prices, hours.days())


def daily_realized_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily realized profit, loss and holding time for coins spent by holders."""
    ledger = Ledger(spark, data_dir, settings)
    hours, prices = ledger.priced(ledger.hours)
    return profit.compute_realized_profit(
        balances.with_valuation(ledger.history(hours), prices), ledger.excluded
    )


def cost_basis_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bucket current non-treasury holdings by the price at which they last moved."""
    ledger = Ledger(spark, data_dir, settings)
    return profit.compute_cost_basis(
        filter_holdings(ledger.current_balances(), ledger.excluded)
    )
