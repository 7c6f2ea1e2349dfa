"""Current balances and hourly balance history per address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.ledger import Ledger
from tallyline.operators import balances
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks import tables
from tallyline.sinks.store import publish


def latest_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest recorded balance for each address, with its source payment."""
    ledger = Ledger(spark, data_dir)
    return balances.latest_balances(ledger.legs(), ledger.accounts).drop("legs")


def current_balances(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write balances as of the last indexed hour, each valued at the hour of its last update."""
    ledger = Ledger(spark, data_dir, settings)
    return publish(tables.BALANCES, ledger.current_balances(), output_dir)


def balance_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return balance versions with validity intervals (SCD Type 2) for hourly as-of queries."""
    ledger = Ledger(spark, data_dir, settings)
    return ledger.history(ledger.hours).drop("price", "realized_cap")


def valued_balance_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return balance versions up to the last indexed hour, each with its price and realized cap."""
    ledger = Ledger(spark, data_dir, settings)
    hours, prices = ledger.priced(ledger.hours)
    history = balances.with_valuation(ledger.history(hours), prices)
    return history.select("address", "valid_from", "balance", "price", "realized_cap")


def system_balances_asof(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rewards pool and fee sink balances per completed hour, from the latest prior block."""
    ledger = Ledger(spark, data_dir, settings)
    return ledger.system_balances(ledger.hours)


def excluded_balances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each treasury address's balance and its change since genesis."""
    ledger = Ledger(spark, data_dir, settings)
    history = ledger.history_of(ledger.excluded, ledger.hours)
    return balances.listed_balances(history, ledger.excluded, ledger.genesis)


def month_end_balances(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write month-end snapshots of all balances, partitioned by month."""
    ledger = Ledger(spark, data_dir, settings)
    snapshots = balances.month_end_balances(ledger.history(ledger.hours), ledger.hours)
    return publish(tables.MONTH_END_BALANCES, snapshots, output_dir)
