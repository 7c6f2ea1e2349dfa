"""Deposits, flows and reserves of known exchanges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.ledger import Ledger
from tallyline.operators import exchanges
from tallyline.settings import DEFAULTS, Settings


def exchange_deposits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return large payments into exchange wallets, with the wallet owner."""
    ledger = Ledger(spark, data_dir, settings)
    wallets = exchanges.wallets(ledger.accounts, ledger.exchanges)
    deposits = exchanges.deposits(ledger.txns, ledger.accounts, wallets, settings)
    return deposits.select(*exchanges.DEPOSIT_COLUMNS)


def exchange_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily inflow, outflow and net flow per exchange, in base units."""
    ledger = Ledger(spark, data_dir)
    return exchanges.compute_net_flows(
        ledger.txns, exchanges.wallets(ledger.accounts, ledger.exchanges)
    )


def exchange_reserves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return end-of-day reserves per exchange, in base units."""
    ledger = Ledger(spark, data_dir, settings)
    history = ledger.history_of(ledger.exchanges, ledger.hours)
    return exchanges.compute_reserves(history, ledger.exchanges, ledger.hours.days())
