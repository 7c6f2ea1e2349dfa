"""Payment extracts enriched with account addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.ledger import Ledger
from tallyline.operators import payments
from tallyline.settings import DEFAULTS, Settings


def resolved_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments from known senders, with account IDs resolved to addresses."""
    ledger = Ledger(spark, data_dir)
    return payments.resolve_payments(ledger.txns, ledger.accounts)


def payment_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment and party, with that party's recorded balance."""
    ledger = Ledger(spark, data_dir)
    return payments.build_payment_legs(ledger.txns, ledger.accounts)


def native_transfers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return native coin transfers with resolved addresses and values converted to coins."""
    ledger = Ledger(spark, data_dir, settings)
    return payments.get_native_transfers(
        ledger.txns, ledger.accounts, settings.last_checked_index, settings.clock()
    )


def large_payments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return payments above the size threshold, regardless of sender or receiver."""
    large_payments_df = payments.large_payments(
        Ledger(spark, data_dir).txns,
        settings.large_payment_coins,
        settings.last_checked_index,
    )
    return large_payments_df.select(
        "tx_index",
        "ts",
        "txid",
        "sender_id",
        "receiver_id",
        "close_id",
        "amount",
        "close_amount",
    )
