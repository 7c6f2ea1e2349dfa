"""Freshness and data quality reports for the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tallyline.ledger import Ledger
from tallyline.operators import audits, lateness, quality, replies
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks import tables
from tallyline.sinks.store import publish

# Maps each input table to the key and narrower column types of its relational load target.
LOAD_TARGETS = {
    "ledger_txns": (
        "txid",
        {"asset_id": "int", "amount": "bigint", "close_amount": "bigint"},
    ),
    "exchange_addresses": ("address", {}),
    "daily_prices": ("day_text", {"price": "decimal(8,4)"}),
}


def high_water_marks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return high-water marks for transactions, genesis balances, blocks and native candles."""
    ledger = Ledger(spark, data_dir, settings)
    native_candles = ledger.candles().filter(col("pair") == settings.native_pair)
    marks = (
        quality.get_high_water_mark(ledger.txns, "ledger_txns", "tx_index"),
        quality.get_high_water_mark(ledger.genesis, "genesis_balances", "tx_index"),
        quality.get_high_water_mark(ledger.blocks, "ledger_blocks", "block_no"),
        quality.get_high_water_mark(
            native_candles, "candles", "page_id", settings.candles_since
        ),
    )
    return reduce(DataFrame.unionByName, marks)


def completed_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each completed hour's close time, late-arriving row count and settle time."""
    ledger = Ledger(spark, data_dir, settings)
    return lateness.compute_hour_completeness(ledger.txns, ledger.hours)


def normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format transaction times as datetime, date and month/day/year strings and parse them back."""
    return quality.convert_time_formats(Ledger(spark, data_dir).txns)


def table_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, duplicate keys and overflows that would fail a load, per input column."""
    ledger = Ledger(spark, data_dir)
    reports = (
        quality.check_conformance(ledger.table(name), name, key, target_types)
        for name, (key, target_types) in LOAD_TARGETS.items()
    )
    return reduce(DataFrame.unionByName, reports)


def ledger_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full records of flagged transactions and return one row per failed check."""
    ledger = Ledger(spark, data_dir)
    flagged_txns = audits.flagged_transactions(ledger.txns, ledger.accounts)
    published_txns = publish(tables.FLAGGED_TRANSACTIONS, flagged_txns, output_dir)
    return published_txns.select(
        "tx_index", explode("reasons").alias("reason"), "ts", "txid"
    )


def balance_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose recorded balance does not match the previous balance plus net flow."""
    return audits.find_balance_gaps(Ledger(spark, data_dir).txns)


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile account service balances against ledger balances as of the fetch time."""
    ledger = Ledger(spark, data_dir)
    account_states = replies.account_states(
        replies.parse_replies(ledger.account_replies)
    )
    return audits.reconcile_balances(
        account_states, ledger.txns, ledger.accounts, ledger.genesis
    )
