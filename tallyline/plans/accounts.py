"""Account queries: activity, retention, profiles and network analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.ledger import Ledger
from tallyline.operators import accounts, exchanges, network
from tallyline.operators.payments import resolve_listed_accounts


def daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sending, receiving, active and new accounts per day."""
    return accounts.count_daily_active_accounts(Ledger(spark, data_dir).txns)


def account_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of accounts first seen in the same week."""
    return accounts.retention(Ledger(spark, data_dir).txns)


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the payments sent and received by each account."""
    ledger = Ledger(spark, data_dir)
    return accounts.with_address(
        accounts.build_account_profiles(ledger.txns), ledger.accounts
    )


def close_chain_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each closing to its final destination account by following subsequent closings."""
    return network.resolve_close_chains(Ledger(spark, data_dir).txns)


def account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that probably share an owner because one was closed into another."""
    ledger = Ledger(spark, data_dir)
    return network.cluster_accounts(
        ledger.txns, exchanges.wallets(ledger.accounts, ledger.exchanges)
    )


def owner_adjusted_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily payment volume, split into cross-owner and same-owner transfers."""
    ledger = Ledger(spark, data_dir)
    treasury = resolve_listed_accounts(
        ledger.accounts, ledger.excluded.select("address")
    )
    wallets = exchanges.wallets(ledger.accounts, ledger.exchanges)
    return network.aggregate_volume_by_ownership(ledger.txns, treasury, wallets)


def account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the payment network."""
    return network.compute_account_rank(Ledger(spark, data_dir).txns)
