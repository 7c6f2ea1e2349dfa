"""Watchlist queries that trace the flow of treasury funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.ledger import Ledger
from tallyline.operators import balances, replies, tracing, watchlist
from tallyline.operators.payments import resolve_listed_accounts
from tallyline.operators.skew import skew_aware_join
from tallyline.settings import DEFAULTS, Settings
from tallyline.sinks import tables
from tallyline.sinks.store import publish


def watchlist_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treasury addresses and, transitively, the addresses they were later closed into."""
    return _build_watchlist(Ledger(spark, data_dir))


def watchlist_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored watchlist with the expanded one, enriched with balance and status."""
    ledger = Ledger(spark, data_dir)
    watchlist_df = _build_watchlist(ledger)
    addresses = watchlist_df.select("address")
    accounts = resolve_listed_accounts(ledger.accounts, addresses)
    latest_balances = balances.latest_balances(ledger.legs(only=accounts), accounts)
    watchlist_replies = skew_aware_join(
        ledger.account_replies, addresses, "address", "left_semi", spread_by="reply_id"
    )
    account_states = replies.account_states(replies.parse_replies(watchlist_replies))
    enriched_df = watchlist.enrich_watchlist(
        watchlist_df, ledger.excluded, latest_balances, account_states
    )
    return publish(tables.WATCHLIST, enriched_df, output_dir)


def watchlist_outflows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return payments above the outflow threshold from treasury to non-treasury addresses."""
    ledger = Ledger(spark, data_dir, settings)
    return watchlist.find_outflows(
        ledger.txns, ledger.accounts, ledger.excluded, settings.large_outflow_coins
    )


def watchlist_payment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address reachable by treasury funds, with its arrival time and parent address."""
    ledger = Ledger(spark, data_dir)
    return watchlist.compute_payment_reach(
        ledger.txns, ledger.accounts, ledger.excluded, ledger.exchanges
    )


def watchlist_fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each address's balance that originated in the treasury."""
    ledger = Ledger(spark, data_dir)
    return tracing.compute_treasury_shares(
        ledger.txns, ledger.accounts, ledger.genesis, ledger.excluded
    )


def tracked_tradeable_supply(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute hourly tradeable supply, excluding the treasury and its close-to addresses."""
    ledger = Ledger(spark, data_dir, settings)
    watchlist_df = _build_watchlist(ledger)
    history = ledger.history_of(watchlist_df, ledger.hours)
    return watchlist.compute_tracked_supply(
        history, watchlist_df, ledger.hours, settings
    )


def _build_watchlist(ledger: Ledger) -> DataFrame:
    return watchlist.expand_watchlist(ledger.excluded, ledger.txns, ledger.accounts)
