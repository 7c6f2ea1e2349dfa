"""Streaming alerts for exchange deposits and treasury outflows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from tallyline.functions.money import units
from tallyline.ledger import Ledger
from tallyline.operators import exchanges, watchlist
from tallyline.operators.payments import get_account_lookup, exceeds_threshold, payments
from tallyline.sinks import tables
from tallyline.sinks.store import Store
from tallyline.streaming.sink import build_store_writer


def deposit_alerts(txns: DataFrame, ledger: Ledger, store: Store) -> DataStreamWriter:
    """Record large exchange deposits, deduplicating by txid and keeping the first to arrive.

    The alerts table serves as the deduplication state, so duplicates may arrive any time apart.
    """

    def process_batch(batch_df: DataFrame) -> None:
        current_ledger = ledger.refreshed()
        wallets_df = exchanges.wallets(
            current_ledger.accounts, current_ledger.exchanges
        )
        deposit = struct(*exchanges.DEPOSIT_COLUMNS)
        deduplicated_df = (
            exchanges.deposits(
                batch_df, current_ledger.accounts, wallets_df, ledger.settings
            )
            .groupBy("txid")
            .agg(min_by(deposit, struct("loaded_at", "tx_index")).alias("deposit"))
        )
        store.insert_if_absent(
            tables.DEPOSIT_ALERTS, deduplicated_df.select("deposit.*")
        )

    return build_store_writer(
        txns.filter(exceeds_threshold(ledger.settings.large_payment_coins)),
        store,
        process_batch,
    )


def watchlist_alerts(txns: DataFrame, ledger: Ledger, store: Store) -> DataStreamWriter:
    """Extend the stored watchlist, and record alerts for additions and large outflows.

    Batches must arrive in ``tx_index`` order: an account closure counts only if its sender is
    already on the watchlist.
    """
    threshold = ledger.settings.large_outflow_coins

    def process_batch(batch_df: DataFrame) -> None:
        accounts_df = get_account_lookup(batch_df, ledger.refreshed().accounts)
        addresses_df = accounts_df.select("address")
        store.seed(
            tables.WATCHED_ADDRESSES, watchlist.build_initial_watchlist(ledger.excluded)
        )
        watchlist_df = store.read(tables.WATCHED_ADDRESSES, keys=addresses_df)
        store.append(
            tables.WATCHED_ADDRESSES,
            watchlist.find_additions(watchlist_df, batch_df, accounts_df),
        )
        updated_watchlist_df = store.read(tables.WATCHED_ADDRESSES, keys=addresses_df)
        store.append(
            tables.WATCHLIST_ALERTS,
            watchlist.build_alerts(
                batch_df, accounts_df, updated_watchlist_df, threshold
            ),
        )

    is_alert_candidate = col("close_id").isNotNull() | (
        col("amount") > units(threshold)
    )
    return build_store_writer(
        payments(txns).filter(is_alert_candidate), store, process_batch
    )
