"""Streaming job that maintains the latest balance for each address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from tallyline.ledger import Ledger
from tallyline.operators import balances
from tallyline.operators.payments import (
    build_account_legs,
    get_account_lookup,
    payments,
)
from tallyline.scratch import materialize
from tallyline.sinks.store import Store
from tallyline.sinks.tables import LATEST_BALANCES
from tallyline.streaming.sink import build_store_writer


def latest_balances(txns: DataFrame, ledger: Ledger, store: Store) -> DataStreamWriter:
    """Upsert the latest balance and leg count for the addresses in each micro-batch.

    A late leg is counted, but never overwrites one with a higher ``tx_index``.
    """

    def process_batch(batch_df: DataFrame) -> None:
        accounts_df = get_account_lookup(batch_df, ledger.refreshed().accounts)
        incoming_df = materialize(
            balances.latest_balances(
                build_account_legs(batch_df, accounts_df), accounts_df
            ).drop("account_id")
        )
        merged_df = (
            store.read(LATEST_BALANCES, keys=incoming_df.select("address"))
            .unionByName(incoming_df)
            .groupBy("address")
            .agg(
                F.max(struct("tx_index", "ts", "txid", "balance")).alias("last_leg"),
                F.sum("legs").alias("legs"),
            )
        )
        store.upsert(LATEST_BALANCES, merged_df.select("address", "last_leg.*", "legs"))

    unused_columns = ("asset_id", "amount", "close_amount", "loaded_at")
    return build_store_writer(
        payments(txns).drop(*unused_columns), store, process_batch
    )
