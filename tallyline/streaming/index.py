"""Streaming version of the hourly index job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyline.jobs.index import advance_index
from tallyline.ledger import Ledger
from tallyline.operators.periods import Periods
from tallyline.sinks.store import Store
from tallyline.sinks.tables import LATE_TRANSACTIONS, PENDING_TRANSACTIONS
from tallyline.streaming.sink import build_store_writer


def hourly_index(txns: DataFrame, ledger: Ledger, store: Store) -> DataStreamWriter:
    """Write each hour of the index as soon as a transaction from a later hour arrives.

    Transactions for open or unpriced hours are buffered in the store; those for hours already
    written are quarantined as late. The other inputs come from ``ledger`` and are refreshed for
    every batch to pick up new prices and accounts.
    """

    def process_batch(batch_df: DataFrame) -> None:
        pending_df = store.read(PENDING_TRANSACTIONS).unionByName(batch_df)
        new_hours = advance_index(ledger.with_tables(ledger_txns=pending_df), store)
        previously_indexed = Periods(
            min(ledger.settings.start, new_hours.since), new_hours.since
        )
        store.append(LATE_TRANSACTIONS, batch_df.filter(previously_indexed.contain()))
        is_unindexed = col("ts") >= new_hours.until
        if new_hours:
            store.replace(PENDING_TRANSACTIONS, pending_df.filter(is_unindexed))
        else:
            store.append(PENDING_TRANSACTIONS, batch_df.filter(is_unindexed))

    return build_store_writer(txns, store, process_batch)
