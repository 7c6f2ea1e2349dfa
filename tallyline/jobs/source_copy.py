"""Replicate the source's transactions, accounts and blocks for use as input to the index."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from tallyline.jobs.increments import Increment
from tallyline.scratch import temporary_tables
from tallyline.session import run_concurrently
from tallyline.sinks.store import Store
from tallyline.sinks.tables import SOURCE_COPIES


class SyncResult(NamedTuple):
    """Sync stats for one table. ``backfilled`` counts new keys below the prior high-water mark."""

    table_name: str
    added: int
    backfilled: int
    row_count: int
    last_key: int


def sync_source_tables(
    source: Callable[[str], DataFrame], store: Store
) -> list[SyncResult]:
    """Append rows with new keys to all three replica tables in a single commit.

    ``source`` reads an input table by name. Transactions are read first so that, even if the source
    is still being written to, no transaction is copied without its accounts and blocks.
    """
    sync = partial(_sync_table, source, store)
    with temporary_tables(), store.transaction():
        txns_result = sync("ledger_txns")
        remaining_syncs = (
            partial(sync, name) for name in ("ledger_accounts", "ledger_blocks")
        )
        return [txns_result, *run_concurrently(store.spark, *remaining_syncs)]


def _sync_table(
    source: Callable[[str], DataFrame], store: Store, name: str
) -> SyncResult:
    table = SOURCE_COPIES[name]
    (key,) = table.key
    row_count, last_key = store.cursor.get(name, (0, None))
    increment = Increment.between(source(name), store.read(table), key)
    backfilled = 0
    if increment.size:
        store.append(table, increment.rows)
        watermark = lit(last_key).cast("bigint")
        stats = increment.keys.select(
            count_if(col(key) < watermark), greatest(F.max(key), watermark)
        )
        backfilled, last_key = stats.first()
        row_count += increment.size
        store.cursor[name] = [row_count, last_key]
    return SyncResult(name, increment.size, backfilled, row_count, last_key or 0)
