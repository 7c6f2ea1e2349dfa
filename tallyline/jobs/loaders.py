"""Load manually maintained lists and raw service responses into keyed tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, struct

from tallyline.jobs.increments import Increment
from tallyline.operators import prices, replies
from tallyline.scratch import materialize, temporary_tables
from tallyline.session import run_concurrently
from tallyline.sinks import tables
from tallyline.sinks.store import Store

_SEED_TABLES = (
    tables.EXCLUDED_ADDRESSES,
    tables.EXCHANGE_ADDRESSES,
    tables.GENESIS_BALANCES,
)


def load_seeds(
    genesis: DataFrame, excluded: DataFrame, exchanges: DataFrame, store: Store
) -> None:
    """Load the genesis balances and both address lists, skipping tables that already have rows."""
    seed_dfs = (
        _deduplicate_addresses(excluded),
        _deduplicate_addresses(exchanges),
        genesis,
    )
    with store.transaction():
        run_concurrently(
            store.spark,
            *(partial(store.seed, *pair) for pair in zip(_SEED_TABLES, seed_dfs)),
        )


def read_seed_tables(store: Store) -> DataFrame:
    """Return the union of the three seed tables, with a ``table_name`` column."""
    seed_dfs = (
        store.read(table).select(lit(table.name).alias("table_name"), "*")
        for table in _SEED_TABLES
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), seed_dfs
    )


def load_daily_prices(price_list: DataFrame, store: Store) -> None:
    """Overwrite the daily prices and rejected prices tables."""
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.replace(tables.DAILY_PRICES, prices.daily_prices(price_list)),
            lambda: store.replace(
                tables.REJECTED_PRICES, prices.rejected_prices(price_list)
            ),
        )


def upsert_account_responses(responses: DataFrame, store: Store) -> None:
    """Upsert account states from account service responses, quarantining invalid responses."""
    with temporary_tables(), store.transaction():
        parsed = materialize(replies.parse_replies(responses))
        run_concurrently(
            store.spark,
            lambda: store.upsert(tables.ACCOUNT_STATES, replies.account_states(parsed)),
            lambda: store.upsert(
                tables.REJECTED_REPLIES,
                replies.get_rejected_records(parsed, "reply_id"),
            ),
        )


def upsert_price_pages(pages: DataFrame, store: Store) -> DataFrame:
    """Upsert and return the candles in ``pages``, quarantining invalid pages.

    A candle is only overwritten by one from a higher-ranked page, so the load is idempotent and
    pages may arrive in any order.
    """
    with temporary_tables(), store.transaction():
        parsed = materialize(replies.parse_pages(pages))
        incoming_candles, *_ = run_concurrently(
            store.spark,
            lambda: store.upsert(tables.CANDLES, replies.candles(parsed)),
            lambda: store.upsert(
                tables.REJECTED_PAGES, replies.get_rejected_records(parsed, "page_id")
            ),
            lambda: store.upsert(
                tables.PROCESSED_PAGES, parsed.select("page_id").distinct()
            ),
        )
    return incoming_candles


def load_new_pages(pages: DataFrame, store: Store) -> None:
    """Run ``upsert_price_pages`` on unprocessed pages, regardless of when they were fetched."""
    with temporary_tables(), store.transaction():
        if not store.exists(tables.PROCESSED_PAGES):
            upsert_price_pages(pages, store)
        elif (
            increment := Increment.between(
                pages, store.read(tables.PROCESSED_PAGES), "page_id"
            )
        ).size:
            upsert_price_pages(increment.rows, store)


def _deduplicate_addresses(address_list: DataFrame) -> DataFrame:
    """Convert empty strings to null; keep the first row per address by owner, url (nulls last)."""
    owner, url = (nullif(column, lit("")) for column in ("owner", "url"))
    entry = struct(owner.isNull(), owner.alias("owner"), url.isNull(), url.alias("url"))
    deduplicated = address_list.groupBy("address").agg(F.min(entry).alias("entry"))
    return deduplicated.select("address", "entry.owner", "entry.url")
