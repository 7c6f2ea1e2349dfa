"""Streaming jobs that ingest candles from price pages and use them to price payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct
from pyspark.sql.streaming import DataStreamWriter

from tallyline.functions.money import total_debit_units
from tallyline.functions.times import HOUR, hour_end
from tallyline.jobs.loaders import upsert_price_pages
from tallyline.ledger import Ledger
from tallyline.operators import prices
from tallyline.operators.payments import payments
from tallyline.operators.skew import skew_aware_join
from tallyline.scratch import materialize_measuring
from tallyline.sinks.store import Store
from tallyline.sinks.tables import CANDLES, PRICED_PAYMENTS
from tallyline.streaming.sink import build_store_writer


def candles(pages: DataFrame, ledger: Ledger, store: Store) -> DataStreamWriter:
    """Upsert the latest candle per pair and timestamp. Revisions apply however late they arrive."""
    return build_store_writer(
        pages, store, lambda batch_df: upsert_price_pages(batch_df, store)
    )


def priced_payments(
    txns: DataFrame, pages: DataFrame, ledger: Ledger, store: Store
) -> DataStreamWriter:
    """Price each payment in USD on arrival, and reprice it when a closer or revised candle arrives.

    A stream-stream join cannot retract rows, so both streams are unioned into one query instead.
    New candles reprice only the payments within the lookback, and only changed rows are written.
    """
    settings = ledger.settings
    payments_df = payments(txns).select(
        struct("tx_index", "ts", total_debit_units().alias("units")).alias("payment")
    )
    native_pages_df = pages.filter(col("pair") == settings.native_pair).select(
        struct("*").alias("page")
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_candles_df = upsert_price_pages(
            batch_df.filter("page IS NOT NULL").select("page.*"), store
        )
        quote = struct("quote_ts", "price")
        affected_df = _filter_affected_payments(
            store.read(PRICED_PAYMENTS), new_candles_df, settings.price_lookback
        )
        affected_df = affected_df.select(
            "tx_index", "ts", "units", quote.alias("stored_quote")
        )
        incoming_df = batch_df.filter("payment IS NOT NULL").select("payment.*")
        to_price_df, min_quote_ts = materialize_measuring(
            affected_df.unionByName(incoming_df, allowMissingColumns=True),
            F.min("ts") - settings.price_lookback,
        )
        priced_df = prices.priced_payments(
            to_price_df, store.read(CANDLES).filter(col("ts") >= min_quote_ts), settings
        )
        store.upsert(
            PRICED_PAYMENTS, priced_df.filter(~quote.eqNullSafe(col("stored_quote")))
        )

    return build_store_writer(
        payments_df.unionByName(native_pages_df, allowMissingColumns=True),
        store,
        process_batch,
    )


def _filter_affected_payments(
    payments_df: DataFrame, new_candles_df: DataFrame, lookback: int
) -> DataFrame:
    """Return the stored payments in hours whose prices the new candles could affect."""
    start_ts, end_ts = new_candles_df.agg(F.min("ts"), F.max("ts") + lookback).first()
    affected_hours = sequence(hour_end("ts"), hour_end(col("ts") + lookback), lit(HOUR))
    hours_df = new_candles_df.select(explode(affected_hours).alias("hour")).distinct()
    in_range_df = payments_df.filter(col("ts").between(start_ts, end_ts)).withColumn(
        "hour", hour_end("ts")
    )
    return skew_aware_join(in_range_df, hours_df, "hour", "left_semi")
